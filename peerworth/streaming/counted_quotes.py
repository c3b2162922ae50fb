"""Counted quotes: valid quotes at most a day late, used for bars, alerts, quote gaps and price reactions.

Jobs that need to re-read quotes keep a date-partitioned log of them. They write their derived output first
and the log last. A logged quote has therefore been fully processed, and a batch that failed midway is
still treated as new when it is replayed.
"""

from pyspark.sql import DataFrame

from peerworth.operators.feeds import drop_late_messages, usable_quotes
from peerworth.schemas import DATE, DOUBLE, LONG, QUOTE_FEED, TEXT, UTC_TIMESTAMP, Table
from peerworth.sources.database import Database
from peerworth.streaming.runner import TriggerConfig

COUNTED_QUOTES = Table(
    "counted_quotes",
    {
        "quote_id": LONG,
        "ticker": TEXT,
        "quoted_at": UTC_TIMESTAMP,
        "price": DOUBLE,
        "quote_date": DATE,
    },
    key=("quote_id",),
)


def read_counted_quote_stream(
    source: Database, trigger_config: TriggerConfig, *extra_columns: str
) -> DataFrame:
    """Read the feed's counted quotes as a stream, including any ``extra_columns``."""
    quotes = drop_late_messages(
        usable_quotes(source.stream(QUOTE_FEED, trigger_config.files_per_batch)),
        "quoted_at",
    )
    return quotes.select(*COUNTED_QUOTES.columns, *extra_columns)
