"""Daily price bars and live valuation multiples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from peerworth.functions.metrics import valuation_multiples
from peerworth.operators.feeds import QUOTE_ORDER, get_closing_quotes, usable_quotes
from peerworth.operators.frames import nullify_non_finite
from peerworth.operators.panel import QUOTE_AMOUNTS, get_latest_year_statements
from peerworth.schemas import (
    DATE,
    FINANCIALS,
    LONG,
    MULTIPLES,
    QUOTE_FEED,
    TEXT,
    UTC_TIMESTAMP,
    Table,
    double_columns,
)
from peerworth.scratch import materialize
from peerworth.sources.database import Database, get_output_database
from peerworth.sources.partitioned import get_partition_values
from peerworth.streaming.counted_quotes import COUNTED_QUOTES, read_counted_quote_stream
from peerworth.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

DAILY_BARS = Table(
    "daily_bars",
    {
        "ticker": TEXT,
        "quote_date": DATE,
        **double_columns("open_price", "high_price", "low_price", "close_price"),
        "quote_count": LONG,
    },
    key=("ticker", "quote_date"),
)
LIVE_MULTIPLES = Table(
    "live_multiples",
    {
        "ticker": TEXT,
        "quote_id": LONG,
        "quoted_at": UTC_TIMESTAMP,
        **double_columns("price", *MULTIPLES),
    },
    key=("ticker",),
    part_by="ticker",
)


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate deduplicated quotes into open, high, low and close prices per ticker and day."""
    sort_key = struct(*QUOTE_ORDER)
    return quotes.groupBy(*DAILY_BARS.key).agg(
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        count("*").alias("quote_count"),
    )


class DailyBarUpdater:
    """Recomputes bars only for the dates that have new quotes in a batch."""

    def __init__(self, target: Database):
        self.bars = target.partitioned(DAILY_BARS, "quote_date")
        self._log = target.partitioned(
            COUNTED_QUOTES.extended("bar_quotes"), "quote_date"
        )

    def apply(self, quotes: DataFrame) -> None:
        """Update the bars from a batch of counted quotes."""
        new_quotes = materialize(self._log.unseen(quotes))
        full_day_quotes = self._log.read(
            get_partition_values(new_quotes, "quote_date")
        ).unionByName(new_quotes)
        self.bars.replace_partitions(daily_bars(full_day_quotes))
        self._log.append(new_quotes)


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate the quote stream into daily open, high, low and close prices per ticker."""
    target = get_output_database(spark, output_dir)
    updater = DailyBarUpdater(target)
    run_stream(
        read_counted_quote_stream(Database(spark, data_dir), pace),
        updater.apply,
        target,
        "daily_bars",
        pace,
    )
    return updater.bars.read()


def stream_live_multiples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep each ticker's four valuation multiples up to date as quotes stream in.

    The streaming state holds only the latest quote per ticker, so it stays bounded without a watermark.
    """
    source = Database(spark, data_dir)
    target = get_output_database(spark, output_dir)
    statements = materialize(get_latest_year_statements(source.read(FINANCIALS)))
    multiples_table = target.snapshots(LIVE_MULTIPLES)

    def upsert_multiples(quotes: DataFrame) -> None:
        enriched = nullify_non_finite(quotes, QUOTE_AMOUNTS).join(
            statements, "ticker", "left"
        )
        multiples_table.upsert(enriched.withColumns(valuation_multiples()), QUOTE_ORDER)

    quotes = usable_quotes(source.stream(QUOTE_FEED, pace.files_per_batch))
    run_stream(
        get_closing_quotes(quotes, None, *QUOTE_AMOUNTS),
        upsert_multiples,
        target,
        "live_multiples",
        pace,
    )
    return multiples_table.read()
