"""Streaming ingestion of CSV lines and raw quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from peerworth.functions.times import hours_interval, utc_date
from peerworth.operators.feeds import quote_rules, usable_quotes
from peerworth.operators.frames import union_all
from peerworth.plans.ingest.tolerant_load import TolerantLoader
from peerworth.schemas import CSV_LINES, DATE, FINANCIALS, QUOTE_FEED
from peerworth.sources.database import Database, get_output_database
from peerworth.sources.rejects import RejectsTable
from peerworth.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

QUOTE_ARCHIVE = QUOTE_FEED.extended("quote_archive", quote_date=DATE)
LATE_AFTER_HOURS = 1


class QuoteArchive:
    """A deduplicated archive of quote messages: valid ones are partitioned by quote date, the rest quarantined.

    A replayed message is an exact copy with the same date, so deduplication reads only the dates in a batch.
    """

    def __init__(self, target: Database):
        self.quotes = target.partitioned(QUOTE_ARCHIVE, "quote_date")
        self.rejects = RejectsTable(target, QUOTE_FEED, quote_rules())

    def apply(self, messages: DataFrame) -> None:
        """Archive a batch of raw quote messages."""
        self.quotes.append_unseen(usable_quotes(messages))
        self.rejects.set_aside(messages)

    def daily_intake(self) -> DataFrame:
        """Count messages, distinct tickers and late arrivals by received date and outcome."""
        outcome = coalesce("reason", lit("archived"))
        is_late = col("received_at") > col("quoted_at") + hours_interval(
            LATE_AFTER_HOURS
        )
        return (
            union_all([self.quotes.read(), self.rejects.read()])
            .groupBy(
                utc_date("received_at").alias("received_date"), outcome.alias("outcome")
            )
            .agg(
                count("*").alias("message_count"),
                count_distinct("ticker").alias("ticker_count"),
                count_if(is_late).alias("late_count"),
            )
        )


def stream_quote_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the quote stream into a deduplicated, date-partitioned archive, quarantining invalid messages."""
    target = get_output_database(spark, output_dir)
    archive = QuoteArchive(target)
    messages = Database(spark, data_dir).stream(QUOTE_FEED, pace.files_per_batch)
    run_stream(messages, archive.apply, target, "quote_archive", pace)
    return archive.daily_intake()


def stream_delivery_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load CSV lines as they arrive, keeping the latest valid row per key, and return the stored statements."""
    target = get_output_database(spark, output_dir)
    loader = TolerantLoader(target)
    lines = Database(spark, data_dir).stream(CSV_LINES, pace.files_per_batch)
    run_stream(lines, loader.load, target, "delivery_ingest", pace)
    return loader.tables[FINANCIALS].read()
