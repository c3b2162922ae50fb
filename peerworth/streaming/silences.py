"""Detect gaps in a ticker's quotes that are long enough to make its multiples stale."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lead,
    lit,
)

from peerworth.functions.times import hours_interval, utc_date
from peerworth.schemas import DATE, TEXT, UTC_TIMESTAMP, Table
from peerworth.scratch import materialize
from peerworth.sources.database import Database, get_output_database
from peerworth.streaming.counted_quotes import read_counted_quote_stream
from peerworth.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from peerworth.streaming.timelines import TickerEventLog

STALE_AFTER_HOURS = 168

# Gaps are partitioned by their end date; ongoing gaps use this sentinel value.
NOT_RESUMED = date.max

QUOTE_TIMES = Table(
    "quote_times",
    {
        "ticker": TEXT,
        "quoted_at": UTC_TIMESTAMP,
        "received_at": UTC_TIMESTAMP,
        "quote_date": DATE,
    },
    key=("ticker", "quoted_at"),
)
QUOTE_SILENCES = Table(
    "quote_silences",
    {
        "ticker": TEXT,
        "last_quoted_at": UTC_TIMESTAMP,
        "resumed_at": UTC_TIMESTAMP,
        "resumed_date": DATE,
    },
    key=("ticker", "last_quoted_at"),
)


def first_and_last_times(quotes: DataFrame) -> DataFrame:
    """Keep only each ticker's first and last quote time per day, as a reportable gap is longer than a day."""
    time_bounds = array(F.min("quoted_at"), F.max("quoted_at")).alias("ends")
    daily_bounds = quotes.groupBy("ticker", "quote_date").agg(
        time_bounds, F.max("received_at").alias("received_at")
    )
    return daily_bounds.withColumn("quoted_at", explode(array_distinct("ends"))).drop(
        "ends"
    )


def find_quote_gaps(quotes: DataFrame) -> DataFrame:
    """Find long gaps between a ticker's consecutive quotes, or between its last quote and the feed's latest."""
    daily_bounds = quotes.groupBy("ticker", "quote_date").agg(
        F.min("quoted_at").alias("first_quoted_at"),
        F.max("quoted_at").alias("last_quoted_at"),
    )
    next_quoted_at = lead("first_quoted_at").over(
        Window.partitionBy("ticker").orderBy("quote_date")
    )
    gap_end = coalesce("resumed_at", quotes.agg(F.max("quoted_at")).scalar())
    return (
        daily_bounds.withColumn("resumed_at", next_quoted_at)
        .filter(gap_end > col("last_quoted_at") + hours_interval(STALE_AFTER_HOURS))
        .withColumn("resumed_date", coalesce(utc_date("resumed_at"), lit(NOT_RESUMED)))
        .select(*QUOTE_SILENCES.columns)
    )


def stream_stale_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect tickers that have no quotes for over a week."""
    target = get_output_database(spark, output_dir)
    event_log = TickerEventLog(target, QUOTE_TIMES, ["quoted_at"])
    gaps = target.partitioned(QUOTE_SILENCES, "resumed_date")

    def write_gaps(recent_quotes: DataFrame, reprocessed_dates: list[date]) -> None:
        gaps.replace_partitions(
            materialize(find_quote_gaps(recent_quotes)),
            covered=[*reprocessed_dates, NOT_RESUMED],
        )

    def process_batch(quote_times: DataFrame) -> None:
        event_log.extend(event_log.log.unseen(quote_times), write_gaps)

    quotes = read_counted_quote_stream(Database(spark, data_dir), pace, "received_at")
    run_stream(
        quotes,
        process_batch,
        target,
        "stale_quotes",
        pace,
        condense=first_and_last_times,
    )
    return gaps.read().drop("resumed_date")
