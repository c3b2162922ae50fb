"""Ticker coverage and delivery latency per quote provider, estimated with mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    trunc,
    unix_date,
    xxhash64,
)

from peerworth.functions.times import seconds_between, utc_date
from peerworth.operators.feeds import usable_quotes
from peerworth.operators.medians import quantile_grid
from peerworth.schemas import QUOTE_FEED
from peerworth.sources.database import Database

TRAILING_DAYS = 30
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8%; the quantile rank error is at most 0.02%.
_HLL_PRECISION_BITS = 14
_DELAY_ACCURACY = 5000


def estimate_ticker_coverage(quote_feed: DataFrame) -> DataFrame:
    """Compute the quote count and approximate daily and trailing distinct ticker counts per provider and day.

    One HyperLogLog sketch is built per day. The trailing count merges the sketches instead of rescanning quotes.
    """
    quotes = (
        usable_quotes(quote_feed)
        .select("quote_id", "provider", "quote_date", "ticker")
        .distinct()
    )
    daily_stats = quotes.groupBy("provider", "quote_date").agg(
        count("*").alias("quote_count"),
        hll_sketch_agg(xxhash64("ticker"), _HLL_PRECISION_BITS).alias("tickers"),
    )

    def estimate_distinct_tickers(num_days: int) -> Column:
        window = (
            Window.partitionBy("provider")
            .orderBy(unix_date("quote_date"))
            .rangeBetween(1 - num_days, 0)
        )
        merged_sketch = hll_union_agg("tickers").over(window)
        # An unmerged sketch's estimate depends on input order; the self-union makes it order-independent.
        return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))

    estimates = {
        "day_tickers": estimate_distinct_tickers(1),
        "trailing_tickers": estimate_distinct_tickers(TRAILING_DAYS),
    }
    return daily_stats.withColumns(estimates).drop("tickers")


def compute_delivery_delays(quote_feed: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 and the maximum message delay in seconds, per provider and month."""
    month_start = trunc(utc_date("quoted_at"), "month").alias("month_start")
    messages = quote_feed.select(
        "quote_id", "provider", "quoted_at", "received_at"
    ).dropna(subset=["quoted_at"])
    monthly_stats = (
        messages.distinct()
        .withColumn("delay", seconds_between("quoted_at", "received_at"))
        .groupBy("provider", month_start)
        .agg(
            count("*").alias("message_count"),
            quantile_grid(
                "delay", list(DELAY_QUANTILES.values()), _DELAY_ACCURACY
            ).alias("quantiles"),
            F.max("delay").alias("max_delay"),
        )
    )
    quantiles = (
        col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    )
    return monthly_stats.select(
        "provider", "month_start", "message_count", *quantiles, "max_delay"
    )


def approx_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many tickers each provider quotes per day and over the trailing 30 days."""
    return estimate_ticker_coverage(Database(spark, data_dir).read(QUOTE_FEED))


def approx_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's delivery latency, to decide how long a snapshot should wait for late data."""
    return compute_delivery_delays(Database(spark, data_dir).read(QUOTE_FEED))
