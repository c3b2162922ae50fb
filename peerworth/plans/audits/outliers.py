"""Outlier detection for metrics within a sector and for prices in a quote time series."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    expr,
    lead,
    size,
    sort_array,
    try_divide,
    when,
)

from peerworth.operators.feeds import QUOTE_ORDER, usable_quotes
from peerworth.operators.frames import to_long, with_group_aggregates
from peerworth.operators.medians import summarize_with_mad
from peerworth.operators.ordered import with_bounded_window
from peerworth.operators.peers import materialize_peer_metrics
from peerworth.schemas import BENCHMARKED_METRICS, QUOTE_FEED
from peerworth.sources.database import Database, read_fundamentals

# Scale factor and threshold for Iglewicz and Hoaglin's modified z-score.
NORMAL_QUARTILE = 0.6745
ROBUST_Z_LIMIT = 3.5
MIN_PEERS = 5

SPIKE_WINDOW_RADIUS = 5
MIN_NEIGHBOURS = 4
SPIKE_FACTOR = 2.0


def find_robust_outliers(peers: DataFrame) -> DataFrame:
    """Return the metric values whose absolute modified z-score within their sector exceeds ``ROBUST_Z_LIMIT``."""
    sector_stats_df = summarize_with_mad(peers, ["sector"], BENCHMARKED_METRICS)
    columns_by_metric = {
        m: {
            "value": m,
            "sector_median": f"{m}_median",
            "spread": f"{m}_spread",
            "peers": f"{m}_count",
        }
        for m in BENCHMARKED_METRICS
    }
    robust_z = try_divide(
        NORMAL_QUARTILE * (col("value") - col("sector_median")), "spread"
    )
    return (
        to_long(
            with_group_aggregates(peers, sector_stats_df, ["sector"]),
            ["ticker", "sector"],
            "metric",
            columns_by_metric,
        )
        .filter((col("peers") >= MIN_PEERS) & (F.abs(robust_z) > ROBUST_Z_LIMIT))
        .select(
            "ticker",
            "metric",
            "sector",
            "value",
            "sector_median",
            "spread",
            robust_z.alias("robust_z"),
        )
    )


def find_price_spikes(quote_feed: DataFrame) -> DataFrame:
    """Return quotes priced above twice or below half the median of the five preceding and five following quotes."""

    def collect_neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        offsets = [
            offset
            for offset in range(-SPIKE_WINDOW_RADIUS, SPIKE_WINDOW_RADIUS + 1)
            if offset != 0
        ]
        return {
            "around": array(*(lead("price", offset).over(window) for offset in offsets))
        }

    def exceeds_spike_factor(low: Column, high: Column) -> Column:
        price = col("price")
        return (price / low > SPIKE_FACTOR) | (price / high < 1 / SPIKE_FACTOR)

    quotes_df = (
        usable_quotes(quote_feed)
        .select("quote_id", "ticker", "quoted_at", "price")
        .distinct()
    )
    median = expr("(around[(size(around) - 1) div 2] + around[size(around) div 2]) / 2")
    return (
        with_bounded_window(
            quotes_df,
            ["ticker"],
            QUOTE_ORDER,
            SPIKE_WINDOW_RADIUS,
            collect_neighbour_prices,
        )
        # Pre-filter to avoid sorting most arrays: a price close to both the min and max is close to the median.
        .filter(exceeds_spike_factor(array_min("around"), array_max("around")))
        .withColumn("around", sort_array(array_compact("around")))
        .withColumn("neighbour_median", when(size("around") >= MIN_NEIGHBOURS, median))
        .filter(exceeds_spike_factor(col("neighbour_median"), col("neighbour_median")))
        .withColumn("price_ratio", col("price") / col("neighbour_median"))
        .drop("around")
    )


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag metric values that are extreme enough to distort their sector's mean."""
    return find_robust_outliers(
        materialize_peer_metrics(*read_fundamentals(spark, data_dir))
    )


def quote_spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose price deviates sharply from the neighbouring quotes."""
    return find_price_spikes(Database(spark, data_dir).read(QUOTE_FEED))
