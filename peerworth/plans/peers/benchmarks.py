"""Multi-level, leave-one-out, outlier-clipped and sector-aggregate benchmarks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from peerworth.functions.numeric import is_positive, percent
from peerworth.operators.clipping import clip_outliers
from peerworth.operators.frames import unpivot_metrics, to_long, with_group_aggregates
from peerworth.operators.medians import (
    compute_middle_values,
    summarize,
    unpivot_summary,
)
from peerworth.operators.panel import get_latest_year_statements, with_sector
from peerworth.operators.peers import materialize_peer_metrics
from peerworth.schemas import BENCHMARKED_METRICS
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

GROUP_LABELS = ("sector", "industry", "country")
PEER_LEVELS = {
    "market": (),
    "sector": ("sector",),
    "industry": ("sector", "industry"),
    "country": ("country",),
}


def compute_benchmarks_by_level(
    peers: DataFrame, metrics: Sequence[str] = BENCHMARKED_METRICS
) -> DataFrame:
    """Compute the size, mean and exact median of every group at every peer level in one aggregation."""
    null_label = lit(None).cast("string")
    grouping_sets = {
        level: {
            label: label if label in level_cols else null_label
            for label in GROUP_LABELS
        }
        for level, level_cols in PEER_LEVELS.items()
    }
    group_cols = ["peer_level", *GROUP_LABELS]
    stacked = to_long(peers, metrics, "peer_level", grouping_sets)
    summary = summarize(stacked, group_cols, metrics, count("*").alias("peer_count"))
    per_metric = unpivot_summary(summary, [*group_cols, "peer_count"], metrics)
    return per_metric.select(
        *group_cols, "metric", "peer_count", "value_count", "mean_value", "median_value"
    )


def compute_leave_one_out_benchmarks(
    peers: DataFrame, metrics: Sequence[str] = BENCHMARKED_METRICS
) -> DataFrame:
    """Compute the sector count, mean and median for each peer and metric, excluding the peer's own value.

    Removing one value shifts the median by at most one position and reduces the sum by that value.
    A few aggregates per sector are therefore sufficient, which avoids a self-join within each sector.
    """
    group_cols = ["sector", "metric"]
    sector_stats = compute_middle_values(peers, ["sector"], metrics).join(
        _split_sums_by_magnitude(
            unpivot_metrics(peers, ["sector"], metrics), group_cols
        ),
        group_cols,
    )
    own_value = coalesce("value", lit(0.0))
    is_peak = F.abs(own_value) == col("peak")
    other_sum = when(is_peak, col("peak_sum") - own_value + col("rest_sum")).otherwise(
        col("rest_sum") - own_value + col("peak_sum")
    )
    other_count = coalesce("value_count", lit(0)) - isnotnull("value").cast("int")
    metric_values = peers.unpivot(
        ["ticker", "sector"], list(metrics), "metric", "value"
    )
    return with_group_aggregates(metric_values, sector_stats, group_cols).select(
        "ticker",
        "metric",
        "sector",
        "value",
        other_count.alias("other_count"),
        try_divide(other_sum, other_count).alias("other_mean"),
        _leave_one_out_median().alias("other_median"),
    )


def _split_sums_by_magnitude(
    metric_values: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Sum the largest-magnitude values separately, so subtracting an extreme value does not lose precision."""
    peaks = metric_values.groupBy(*group_cols).agg(F.max(F.abs("value")).alias("peak"))
    value = col("value")
    is_peak = F.abs("value") == col("peak")
    return (
        with_group_aggregates(metric_values, peaks, group_cols)
        .groupBy(*group_cols, "peak")
        .agg(
            F.sum(when(is_peak, value)).alias("peak_sum"),
            F.sum(when(is_peak, 0.0).otherwise(value)).alias("rest_sum"),
        )
    )


def _leave_one_out_median() -> Column:
    value, lower, middle, upper = map(col, ("value", "lower", "middle", "upper"))
    median_if_even = (
        when(value.isNull(), (lower + middle) / 2)
        .when(value <= lower, middle)
        .otherwise(lower)
    )
    median_if_odd = (
        when(value.isNull(), middle)
        .when(value < middle, (middle + upper) / 2)
        .when(value > middle, (lower + middle) / 2)
        .otherwise((lower + upper) / 2)
    )
    return when(col("value_count").bitwiseAND(1) == 1, median_if_odd).otherwise(
        median_if_even
    )


def compute_sector_totals(
    companies: DataFrame, financials: DataFrame, market_data: DataFrame
) -> DataFrame:
    """Compute each sector's aggregate multiples, market cap share and concentration (Herfindahl index)."""
    cap = col("market_cap")
    members = with_sector(get_latest_year_statements(financials), companies).join(
        market_data.filter(is_positive(cap)), "ticker"
    )

    def aggregate_multiple(amount_col: str) -> Column:
        return try_divide(F.sum(when(isnotnull(amount_col), cap)), F.sum(amount_col))

    sectors = materialize(
        members.groupBy("sector").agg(
            count("*").alias("member_count"),
            F.sum(cap).alias("total_cap"),
            aggregate_multiple("net_income").alias("aggregate_pe"),
            aggregate_multiple("total_equity").alias("aggregate_pb"),
            (F.sum(cap * cap) / F.sum(cap) / F.sum(cap)).alias("concentration"),
            min_by("ticker", struct(-cap, "ticker")).alias("largest_ticker"),
        )
    )
    cap_share = percent("total_cap", sectors.agg(F.sum("total_cap")).scalar())
    return sectors.select(
        *sectors.columns[:-2],
        cap_share.alias("cap_share"),
        "concentration",
        "largest_ticker"
    )


def benchmark_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute benchmarks at the market, sector, industry and country levels."""
    peers = materialize_peer_metrics(
        *read_fundamentals(spark, data_dir), keep=["industry", "country"]
    )
    return compute_benchmarks_by_level(peers)


def leave_one_out_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company with the mean and median of the other companies in its sector."""
    return compute_leave_one_out_benchmarks(
        materialize_peer_metrics(*read_fundamentals(spark, data_dir))
    )


def clipped_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector means after iteratively removing outliers until none remain."""
    peers = materialize_peer_metrics(*read_fundamentals(spark, data_dir))
    return clip_outliers(
        unpivot_metrics(peers, ["sector"], BENCHMARKED_METRICS), ["sector", "metric"]
    )


def sector_aggregate_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector multiples from total market cap and earnings, and measure sector concentration."""
    return compute_sector_totals(*read_fundamentals(spark, data_dir))
