"""Scores and chart measures derived from a company's percentiles among its peers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc_nulls_last,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from peerworth.functions.numeric import (
    ColumnOrName,
    as_column,
    null_if_zero,
    round_half_even,
    row_mean,
    row_sum,
)
from peerworth.schemas import PRICE_METRICS, QUALITY_METRICS, percentile_column

# Chart dimensions for the leaderboard's two-part bar and the valuation map's bubbles.
HALF_BAR_WIDTH = 50
MIN_BUBBLE_SIZE = 10.0
BUBBLE_DIVISOR = 8


def _percentile_columns(metrics: Sequence[str]) -> list[str]:
    return [percentile_column(metric) for metric in metrics]


def composite_score() -> Column:
    """Return the mean quality percentile minus the mean price percentile, rounded to one decimal.

    Higher means better quality at a lower price. Null percentiles are skipped; an all-null component yields null.
    Multiples are ranked ascending, so a loss-making company's negative P/E ranks as the cheapest.
    """
    raw_score = row_mean(_percentile_columns(QUALITY_METRICS)) - row_mean(
        _percentile_columns(PRICE_METRICS)
    )
    return round_half_even(raw_score, 1)


def component_score(metrics: Sequence[str]) -> Column:
    """Return one score component (0 to 100) for display, treating null percentiles as zero."""
    return least(row_sum(_percentile_columns(metrics)) / len(metrics), lit(100.0))


def bar_width(score: ColumnOrName) -> Column:
    """Return a component score's width as a percentage of the full two-part bar."""
    return as_column(score) / 100 * HALF_BAR_WIDTH


def leaderboard_order() -> list[Column]:
    """Return the leaderboard sort order: score descending, nulls last, ties broken by ticker."""
    return [desc_nulls_last("composite_score"), asc("ticker")]


def direction(value: ColumnOrName) -> Column:
    """Return 'up' for non-negative values and 'down' for negative values, preserving nulls."""
    value = as_column(value)
    return when(value >= 0, "up").when(value < 0, "down")


def bubble_size() -> Column:
    """Return the valuation map's bubble size from P/E times revenue, or null if that product is negative."""
    one = lit(1.0)
    area = coalesce(null_if_zero("pe_ratio"), one) * coalesce(
        null_if_zero("revenue"), one
    )
    return when(area >= 0, greatest(sqrt(area) / BUBBLE_DIVISOR, lit(MIN_BUBBLE_SIZE)))
