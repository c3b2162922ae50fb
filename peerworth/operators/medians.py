"""Counts, means and exact medians for groups of any size, without shuffling their rows.

Spark's ``median`` holds every distinct value of a group in one task. Clamping the values to a band
that contains the median leaves the median unchanged and reduces their cardinality. For large groups,
a quantile sketch with bounded rank error narrows the band until the values inside it fit in one task.
One pass handles groups of ten million rows; two passes handle two billion.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from peerworth.functions.numeric import ColumnOrName, clamp
from peerworth.operators.frames import (
    join_null_safe,
    broadcast_if_small,
    unpivot_metrics,
    to_long,
    with_group_aggregates,
)
from peerworth.operators.group_size import get_largest_group_size, get_max_group_rows
from peerworth.scratch import materialize

_GRID_STEPS = 1000
_BAND_STEPS = 5
_SKETCH_ACCURACY = 4 * _GRID_STEPS


def quantile_grid(
    value: ColumnOrName, probabilities: Sequence[float], accuracy: int
) -> Column:
    """Return an aggregate of approximate quantiles, with a relative rank error of at most 1/accuracy."""
    literals = ", ".join(f"{probability!r}D" for probability in probabilities)
    return percentile_approx(value, expr(f"array({literals})"), accuracy)


def summarize(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group with ``<column>_count``, ``_mean`` and ``_median``, ignoring nulls.

    ``extra_aggs`` are additional aggregates to compute. The input is scanned more than once, so
    materialize it first if it is expensive to compute.
    """
    banded_df, clamped_cols = _narrow_to_median_band(df, by, columns)
    statistics = [
        statistic
        for name in columns
        for statistic in (
            count(name).alias(f"{name}_count"),
            avg(name).alias(f"{name}_mean"),
            median(clamped_cols[name]).alias(f"{name}_median"),
        )
    ]
    return banded_df.groupBy(*by).agg(*statistics, *extra_aggs)


def unpivot_summary(
    summary: DataFrame, id_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the output of ``summarize`` into rows of metric, value_count, mean_value and median_value."""
    columns_by_metric = {
        m: {
            "value_count": f"{m}_count",
            "mean_value": f"{m}_mean",
            "median_value": f"{m}_median",
        }
        for m in metrics
    }
    return to_long(summary, id_columns, "metric", columns_by_metric)


def summarize_with_mad(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the output of ``summarize`` plus ``<column>_spread``, the median absolute deviation (MAD)."""
    summary_df = materialize(summarize(df, by, columns))
    abs_deviations = {
        name: F.abs(col(name) - col(f"{name}_median")) for name in columns
    }
    deviations_df = join_null_safe(df, broadcast_if_small(summary_df), by).withColumns(
        abs_deviations
    )
    mad_df = summarize(deviations_df, by, columns).select(
        *by, *(col(f"{name}_median").alias(f"{name}_spread") for name in columns)
    )
    return join_null_safe(mad_df, summary_df, by)


def compute_middle_values(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the value count n and the three middle values for each group and ``metric``.

    ``lower``, ``middle`` and ``upper`` are the values at ranks k, k + 1 and k + 2, where k = n div 2.
    """
    banded_df, clamped_cols = _narrow_to_median_band(df, by, columns)
    clamped_df = banded_df.select(
        *by, *(clamped_cols[name].alias(name) for name in columns)
    )
    group_window = Window.partitionBy(*by, "metric")
    histogram_df = (
        unpivot_metrics(clamped_df, by, columns).groupBy(*by, "metric", "value").count()
    )
    histogram_df = histogram_df.withColumns(
        {
            "upto": F.sum("count").over(group_window.orderBy("value")),
            "value_count": F.sum("count").over(group_window),
        }
    )

    def value_at(offset: int) -> Column:
        rank = expr("value_count div 2") + offset
        return F.max(
            when(
                rank.between(col("upto") - col("count") + 1, col("upto")), col("value")
            )
        )

    middle_aggs = (
        value_at(offset).alias(name)
        for offset, name in enumerate(["lower", "middle", "upper"])
    )
    return histogram_df.groupBy(*by, "metric", "value_count").agg(*middle_aggs)


def _narrow_to_median_band(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the rows and, for each column, a low-cardinality expression with the same group medians."""
    max_group_rows = get_max_group_rows(df.sparkSession)
    rows_in_band = get_largest_group_size(df, by)
    if rows_in_band <= max_group_rows:
        return df, {name: col(name) for name in columns}

    initial_bounds = {"_lows": -math.inf, "_highs": math.inf}
    banded_df = df.withColumns(
        {
            bound_col: lit([value] * len(columns))
            for bound_col, value in initial_bounds.items()
        }
    )
    bounds = {
        name: (col("_lows")[index], col("_highs")[index])
        for index, name in enumerate(columns)
    }
    while rows_in_band > max_group_rows:
        sketches_df = banded_df.groupBy(*by).agg(
            *(_band_sketch(n, *bounds[n]).alias(n) for n in columns)
        )
        lows, highs = zip(*map(_next_band_bounds, columns), strict=True)
        bounds_df = sketches_df.select(
            *by, array(*lows).alias("_lows"), array(*highs).alias("_highs")
        )
        banded_df = with_group_aggregates(df, bounds_df, by)
        rows_in_band = rows_in_band * _BAND_STEPS // _GRID_STEPS
    return banded_df, {name: clamp(name, *bounds[name]) for name in columns}


def _band_sketch(name: str, low: Column, high: Column) -> Column:
    """Return an aggregate that sketches the values strictly inside a group's current band."""
    value = col(name)
    in_band_value = when((value > low) & (value < high), value)
    probabilities = [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]
    return struct(
        F.max(low).alias("low"),
        F.max(high).alias("high"),
        count(value).alias("total"),
        count_if(value <= low).alias("below"),
        count(in_band_value).alias("inside"),
        quantile_grid(in_band_value, probabilities, _SKETCH_ACCURACY).alias("grid"),
    )


def _next_band_bounds(name: str) -> tuple[Column, Column]:
    """Return the grid points that bracket the middle values, widened by one step to allow for sketch error."""
    sketch = col(name)

    def to_grid_position(rank: Column) -> Column:
        return try_divide(rank - sketch["below"], sketch["inside"]) * _GRID_STEPS

    middle_rank = sketch["total"] / 2
    lower_index = least(
        floor(to_grid_position(middle_rank - 2)) - 1, lit(_GRID_STEPS)
    ).try_cast("int")
    upper_index = greatest(
        ceil(to_grid_position(middle_rank + 2)) + 1, lit(0)
    ).try_cast("int")
    return (
        coalesce(get(sketch["grid"], lower_index), sketch["low"]),
        coalesce(get(sketch["grid"], upper_index), sketch["high"]),
    )
