"""Percentile ranks within peer groups: average rank divided by the non-null count, times 100.

For example, the values 10, 20, 20, 30 map to 25, 62.5, 62.5 and 100, which differs from both
``percent_rank`` and ``cume_dist``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from peerworth.operators.frames import with_group_aggregates
from peerworth.operators.group_size import get_largest_group_size, get_max_group_rows
from peerworth.operators.medians import quantile_grid
from peerworth.operators.ordered import average_rank, with_rank
from peerworth.schemas import percentile_column
from peerworth.scratch import materialize

_SEARCH_STEPS = 7
_GRID_POINTS = 2**_SEARCH_STEPS - 1
_GRID_ACCURACY = 1000


def with_percentiles(
    rows: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Add each metric's exact percentile within its group.

    If the largest group fits in one task, all metrics share a single shuffle. Otherwise the values are
    range-partitioned before ranking, so that no task holds a whole group.
    """
    materialized_df = materialize(
        rows.withColumn("_row", monotonically_increasing_id())
    )
    fits_in_task = get_largest_group_size(materialized_df, by) <= get_max_group_rows(
        rows.sparkSession
    )
    ranked_df = (_with_window_ranks if fits_in_task else _with_range_partitioned_ranks)(
        materialized_df, by, metrics
    )
    percentile_exprs = (
        f"_rank_{m} / _count_{m} * 100 AS {percentile_column(m)}" for m in metrics
    )
    return ranked_df.select(*rows.columns, *map(expr, percentile_exprs))


def _with_window_ranks(
    rows: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    return rows.withColumns(
        {
            f"_rank_{name}": when(isnotnull(name), average_rank(name, group_window))
            for name in metrics
        }
        | {f"_count_{name}": count(name).over(group_window) for name in metrics}
    )


def _with_range_partitioned_ranks(
    rows: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Add ranks and counts, sorting only four numeric columns and joining the other columns back at the end."""
    count_aggs = (count(name).alias(f"_count_{name}") for name in metrics)
    rows = with_group_aggregates(
        rows, rows.groupBy(*by).agg(F.min("_row").alias("_group"), *count_aggs), by
    )
    long_df = rows.select(
        "_row", "_group", posexplode(array(*metrics)).alias("metric", "value")
    )
    ranked_df = with_rank(
        long_df.filter(isnotnull("value")), ["_group", "metric"], "value", ["_row"]
    )
    pivoted_df = ranked_df.groupBy("_row").agg(
        *(
            expr(f"max(if(metric = {index}, rank, NULL)) AS _rank_{name}")
            for index, name in enumerate(metrics)
        )
    )
    return rows.join(pivoted_df, "_row", "left")


def with_approx_percentiles(
    rows: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Add approximate percentiles, accurate to half a percentage point, without sorting the rows.

    A mergeable sketch computes 127 evenly spaced quantiles per group. The fraction of quantiles below a
    value estimates the fraction of the group below it, to within 0.4% plus 0.1% of sketch error.
    """
    rows = materialize(rows)
    probabilities = [(index + 0.5) / _GRID_POINTS for index in range(_GRID_POINTS)]
    grids_df = rows.groupBy(*by).agg(
        *(
            quantile_grid(name, probabilities, _GRID_ACCURACY).alias(f"_grid_{name}")
            for name in metrics
        ),
        *(count(name).alias(f"_count_{name}") for name in metrics),
    )
    grid_positions_df = _binary_search_grids(
        with_group_aggregates(rows, grids_df, by), metrics
    )

    def estimate_percentile(name: str) -> Column:
        midrank_fraction = (col(f"_below_{name}") + col(f"_upto_{name}")) / (
            2 * _GRID_POINTS
        )
        fraction = midrank_fraction + 0.5 / col(f"_count_{name}")
        return when(isnotnull(name), least(fraction * 100, lit(100.0)))

    return grid_positions_df.select(
        *rows.columns,
        *(estimate_percentile(m).alias(percentile_column(m)) for m in metrics),
    )


def _binary_search_grids(rows: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Count the grid points ``<`` and ``<=`` each value, using a binary search with one projection per step."""
    searches = {
        f"_{side}_{name}": (name, comparison)
        for name in metrics
        for side, comparison in (("below", "<"), ("upto", "<="))
    }
    rows = rows.withColumns(dict.fromkeys(searches, lit(0)))
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        rows = rows.withColumns(
            {
                count_col: expr(
                    f"{count_col} + if(_grid_{m}[{count_col} + {step - 1}] {comparison} {m}, {step}, 0)"
                )
                for count_col, (m, comparison) in searches.items()
            }
        )
    return rows


def rank_bucket(num_buckets: int) -> Column:
    """Return the quantile bucket (e.g. quintile or decile) of a ``with_rank`` row, using integer ceiling division."""
    return expr(
        f"int(({num_buckets:d} * bigint(2 * rank) - 1) div (2 * value_count) + 1)"
    )
