"""Skew-resistant window functions for groups of any size.

A regular window sends a whole group to one task, which fails when a sector or a ticker holds a third
of the data. These operators first range-partition the rows by group and sort order. Each partition,
or *slice*, is a contiguous range of roughly equal size. The rows of one group within one slice form a
*segment*. Windows are evaluated per segment, then combined using a small table of segment aggregates.

The sort keys must be unique within a group, so that runs of equal values can also be split.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from peerworth.functions.numeric import ColumnOrName, as_column
from peerworth.operators.frames import join_null_safe, with_group_aggregates
from peerworth.scratch import materialize

_SLICE_COL = "_slice"
_INDEX_COL = "_index"


def _range_partition(
    df: DataFrame, keys: Sequence[ColumnOrName], indexed: bool = True
) -> DataFrame:
    """Range-partition the rows, add a slice ID and materialize, so later steps see the same boundaries.

    If ``indexed``, also number the rows of each slice consecutively in sort order.
    """
    partitioned_df = df.repartitionByRange(*keys)
    if indexed:
        partitioned_df = partitioned_df.sortWithinPartitions(*keys).withColumn(
            _INDEX_COL, monotonically_increasing_id()
        )
    return materialize(partitioned_df.withColumn(_SLICE_COL, spark_partition_id()))


def _is_single_slice(sliced_df: DataFrame) -> bool:
    """Return whether the data was small enough to fit in a single slice."""
    return len(sliced_df.inputFiles()) <= 1


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition. Hash partitioning would give some tasks several and others none."""
    return sliced_df.repartitionById(max(len(sliced_df.inputFiles()), 1), _SLICE_COL)


def _summarize_split_groups(
    sliced_df: DataFrame, by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one aggregated row per segment of each group that spans multiple slices.

    Only the first and last groups of a slice can cross a boundary, so the result has at most two rows
    per slice regardless of the data. This bound makes it safe to broadcast.
    """
    segments_df = sliced_df.groupBy(*by, _SLICE_COL).agg(*aggs)
    counted_df = segments_df.withColumn(
        "_pieces", count("*").over(Window.partitionBy(*by))
    )
    return counted_df.filter(col("_pieces") > 1).drop("_pieces")


def _preceding_slices_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_row_count(by: Sequence[str]) -> Column:
    return coalesce(F.sum("_size").over(_preceding_slices_window(by)), lit(0))


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str = "position",
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group. An empty ``by`` numbers the whole table."""
    sliced_df = _range_partition(df, [*by, *order_by])
    if _is_single_slice(sliced_df):
        row_number = F.row_number().over(
            Window.partitionBy(*by, _SLICE_COL).orderBy(_INDEX_COL)
        )
        return sliced_df.select(*df.columns, row_number.cast("long").alias(name))

    segments_df = sliced_df.groupBy(*by, _SLICE_COL).agg(
        count("*").alias("_size"), F.min(_INDEX_COL).alias("_first")
    )
    offsets_df = segments_df.select(
        *by, _SLICE_COL, (_preceding_row_count(by) + 1 - col("_first")).alias("_shift")
    )
    row_number = col(_INDEX_COL) + col("_shift")
    return with_group_aggregates(sliced_df, offsets_df, [*by, _SLICE_COL]).select(
        *df.columns, row_number.alias(name)
    )


def with_running_values(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    totals: Mapping[str, ColumnOrName] | None = None,
    latest: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add cumulative columns within each group, up to and including the current row.

    ``totals`` defines running sums, which treat null as zero. ``latest`` defines forward-filled columns
    holding the last non-null value, which can be applied to a union to implement an as-of join.
    """
    zero = lit(0)
    totals = {name: coalesce(value, zero) for name, value in (totals or {}).items()}
    latest = {name: as_column(value) for name, value in (latest or {}).items()}

    sliced_df = _range_partition(df, [*by, *order_by])
    running_window = (
        Window.partitionBy(*by, _SLICE_COL)
        .orderBy(_INDEX_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_df = _repartition_by_slice(sliced_df).withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
        | {
            name: last(value, ignorenulls=True).over(running_window)
            for name, value in latest.items()
        }
    )
    if _is_single_slice(sliced_df):
        return local_df.drop(_SLICE_COL, _INDEX_COL)

    preceding_window = _preceding_slices_window(by)
    carryover_df = _summarize_split_groups(
        sliced_df,
        by,
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            max_by(value, when(value.isNotNull(), col(_INDEX_COL))).alias(name)
            for name, value in latest.items()
        ),
    ).select(
        *by,
        _SLICE_COL,
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in totals
        ),
        *(
            last(name, ignorenulls=True)
            .over(preceding_window)
            .alias(f"_carried_{name}")
            for name in latest
        ),
    )
    return join_null_safe(local_df, broadcast(carryover_df), [*by, _SLICE_COL]).select(
        *df.columns,
        *(
            (coalesce(f"_carried_{name}", zero) + col(name)).alias(name)
            for name in totals
        ),
        *(coalesce(name, f"_carried_{name}").alias(name) for name in latest),
    )


def with_bounded_window(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    radius: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns, such as lag and lead, that read at most ``radius`` rows in either direction.

    ``build_columns`` returns the columns for a given ordered window. Rows at least ``radius`` rows from
    both slice boundaries are computed within their slice. The rest are computed from the rows near the
    boundaries, of which there are at most ``4 * radius`` per slice.
    """
    sliced_df = _range_partition(df, [*by, *order_by])
    segment_cols = build_columns(
        Window.partitionBy(*by, _SLICE_COL).orderBy(_INDEX_COL)
    )
    if _is_single_slice(sliced_df):
        return sliced_df.withColumns(segment_cols).drop(_SLICE_COL, _INDEX_COL)

    slice_bounds_df = sliced_df.groupBy(_SLICE_COL).agg(
        F.min(_INDEX_COL).alias("_first"), F.max(_INDEX_COL).alias("_last")
    )
    annotated_df = sliced_df.join(broadcast(slice_bounds_df), _SLICE_COL)
    boundary_distance = least(
        col(_INDEX_COL) - col("_first"), col("_last") - col(_INDEX_COL)
    )
    annotated_df = annotated_df.select(
        *sliced_df.columns, boundary_distance.alias("_depth")
    )

    interior_df = (
        _repartition_by_slice(annotated_df)
        .withColumns(segment_cols)
        .filter(col("_depth") >= radius)
    )
    cross_slice_cols = build_columns(
        Window.partitionBy(*by).orderBy(_SLICE_COL, _INDEX_COL)
    )
    boundary_df = (
        annotated_df.filter(col("_depth") < 2 * radius)
        .withColumns(cross_slice_cols)
        .filter(col("_depth") < radius)
    )
    return interior_df.unionByName(boundary_df).drop(_SLICE_COL, _INDEX_COL, "_depth")


def average_rank(value_col: str, window: WindowSpec) -> Column:
    """Return the rank of a non-null value within its window partition, averaging the ranks of ties."""
    ordered_window = window.orderBy(asc_nulls_last(value_col))
    return (F.rank().over(ordered_window) + count(value_col).over(ordered_window)) / 2


def with_rank(
    df: DataFrame, by: Sequence[str], value_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Rank a non-null column within each group; ``key_cols`` distinguish rows with equal values.

    Adds ``rank`` (ascending from 1, with ties assigned their average rank) and ``value_count`` (the
    group size).
    """
    sliced_df = _range_partition(df, [*by, value_col, *key_cols], indexed=False)
    segment_window = Window.partitionBy(*by, _SLICE_COL)
    local_df = _repartition_by_slice(sliced_df).withColumns(
        {
            "rank": average_rank(value_col, segment_window),
            "value_count": count("*").over(segment_window),
        }
    )
    if _is_single_slice(sliced_df):
        return local_df.drop(_SLICE_COL)

    aggs = (
        count("*").alias("_size"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    )
    segments_df = _summarize_split_groups(sliced_df, by, *aggs).withColumns(
        {
            "_before": _preceding_row_count(by),
            "_total": F.sum("_size").over(Window.partitionBy(*by)),
        }
    )
    segments_df = broadcast(materialize(segments_df))
    boundary_ranks_df = broadcast(
        _rank_boundary_values(
            join_null_safe(sliced_df, segments_df, [*by, _SLICE_COL], "inner"),
            by,
            value_col,
        )
    )
    return join_null_safe(
        join_null_safe(local_df, segments_df, [*by, _SLICE_COL]),
        boundary_ranks_df,
        [*by, value_col],
    ).select(
        *df.columns,
        coalesce("_rank_at_cut", col("_before") + col("rank"), "rank").alias("rank"),
        coalesce("_total", "value_count").alias("value_count"),
    )


def _rank_boundary_values(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Rank the minimum and maximum of each segment of a split group, since their ties may span slices."""
    is_min = col(value_col) == col("_low")
    tie_counts_df = (
        df.filter(is_min | (col(value_col) == col("_high")))
        .groupBy(*by, value_col, "_low", "_before", "_size")
        .agg(count("*").alias("_ties"))
    )
    preceding_count = col("_before") + when(is_min, 0).otherwise(
        col("_size") - col("_ties")
    )
    rank = F.min(preceding_count) + (F.sum("_ties") + 1) / 2
    return tie_counts_df.groupBy(*by, value_col).agg(rank.alias("_rank_at_cut"))
