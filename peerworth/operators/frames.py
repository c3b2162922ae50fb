"""Common DataFrame helpers shared by the jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from peerworth import files
from peerworth.functions.numeric import ColumnOrName, as_column, finite_or_null
from peerworth.schemas import Table
from peerworth.scratch import materialize

MAX_BROADCAST_BYTES = 4 * 2**20


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer knows is empty and prunes from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(table.schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``right_df`` to ``left_df`` using null-safe key equality."""
    key_aliases = {key: f"_attached_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if its input files total at most ``MAX_BROADCAST_BYTES``.

    A larger one uses a shuffle join, in which Spark splits skewed partitions.
    """
    paths = df.inputFiles()
    sizes = (files.size(df.sparkSession, unquote(path)) for path in paths)
    is_small = paths and all(
        total_bytes <= MAX_BROADCAST_BYTES for total_bytes in accumulate(sizes)
    )
    return broadcast(df) if is_small else df


def with_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each group's aggregates to its rows. A window would shuffle the entire group to one task."""
    return join_null_safe(
        df, broadcast_if_small(materialize(aggregates_df)), group_cols
    )


def with_group_size(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the size of each row's group as ``output_col``."""
    return with_group_aggregates(
        df, df.groupBy(*group_cols).agg(count("*").alias(output_col)), group_cols
    )


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values in the given columns with null."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def to_long(
    df: DataFrame,
    id_cols: Sequence[ColumnOrName],
    label_col: str,
    variants: Mapping[str, Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Unpivot several value columns at once, producing one row per input row and variant.

    ``variants`` maps each value of ``label_col`` to that row's output columns.
    """
    structs = [
        struct(
            lit(variant).alias(label_col),
            *(as_column(c).alias(name) for name, c in value_cols.items()),
        )
        for variant, value_cols in variants.items()
    ]
    return df.select(*id_cols, inline(array(*structs)))


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns into (metric, value) rows, dropping null values."""
    long_df = df.unpivot(list(id_cols), list(metric_cols), "metric", "value")
    return long_df.filter(col("value").isNotNull())


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_cols``, with nulls sorting lowest.

    This uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in key_cols and name not in order_cols
    ]
    latest = F.max(struct(*order_cols, *value_cols)).alias("_newest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_newest.*")
        .select(*df.columns)
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Merge ``changes`` into ``target``, keeping the latest record for each key according to ``order_cols``.

    The merge is idempotent and independent of how changes are ordered or batched. When there are few
    changes, unaffected target rows pass through without a shuffle.
    """
    changes = materialize(get_latest_records(changes, key_cols, order_cols))
    candidates = target.join(changes, list(key_cols), "left_semi").unionByName(changes)
    return target.join(changes, list(key_cols), "left_anti").unionByName(
        get_latest_records(candidates, key_cols, order_cols)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in each task before the shuffle, so no task receives all of a large group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= n)


def distinct_values_subquery(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery that collects a calendar column's distinct values into a sorted array."""
    return df.select(column).distinct().agg(sort_array(collect_list(column))).scalar()


def filter_by_keys(df: DataFrame, **filters: object) -> DataFrame:
    """Return the rows that match the given column values. A value of None leaves that column unfiltered."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == value)
    return df
