"""Helpers for reading corpus tables, deduplicating them by key, and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from peerworth.operators.frames import broadcast_if_small
from peerworth.scratch import materialize, materialize_and_clean_up, new_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_by`` value for each key.

    The check for duplicates shuffles only the key column.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    join_condition = df[key] == duplicate_keys[key]
    duplicate_rows = df.join(duplicate_keys, join_condition, "left_semi").select(
        key, struct("*").alias("row")
    )
    max_row = max_by("row", struct(col("row")[order_by], to_json("row")))
    deduplicated = duplicate_rows.groupBy(key).agg(max_row.alias("row")).select("row.*")
    return df.join(duplicate_keys, join_condition, "left_anti").union(deduplicated)


def id_and_text_columns(key: str = "doc_id") -> tuple[Column, Column]:
    """Return the standard task input columns: the key cast to long, and ``text`` with nulls as empty strings."""
    return col(key).cast("long"), coalesce(col("text").cast("string"), lit("")).alias(
        "text"
    )


def prepare_texts(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the key and ``text`` columns, deduplicated by key and free of nulls."""
    return deduplicate_by_key(df.select(*id_and_text_columns(key)), key)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_step(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` in the shared scratch folder and delete its intermediate files.

    Spark would otherwise keep the step's shuffle files until a later garbage collection.
    """
    with _shuffle_cleanup_enabled(spark):
        return materialize_and_clean_up(spark, build)


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Append the DataFrames to one table, deleting each one's shuffle files before computing the next."""
    path = new_scratch_folder(spark)
    spark.createDataFrame([], schema).limit(0).write.parquet(path)
    with _shuffle_cleanup_enabled(spark):
        for df in dfs:
            df.write.parquet(path, mode="append")
    return spark.read.schema(schema).parquet(path)
