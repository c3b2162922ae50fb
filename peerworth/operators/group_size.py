"""Helpers for deciding whether a group is small enough to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_GROUP_ROWS_SETTING = "spark.peerworth.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the configured row count above which a group is split across multiple tasks."""
    limit = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
    if limit < 1:
        raise ValueError(f"{MAX_GROUP_ROWS_SETTING} must be at least 1, not {limit}.")
    return limit


def get_largest_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
