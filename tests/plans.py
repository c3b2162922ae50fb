"""Helpers for configuring and inspecting Spark query plans."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from peerworth.operators.group_size import MAX_GROUP_ROWS_SETTING

# Force small tables through the large-scale code paths, in a time zone with DST transitions at midnight.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS_SETTING: 4,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.session.timeZone": "America/Santiago",
}

# Cartesian and nested-loop joins, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def checked_plans() -> Iterator[None]:
    """Fail if a DataFrame written or converted to Arrow or pandas in the block uses an unscalable operator."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            plan = get_physical_plan(df)
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ], plan
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        patch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow))
        patch.setattr(DataFrame, "toPandas", with_plan_check(DataFrame.toPandas))
        yield
