"""Sigma clipping: iteratively drop values far from the mean until no outliers remain.

The retained values always form a contiguous range, so each group is sorted once and split into runs of
bounded length, each summarized by its count, mean and sum of squared deviations. Clipping operates on these
summaries and needs raw values only for the two runs that contain the range bounds. A new pass starts only
when a bound moves into another run, and it reads only the runs at a similar depth within their group.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
)

from peerworth.operators.frames import broadcast_if_small, union_all
from peerworth.operators.group_size import get_max_group_rows
from peerworth.operators.ordered import with_rank
from peerworth.scratch import materialize

# Pickle by value so that executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_COLUMNS = ["size", "mean", "squares", "least", "greatest"]
_STATE_SCHEMA = "value_count long, rounds int, kept_count long, clipped_mean double, low_value double, high_value double"


def clip_outliers(
    df: DataFrame, group_cols: Sequence[str], num_stddevs: float = 3.0
) -> DataFrame:
    """Sigma-clip the non-null ``value`` column per group. Return the round count and retained-value statistics."""
    group_cols = list(group_cols)
    runs = materialize(_build_sorted_runs(df, group_cols), partition_by=["depth"])
    summaries = runs.drop("values")
    schema = f"{df.select(*group_cols).schema.toDDL()}, {_STATE_SCHEMA}"
    low, high, run_min, run_max = map(
        col, ("low_value", "high_value", "least", "greatest")
    )

    def clip(group: pd.DataFrame) -> pd.DataFrame:
        return group.loc[:0, group_cols].assign(**_clip_group(group, num_stddevs))

    initial_state = {
        "value_count": 0,
        "rounds": 0,
        "low_value": -math.inf,
        "high_value": math.inf,
    }
    in_range = union_all([runs.where("depth = 0"), summaries.where("depth > 0")])
    in_range = in_range.withColumns(
        {name: lit(value) for name, value in initial_state.items()}
    )
    converged = []
    while True:
        states = materialize(in_range.groupBy(*group_cols).applyInPandas(clip, schema))
        converged.append(states.where(isnotnull("kept_count")))
        pending = broadcast_if_small(states.where(isnull("kept_count")))
        is_contained = (low <= run_min) & (run_max <= high)
        boundary_runs = runs.join(pending, group_cols).where(
            ~is_contained & (low <= run_max) & (run_min <= high)
        )
        if pending.isEmpty():
            return union_all(converged)
        depths = [
            row.depth for row in boundary_runs.select("depth").distinct().collect()
        ]
        in_range = union_all(
            [
                boundary_runs.where(col("depth").isin(depths)),
                summaries.join(pending, group_cols).where(is_contained),
            ]
        )


def _build_sorted_runs(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each run's summary and distinct ``values``. ``depth`` is its log distance from the nearer group end."""
    run_length = get_max_group_rows(df.sparkSession)
    value = col("value")
    weight = col("weight")
    ranked = with_rank(
        df.groupBy(*group_cols, "value").agg(F.count("*").alias("weight")),
        group_cols,
        "value",
        [],
    )
    run, last_run = (
        floor((col(name) - 1) / run_length) for name in ("rank", "value_count")
    )
    depth = floor(log2(1 + least(run, last_run - run)))
    runs = ranked.groupBy(*group_cols, run.alias("run"), depth.alias("depth")).agg(
        F.sum(weight).alias("size"),
        (F.sum(value * weight) / F.sum(weight)).alias("mean"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        flatten(collect_list(array(value, weight))).alias("values"),
    )
    squared_deviations = "transform(values, (v, n) -> if(n % 2 = 0, pow(v - mean, 2) * values[n + 1], 0))"
    return runs.withColumn(
        "squares", expr(f"aggregate({squared_deviations}, 0D, (a, b) -> a + b)")
    )


def _clip_group(runs: pd.DataFrame, num_stddevs: float) -> dict[str, object]:
    """Clip until convergence, or until a bound falls inside a run whose raw values are not loaded."""
    value_count, rounds, low, high = runs.loc[
        0, ["value_count", "rounds", "low_value", "high_value"]
    ]
    state = {
        "value_count": value_count or runs["size"].sum(),
        "kept_count": None,
        "clipped_mean": None,
    }
    values, weights = np.concatenate([[], *runs["values"].dropna()]).reshape(-1, 2).T
    value_summaries = np.array([weights, values, np.zeros_like(values), values, values])
    summaries = np.hstack(
        [
            value_summaries,
            runs.loc[runs["values"].isna(), _SUMMARY_COLUMNS].to_numpy(float).T,
        ]
    )
    while True:
        summaries = summaries[:, (low <= summaries[-1]) & (summaries[-2] <= high)]
        sizes, means, sum_squares, mins, maxes = summaries
        if mins.min() < low or maxes.max() > high:
            break
        low = mins.min()
        high = maxes.max()
        count = sizes.sum()
        mean = np.average(means, weights=sizes)
        threshold = num_stddevs * math.sqrt(
            (sum_squares + sizes * (means - mean) ** 2).sum() / max(count - 1, 1)
        )
        if low == high or (mean - threshold <= low and high <= mean + threshold):
            state |= {"kept_count": int(count), "clipped_mean": mean}
            break
        low = max(low, mean - threshold)
        high = min(high, mean + threshold)
        rounds = rounds + 1
    return state | {"rounds": rounds, "low_value": low, "high_value": high}
