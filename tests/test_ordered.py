"""Test range-partitioned windows, percentiles and medians against pandas, on groups that span many partitions."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lag, lead, lit, nullif, spark_partition_id

from peerworth.operators import medians, ordered
from peerworth.operators.group_size import MAX_GROUP_ROWS_SETTING
from peerworth.operators.percentiles import with_approx_percentiles, with_percentiles

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data: most rows share one group, about half share one value, and ``gappy`` is almost always NaN."""
    rng = np.random.default_rng(5)
    groups = rng.choice([0, 1, 2, 3], NUM_ROWS, p=[0.05, 0.8, 0.149, 0.001])
    groups[0] = 9
    return pd.DataFrame(
        {
            "id": np.arange(NUM_ROWS),
            "team": groups,
            "value": np.where(
                rng.random(NUM_ROWS) < 0.5, 0.0, rng.standard_cauchy(NUM_ROWS).round(1)
            ),
            "smooth": rng.lognormal(0, 3, NUM_ROWS),
            "gappy": np.where(
                rng.random(NUM_ROWS) < 0.001, rng.random(NUM_ROWS), np.nan
            ),
        }
    )


@pytest.fixture
def rows(spark, skewed):
    return spark.createDataFrame(skewed).replace(float("nan"), None)


def to_pandas_sorted_by_id(df) -> pd.DataFrame:
    return df.toPandas().sort_values("id", ignore_index=True)


def test_range_partition_balances_skewed_groups_and_values(rows):
    sizes = (
        ordered._range_partition(rows, ["team", "value", "id"])
        .groupBy("_slice")
        .count()
        .toPandas()["count"]
    )
    assert len(sizes) == 7 and sizes.max() < 1.5 * NUM_ROWS / 7


def test_each_range_partition_is_ranked_in_separate_task(rows):
    sizes_df = (
        ordered.with_rank(rows, [], "value", ["id"])
        .groupBy(spark_partition_id())
        .agg(count("rank"))
    )
    assert (
        len(sizes_df.collect()) == 7
        and max(size for _, size in sizes_df.collect()) < 1.5 * NUM_ROWS / 7
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_pandas(rows, skewed, by):
    sorted_pdf = skewed.assign(everyone=0).sort_values(["value", "id"])
    expected = sorted_pdf.groupby(by or "everyone").cumcount().sort_index() + 1
    assert (
        to_pandas_sorted_by_id(
            ordered.with_row_number(rows, by, ["value", "id"])
        ).position.tolist()
        == expected.tolist()
    )


def test_running_sum_and_forward_fill_cross_partition_boundaries(rows, skewed):
    result = to_pandas_sorted_by_id(
        ordered.with_running_values(
            rows, ["team"], ["id"], totals={"sum": "gappy"}, latest={"last": "gappy"}
        )
    )
    np.testing.assert_allclose(
        result["sum"], skewed.gappy.fillna(0).groupby(skewed.team).cumsum()
    )
    np.testing.assert_array_equal(result["last"], skewed.groupby("team").gappy.ffill())


def test_null_key_is_treated_as_regular_group(rows):
    null_key_df = rows.withColumn("team", nullif("team", lit(1)))
    positions = [
        to_pandas_sorted_by_id(ordered.with_row_number(df, ["team"], ["id"])).position
        for df in (rows, null_key_df)
    ]
    assert positions[0].equals(positions[1])


@pytest.mark.parametrize(
    ("size", "reach"), [(NUM_ROWS, 1), (NUM_ROWS, 5), (20, 5), (70, 4)]
)
def test_lag_and_lead_cross_boundaries_even_with_small_partitions(
    rows, skewed, size, reach
):
    def build_window_columns(window):
        return {
            "before": lag("id", reach).over(window),
            "after": lead("id", reach).over(window),
        }

    result = to_pandas_sorted_by_id(
        ordered.with_bounded_window(
            rows.where(col("id") < size), ["team"], ["id"], reach, build_window_columns
        )
    )
    ids = skewed.head(size).groupby("team").id
    np.testing.assert_array_equal(result.before, ids.shift(reach))
    np.testing.assert_array_equal(result.after, ids.shift(-reach))


@pytest.mark.parametrize("limit", [4, NUM_ROWS])
def test_percentiles_match_pandas_average_ranks(rows, skewed, configure, limit):
    configure({MAX_GROUP_ROWS_SETTING: limit})
    metrics = ["value", "smooth", "gappy"]
    result = to_pandas_sorted_by_id(with_percentiles(rows, ["team"], metrics))
    for name in metrics:
        np.testing.assert_array_equal(
            result[f"{name}_pctile"], skewed.groupby("team")[name].rank(pct=True) * 100
        )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.none() | st.sampled_from([0.0, -0.0, 1.0]) | st.floats(-1e9, 1e9),
        min_size=1,
        max_size=40,
    )
)
def test_percentile_sum_depends_only_on_non_null_count(spark, values):
    df = spark.createDataFrame(
        [(0, *pair) for pair in enumerate(values)], "team int, id int, x double"
    )
    percentiles = to_pandas_sorted_by_id(
        with_percentiles(df, ["team"], ["x"])
    ).x_pctile.dropna()
    non_null_count = sum(value is not None for value in values)
    assert len(percentiles) == non_null_count
    assert percentiles.sum() == pytest.approx(
        50 * (non_null_count + 1) if non_null_count else 0
    )


def test_approx_percentiles_are_within_tolerance_and_monotonic(rows, skewed):
    metrics = ["value", "smooth", "gappy"]
    result = to_pandas_sorted_by_id(with_approx_percentiles(rows, ["team"], metrics))
    for name in metrics:
        estimate = result[f"{name}_pctile"]
        np.testing.assert_allclose(
            estimate, skewed.groupby("team")[name].rank(pct=True) * 100, atol=0.5
        )
        assert estimate.max() <= 100
        assert result.sort_values(name).groupby("team")[estimate.name].diff().min() >= 0
        assert result.groupby(["team", name])[estimate.name].nunique().max() == 1


@pytest.mark.parametrize("limit", [1, 100, NUM_ROWS])
def test_medians_are_exact(rows, skewed, configure, limit):
    configure({MAX_GROUP_ROWS_SETTING: limit})
    columns = ["value", "smooth", "gappy"]
    result = (
        medians.summarize(rows, ["team"], columns)
        .toPandas()
        .set_index("team")
        .sort_index()
    )
    for name in columns:
        grouped = skewed.groupby("team")[name]
        np.testing.assert_array_equal(result[f"{name}_median"], grouped.median())
        np.testing.assert_array_equal(result[f"{name}_count"], grouped.count())
        np.testing.assert_allclose(result[f"{name}_mean"], grouped.mean())


def test_large_group_median_bounds_distinct_values_per_task(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 100})
    row_count = 400_000
    df = spark.range(row_count).select(
        lit("all").alias("team"), (col("id") ** 2).alias("x")
    )
    banded_df, band_columns = medians._narrow_to_median_band(df, ["team"], ["x"])
    assert banded_df.select(band_columns["x"]).distinct().count() <= 100
    result = medians.compute_middle_values(df, ["team"], ["x"]).first()
    assert (result.lower, result.middle, result.upper) == tuple(
        (row_count // 2 + offset) ** 2 for offset in (-1, 0, 1)
    )


def test_medians_stay_exact_when_merging_many_uneven_sketches(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 50_000})
    row_count = 2_000_000
    column_exprs = {
        "in_order": "id",
        "scattered": f"pmod(id * 1000003, {row_count})",
        "folded": f"abs(2 * id - {row_count - 1})",
    }
    df = spark.range(row_count, numPartitions=300).selectExpr(
        "'all' AS team",
        *(f"double({expr}) AS {name}" for name, expr in column_exprs.items()),
    )
    summary = medians.summarize(df, ["team"], list(column_exprs)).first()
    assert [summary[f"{name}_median"] for name in column_exprs] == [
        (row_count - 1) / 2,
        (row_count - 1) / 2,
        row_count / 2,
    ]
