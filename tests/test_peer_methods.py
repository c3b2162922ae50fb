"""Test the iterative, geometric and pairwise jobs against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from peerworth import jobs
from peerworth.operators.clipping import clip_outliers
from peerworth.operators.frontier import assign_pareto_layers
from peerworth.operators.group_size import MAX_GROUP_ROWS_SETTING
from peerworth.operators.neighbours import find_nearest_neighbours
from peerworth.plans.audits.duplicates import find_duplicate_pairs
from peerworth.schemas import FINANCIALS, PERCENTILE_COLUMNS
from tests import small_market
from tests.compare import assert_same_rows, get_expected_result
from tests.tables import read_rows


def compute_expected_pareto_layers(cost: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Compute Pareto layers by repeatedly removing the non-dominated points."""
    weakly_dominates = (cost[:, None] <= cost) & (gain[:, None] >= gain)
    dominates = weakly_dominates & ~weakly_dominates.T
    layers = np.zeros(len(cost), dtype=int)
    while (unassigned := layers == 0).any():
        layers[unassigned & ~dominates[unassigned].any(axis=0)] = layers.max() + 1
    return layers


def validate_neighbours_and_get_recall(
    neighbours: pd.DataFrame, points: pd.DataFrame, key: str, k: int = 5
) -> float:
    """Validate a k-nearest-neighbour result and return its recall against an exact search."""
    vectors = points.to_numpy()
    k = min(k, len(points) - 1)
    neighbours = neighbours.sort_values([key, "distance", "neighbour"])
    assert neighbours.position.tolist() == list(range(1, k + 1)) * len(points)
    assert (
        neighbours[key] != neighbours.neighbour
    ).all() and not neighbours.duplicated([key, "neighbour"]).any()
    diffs = (
        points.loc[neighbours[key]].to_numpy()
        - points.loc[neighbours.neighbour].to_numpy()
    )
    np.testing.assert_allclose(neighbours.distance, np.linalg.norm(diffs, axis=1))
    kth_distances = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), k)[k]
        for vector in vectors
    ]
    return (
        neighbours.distance
        <= neighbours[key].map(pd.Series(kth_distances, points.index)) + 1e-9
    ).mean()


def sigma_clip_by_group(values: pd.DataFrame, by: list[str]) -> list[tuple]:
    """Sigma-clip each group at three standard deviations until no outliers remain, and return its summary statistics."""
    results = []
    for group, rows in values.groupby(by):
        inliers, iterations = rows.value, 0
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        results.append(
            (
                *group,
                len(rows),
                iterations,
                len(inliers),
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        )
    return results


def test_clipped_benchmarks_match_reference(spark, data_dir):
    values = get_expected_result(data_dir, "peer_values").to_pandas().dropna()
    assert_same_rows(
        jobs.clipped_benchmarks(spark, data_dir),
        sigma_clip_by_group(values, ["sector", "metric"]),
    )


@pytest.mark.parametrize("run_length", [20, 1000])
def test_clipping_iterates_until_no_outliers_remain(spark, configure, run_length):
    configure({MAX_GROUP_ROWS_SETTING: run_length})
    distributions = {
        "heavy": np.random.default_rng(4).standard_cauchy(500),
        "equal": [0.1] * 30,
        "lone": [5.0],
    }
    values = pd.concat(
        pd.DataFrame({"shape": name, "value": samples})
        for name, samples in distributions.items()
    )
    expected = sigma_clip_by_group(values, ["shape"])
    assert max(row[2] for row in expected) > 5
    assert_same_rows(clip_outliers(spark.createDataFrame(values), ["shape"]), expected)


def test_frontier_layers_match_reference(spark, data_dir):
    points = (
        get_expected_result(data_dir, "valuation_map")
        .to_pandas()
        .query("pe_ratio > 0")
        .dropna(subset="roe")
    )
    for _, rows in points.groupby("sector"):
        points.loc[rows.index, "layer"] = compute_expected_pareto_layers(
            rows.pe_ratio.to_numpy(), rows.roe.to_numpy()
        )
    expected = points.astype({"layer": int})[
        ["ticker", "sector", "pe_ratio", "roe", "layer"]
    ]
    assert_same_rows(
        jobs.valuation_frontier_layers(spark, data_dir),
        expected.itertuples(index=False),
    )


def test_pareto_layers_match_reference_across_grid_cells(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 30})
    rng = np.random.default_rng(2)
    line = np.arange(700.0)
    distributions = {
        "cloud": rng.random((2, 700)),
        "ties": rng.integers(0, 12, (2, 700)).astype(float),
        "chain": (line, -line),
        "front": (line, line),
        "band": (line, rng.normal(-line, 60)),
        "few": rng.random((2, 3)),
    }
    points = pd.concat(
        pd.DataFrame(
            {
                "shape": name,
                "cost": cost,
                "gain": gain,
                "wanted": compute_expected_pareto_layers(cost, gain),
            }
        )
        for name, (cost, gain) in distributions.items()
    )
    result = assign_pareto_layers(
        spark.createDataFrame(points), ["shape"], "cost", "gain"
    ).toPandas()
    assert len(result) == len(points) and (result.layer == result.wanted).all()


def test_capped_weights_match_reference(spark, data_dir):
    market_caps = {
        row["ticker"]: row["market_cap"] for row in read_rows(data_dir, "market_data")
    }
    valuation = get_expected_result(data_dir, "comparative_valuation").to_pandas()
    holdings = valuation.assign(cap=valuation.ticker.map(market_caps)).query(
        "composite_score > 0 and 0 < cap < inf"
    )
    expected = []
    for sector, rows in holdings.groupby("sector"):
        raw_weights, max_weight = rows.cap / rows.cap.sum(), 3 / len(rows)
        weights, is_capped = raw_weights, raw_weights < 0
        while (weights > max_weight).any():
            is_capped |= weights > max_weight
            weights = (
                raw_weights
                * (1 - max_weight * is_capped.sum())
                / raw_weights[~is_capped].sum()
            ).mask(is_capped, max_weight)
        expected += [
            (t, sector, c, r, max_weight, w)
            for t, c, r, w in zip(rows.ticker, rows.cap, raw_weights, weights)
        ]
    assert_same_rows(jobs.capped_portfolio_weights(spark, data_dir), expected)


def test_similar_companies_has_high_recall(spark, data_dir):
    valuation = get_expected_result(data_dir, "comparative_valuation").to_pandas()
    points = valuation.set_index("ticker")[list(PERCENTILE_COLUMNS)].dropna()
    assert (
        validate_neighbours_and_get_recall(
            jobs.similar_companies(spark, data_dir).toPandas(), points, "ticker"
        )
        >= 0.95
    )


def test_nearest_neighbours_handles_many_blocks_and_duplicate_points(spark):
    points = pd.DataFrame(
        np.random.default_rng(1).random((9000, 9)), columns=list("abcdefghi")
    )
    points.iloc[:3000] = points.iloc[0]
    df = spark.createDataFrame(points.reset_index(names="id"))
    neighbours = find_nearest_neighbours(
        df, "id", list(points.columns), 5, block_rows=256
    ).toPandas()
    assert validate_neighbours_and_get_recall(neighbours, points, "id") >= 0.95
    assert (neighbours.query("id < 3000").distance == 0).all()


@pytest.mark.parametrize("size", [1, 2, 6])
def test_nearest_neighbours_returns_all_pairs_for_small_input(spark, size):
    df = spark.range(size).selectExpr("id", "double(id * id) AS x")
    assert find_nearest_neighbours(df, "id", ["x"], 5).count() == size * (size - 1)


def test_pairs_from_large_duplicate_group_are_spread_across_partitions(spark):
    size = 1200
    statements = [
        small_market.make_statement(f"T{i}", year)
        for i in range(size)
        for year in (2023, 2024, 2025)
    ]
    pairs_df = find_duplicate_pairs(
        spark.createDataFrame(statements, FINANCIALS.schema)
    )
    partition_sizes = pairs_df.groupBy(spark_partition_id()).count().toPandas()["count"]
    assert (
        partition_sizes.sum() == pairs_df.distinct().count() == size * (size - 1) // 2
    )
    assert partition_sizes.max() < 0.4 * partition_sizes.sum()
