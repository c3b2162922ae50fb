"""Tests for embedding near-duplicate detection against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from peerworth.llm.embedding_dedup import find_embedding_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_dataframe,
    find_connected_components,
    with_clashing_columns,
)

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


@pytest.mark.parametrize(
    ("threshold", "tile_rows"), [(0.95, 8192), (0.95, 60), (0.6, 200)]
)
def test_neighbour_counts_and_components_match_brute_force(spark, threshold, tile_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24)) * np.geomspace(3, 0.3, 24)
    vectors = centroids[np.minimum(rng.geometric(0.15, 900), 59)] + rng.normal(
        0, 0.33, (900, 24)
    )
    vectors[:200], vectors[200:210] = (
        vectors[300],
        vectors[300] * np.arange(2, 12)[:, None],
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(900, dtype=bool)
    component_ids = find_connected_components(
        range(900), np.argwhere(adjacency).tolist()
    )

    df = make_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    expected = [
        (
            vec_id,
            int(adjacency[vec_id].sum()),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(900)
    ]
    assert_same_rows(find_embedding_duplicates(df, threshold, tile_rows), expected)


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ]
    valid = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e200, 1e200]),
        (22, [1e-200, 1e-200]),
        (23, [-1.0, -1.0]),
    ]
    other_dimensions = [(30, [1.0, 1.0, 0.0]), (31, [2.0]), (32, [3.0]), (None, [3.0])]
    df = with_clashing_columns(
        make_dataframe(
            spark, [*enumerate(invalid), *valid, *other_dimensions], VECTOR_SCHEMA
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 23, 30)
    ]
    duplicates = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (31, 1, 31, True),
        (32, 1, 31, False),
    ]
    assert_same_rows(find_embedding_duplicates(df), singletons + duplicates)
