"""Tests for the Jaccard similarity join and its CountTree index against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from peerworth.llm.count_tree import CountTree
from peerworth.llm.jaccard import find_near_duplicates
from peerworth.llm.neighbourhoods import SimilarityConfig
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_dataframe,
    perturb_text,
    make_dataframe,
    find_connected_components,
    make_edge_case_texts,
    generate_text,
)


def brute_force_clusters(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingles, n = {}, similarity.shingle_words
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    def is_similar(a: set, b: set) -> bool:
        return (
            100 * len(a & b) >= similarity.percent * (len(a) + len(b) - len(a & b)) > 0
        )

    component_ids = find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]


def make_corpus() -> dict[int, str | None]:
    rng = Random(4)
    source_words = generate_text("road", 900).split()
    passage = generate_text("passage", 70)
    texts = [
        perturb_text(generate_text("hot", 150), n, rng.random() / 25)
        for n in range(200)
    ]
    texts += [generate_text("copied", 40)] * 60 + [generate_text("copied", 40).upper()]
    texts += [
        " ".join(source_words[start : start + 100])
        for start in rng.sample(range(800), 90)
    ]
    texts += [f"{passage} {generate_text(n, rng.randrange(30))}" for n in range(90)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 60))) for _ in range(80)]
    rng.shuffle(texts)
    return dict(enumerate(texts)) | make_edge_case_texts()


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(hot_shingles=30, tile_shingles=6000),
        SimilarityConfig(2, 90, tile_shingles=10_000),
    ],
)
def test_components_match_brute_force(spark, similarity):
    assert_same_rows(
        find_near_duplicates(
            make_edge_case_dataframe(spark, make_corpus()), similarity
        ),
        brute_force_clusters(make_corpus(), similarity),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: "a b c d e f g",
        2: "a b c d e f g h",
        3: "p q r s t u",
        4: "p q r s t u v",
        5: "A  b",
        6: "a\nB",
    }
    expected = [(1, 3, 1), (2, 4, 1), (3, 2, 3), (4, 3, 4), (5, 1, 5), (6, 1, 5)]
    assert_same_rows(
        find_near_duplicates(make_dataframe(spark, texts.items())), expected
    )


def test_count_tree_search_matches_linear_scan():
    rng = np.random.default_rng(0)
    points = rng.poisson(3, (20, 30))[rng.integers(20, size=700)] + rng.poisson(
        0.6, (700, 30)
    )
    sizes = points.sum(axis=1)
    tree = CountTree(points, sizes)
    tree.remove(np.arange(100))
    for point, size in zip(points[::9], sizes[::9]):
        max_overlap = np.minimum(points, point).sum(axis=1)
        candidates = np.flatnonzero(
            100 * max_overlap >= 75 * (size + sizes - max_overlap)
        )
        assert sorted(tree.search(point, size, 75)) == list(
            candidates[candidates >= 100]
        )
