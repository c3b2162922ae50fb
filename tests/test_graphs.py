"""Test graph operators against pure Python reference implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from peerworth.operators.graphs import (
    connected_components,
    resolve_link_chains,
    link_members_sharing_two_groups,
)
from tests.compare import assert_same_rows


def compute_expected_components(edges) -> list[tuple]:
    """Return (node, root) for every non-root node, where the root is the minimum node in its component."""
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def test_resolve_link_chains_handles_deep_chains_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    other_links = [
        (500, None),
        (501, 500),
        (600, 600),
        (700, 701),
        (701, 702),
        (702, 700),
        (703, 700),
    ]
    result = resolve_link_chains(
        spark.createDataFrame(chain + other_links, "node int, target int")
    )
    expected = [(node, 300, 300 - node) for node in range(300)] + [
        (500, 500, 0),
        (501, 500, 1),
    ]
    assert_same_rows(
        result, expected + [(node, None, None) for node in (600, 700, 701, 702, 703)]
    )


def test_connected_components_handles_long_path_hub_and_random_edges(spark):
    rng = Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((node, 999) for node in range(300, 500)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        compute_expected_components(edges),
    )


@pytest.mark.parametrize("seed", range(3))
def test_shared_group_links_yield_same_components_as_all_pairs(spark, seed):
    rng = Random(seed)
    groups = [
        set(rng.choices([*range(120), *[0] * 20], k=rng.choice([2, 3, 5, 8])))
        for _ in range(50)
    ]
    groups.append(set(rng.sample(range(120), 30)))
    pair_counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    memberships = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    links = link_members_sharing_two_groups(
        spark.createDataFrame(memberships, "`group` int, member int")
    ).collect()
    assert_same_rows(
        compute_expected_components(links),
        compute_expected_components([pair for pair, n in pair_counts.items() if n > 1]),
    )


def test_link_count_is_bounded_with_large_groups_hub_member_and_duplicate_groups(spark):
    large_groups = [
        (-start, member) for start in (1, 2) for member in range(start, 3000)
    ]
    hub_groups = [
        (group, member) for group in range(1, 3000) for member in (2999, group - 1)
    ]
    duplicate_groups = [
        (group, member) for group in range(5000, 5300) for member in range(5000, 5200)
    ]
    memberships_df = spark.createDataFrame(
        large_groups + hub_groups + duplicate_groups, "`group` int, member int"
    )
    links_df = link_members_sharing_two_groups(memberships_df)
    assert links_df.count() <= 2 * 3000 + 200
    assert connected_components(links_df).groupBy("root").count().orderBy(
        "root"
    ).collect() == [(1, 2998), (5000, 199)]
