"""Join-based graph algorithms. Each takes a logarithmic number of iterations and materializes every one."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from peerworth.operators.frames import with_group_aggregates
from peerworth.scratch import materialize, materialize_and_clean_up


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s single, nullable ``target`` to a terminal node, using pointer jumping.

    Returns ``node``, ``end`` and ``hops``; the last two are null if the path leads into a cycle.
    Each iteration doubles the distance covered. If any open path has a terminal node, the one closest
    to it resolves in the next iteration, so an iteration that resolves nothing leaves only cycles.
    """
    paths = materialize(
        links.select(
            "node",
            coalesce("target", "node").alias("end"),
            isnotnull("target").cast("long").alias("hops"),
            isnotnull("target").alias("open"),
        )
    )
    prev_open_count = None
    open_count = paths.filter("open").count()
    while open_count not in (0, prev_open_count):
        successors = paths.select(
            col("node").alias("end"), struct("end", "hops", "open").alias("ahead")
        )
        extended = (
            paths.filter("open")
            .join(successors, "end", "left")
            .select(
                "node",
                coalesce("ahead.end", "end").alias("end"),
                (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
                coalesce("ahead.open", lit(False)).alias("open"),
            )
        )
        paths = materialize(paths.filter("NOT open").unionByName(extended))
        prev_open_count = open_count
        open_count = paths.filter("open").count()
    return paths.select(
        "node", *(when(~col("open"), col(n)).alias(n) for n in ("end", "hops"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to ``root``, the smallest node in its component.

    Roots have no row of their own. This is the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond". A node's minimum neighbour is
    computed with an aggregate, so no task ever holds all the neighbours of a high-degree node.
    """
    oriented = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(oriented.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize_and_clean_up(
            edges.sparkSession, partial(_run_star_iteration, edges)
        )
    return edges


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges)))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").isEmpty()


def link_members_sharing_two_groups(memberships: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) that connect exactly the members sharing two groups, directly or transitively.

    ``memberships`` holds distinct (``group``, ``member``) pairs. A cheap first pass tries to link each
    member to the smallest member of its group. A group where this succeeds for every member, as it does
    for duplicate groups, adds no further connectivity and is excluded from the full search.
    """
    min_members = memberships.groupBy("group").agg(F.min("member").alias("a"))
    candidates = (
        with_group_aggregates(memberships, min_members, ["group"])
        .withColumnRenamed("member", "b")
        .filter("a <> b")
    )
    confirmed = materialize(
        candidates.groupBy("a", "b").count().filter("count > 1").drop("count")
    )
    unresolved_groups = materialize(
        candidates.join(confirmed, ["a", "b"], "left_anti").select("group").distinct()
    )
    return confirmed.unionByName(
        _find_four_cycle_edges(
            materialize(memberships.join(unresolved_groups, "group"))
        )
    )


def _find_four_cycle_edges(memberships: DataFrame) -> DataFrame:
    """Link members that share two groups by finding the four-cycle they form from its highest-degree vertex.

    Each membership then costs the smaller of its two degrees (Chiba and Nishizeki, "Arboricity and Subgraph
    Listing Algorithms"), so neither a huge group nor a member of very many groups is expanded into pairs.
    """
    edges = memberships
    for side in ("group", "member"):
        degrees = memberships.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        edges = edges.join(materialize(degrees.filter(col(f"{side}_degree") > 1)), side)
    edges = materialize(edges)
    member_ranks_higher = col("member_degree") >= col("group_degree")

    member_pairs = (
        _find_wedges(edges, "member", "group", member_ranks_higher)
        .groupBy("top", "other")
        .count()
    )
    direct_edges = member_pairs.filter("count > 1").select(
        col("top").alias("a"), col("other").alias("b")
    )

    # All the members that two groups have in common are connected, so a star centred on one is enough.
    shared_members = materialize(
        _find_wedges(edges, "group", "member", ~member_ranks_higher)
    )
    centres = shared_members.groupBy("top", "other").agg(
        F.min("member").alias("a"), count("*").alias("size")
    )
    star_edges = shared_members.join(
        materialize(centres.filter("size > 1")), ["top", "other"]
    )
    return direct_edges.unionByName(star_edges.select("a", col("member").alias("b")))


def _find_wedges(
    edges: DataFrame, end_col: str, middle_col: str, end_ranks_higher: Column
) -> DataFrame:
    """Return the two-edge paths ``top`` - middle - ``other`` in which ``top`` has the highest degree."""
    rank_key = struct(
        col(f"{end_col}_degree").alias("degree"), col(end_col).alias("id")
    )
    top_edges = edges.filter(end_ranks_higher).select(middle_col, rank_key.alias("top"))
    other_edges = edges.select(middle_col, rank_key.alias("other"))
    wedges = top_edges.join(other_edges, middle_col).filter(col("other") < col("top"))
    return wedges.select(
        col("top.id").alias("top"), middle_col, col("other.id").alias("other")
    )
