"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors (see ``count_tree``).

A corpus-wide tree would not fit in one task, so a tree is built per neighbourhood (see ``neighbourhoods``).
Oversized neighbourhoods are split into tiles. The first pass searches each tile separately, along with a few
bridge documents from the next tile, which connects a duplicate cluster of any size in linear time. The second
pass compares only the *outliers*, documents outside the neighbourhood's largest component, with the other tiles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from peerworth.llm.arrays import sizes_to_offsets, concat_ranges
from peerworth.llm.blocks import Batches
from peerworth.llm.components import find_components
from peerworth.llm.count_tree import find_spanning_edges
from peerworth.llm.neighbourhoods import (
    SimilarityConfig,
    neighbourhoods,
    compute_shingle_sets,
    tile_count,
)
from peerworth.llm.tables import materialize_step, prepare_texts
from peerworth.llm.words import iter_slabs
from peerworth.operators.frames import broadcast_if_small, with_group_aggregates
from peerworth.scratch import materialize

_BRIDGE_DOCS_PER_TILE = 32


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component) per document.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle length yields
    one shingle. A null or wordless text has no shingles and matches nothing, not even another such text.
    The similarity threshold is inclusive.
    """
    return materialize_step(
        documents.sparkSession,
        partial(_assign_components, prepare_texts(documents), similarity),
    )


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    spark = documents.sparkSession
    members = materialize_step(spark, partial(neighbourhoods, documents, similarity))
    sets = materialize_step(
        spark,
        partial(_build_shingle_sets, documents, members, similarity.shingle_words),
    )
    edges = materialize_step(
        spark,
        partial(
            _find_similarity_edges,
            _build_intra_tile_cells(members),
            sets,
            similarity.percent,
        ),
    )
    components = find_components(edges, "doc_id")
    multi_tile_members = members.filter("tiles > 1")
    if not multi_tile_members.isEmpty():
        cross_tile_edges = materialize_step(
            spark,
            lambda: _find_similarity_edges(
                _build_tile_pair_cells(multi_tile_members, components, similarity),
                sets,
                similarity.percent,
            ),
        )
        if not cross_tile_edges.isEmpty():
            components = find_components(edges.union(cross_tile_edges), "doc_id")
    labelled = sets.drop("shingles").join(
        broadcast_if_small(components), "doc_id", "left"
    )
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _build_shingle_sets(
    documents: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Return every document's shingle count, plus the shingle set for documents that are in a neighbourhood."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            batch_member_ids = batch["doc_id"].filter(batch["is_member"]).to_numpy()
            for slab in iter_slabs([batch]):
                shingles, sizes = compute_shingle_sets(slab, shingle_words)
                output_sizes = sizes * np.isin(slab.ids, batch_member_ids)
                shingle_lists = pa.ListArray.from_arrays(
                    sizes_to_offsets(output_sizes),
                    shingles[concat_ranges(sizes_to_offsets(sizes)[:-1], output_sizes)],
                )
                yield pa.record_batch(
                    {"doc_id": slab.ids, "n_shingles": sizes, "shingles": shingle_lists}
                )

    member_ids = materialize(
        members.select("doc_id", lit(True).alias("is_member")).distinct()
    )
    flagged_docs = documents.join(broadcast_if_small(member_ids), "doc_id", "left")
    return flagged_docs.mapInArrow(
        shingle_batches, "doc_id long, n_shingles long, shingles array<long>"
    )


def _random_index(upper_bound: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), upper_bound)


def _build_intra_tile_cells(members: DataFrame) -> DataFrame:
    """Build one cell per tile, replicating a few bridge documents from the next tile to connect the two."""
    tile = _random_index(col("tiles"))
    is_bridge = (tile > 0) & (
        _random_index(col("members"), seed=1) < col("tiles") * _BRIDGE_DOCS_PER_TILE
    )
    assigned_tile = explode(
        when(is_bridge, array(tile, tile - 1)).otherwise(array(tile))
    )
    cells = members.select(
        "neighbourhood",
        assigned_tile.alias("tile"),
        "doc_id",
        col("doc_id").alias("label"),
    )
    return cells.withColumn("partner", col("tile"))


def _build_tile_pair_cells(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build cells that pair each outlier tile with itself and every other tile in its neighbourhood."""
    labelled = members.join(broadcast_if_small(components), "doc_id", "left")
    labelled = labelled.select(
        "neighbourhood",
        "doc_id",
        "size",
        coalesce("component_id", "doc_id").alias("label"),
    )
    component_sizes = labelled.groupBy("neighbourhood", "label").count()
    largest_components = component_sizes.groupBy("neighbourhood").agg(
        F.max(struct("count", "label"))["label"].alias("main")
    )
    labelled = with_group_aggregates(labelled, largest_components, ["neighbourhood"])

    is_outlier = col("label") != col("main")
    outlier_tiles = col("stray_tiles")
    main_tiles = col("main_tiles")
    tile_counts = labelled.groupBy("neighbourhood").agg(
        tile_count(when(is_outlier, col("size")), similarity).alias("stray_tiles"),
        tile_count(when(~is_outlier, col("size")), similarity).alias("main_tiles"),
    )
    tile = when(is_outlier, _random_index(outlier_tiles)).otherwise(
        outlier_tiles + _random_index(main_tiles)
    )
    partners = sequence(
        lit(0),
        when(is_outlier, outlier_tiles + main_tiles).otherwise(outlier_tiles) - 1,
    )
    paired = with_group_aggregates(labelled, tile_counts, ["neighbourhood"]).filter(
        outlier_tiles.isNotNull()
    )
    paired = paired.withColumn("tile", tile).withColumn("partner", explode(partners))
    min_tile = least("tile", "partner")
    max_tile = greatest("tile", "partner")
    return paired.select(
        "neighbourhood",
        min_tile.alias("tile"),
        max_tile.alias("partner"),
        "doc_id",
        "label",
    )


def _find_similarity_edges(
    cells: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between the labels of similar documents, building one tree per cell."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        tokens = pc.list_flatten(cell["shingles"]).to_numpy()
        edges = find_spanning_edges(
            tokens, cell["n_shingles"].to_numpy(), cell["label"].to_numpy(), percent
        )
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    cells_with_shingles = sets.join(broadcast_if_small(materialize(cells)), "doc_id")
    return cells_with_shingles.groupBy("neighbourhood", "tile", "partner").applyInArrow(
        find_cell_edges, "a long, b long"
    )
