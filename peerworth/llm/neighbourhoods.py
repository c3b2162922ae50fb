"""Group a corpus into small overlapping candidate sets (*neighbourhoods*) so that any two similar documents share one.

This uses prefix filtering: with shingles ordered rarest first, two similar sets must share a shingle within roughly
the first quarter of each. Every shingle is assigned the id of one representative document that contains it, and a
document joins the neighbourhoods with its prefix shingles' ids. Most documents have only unique shingles in their
prefix and join none.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from peerworth.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    is_run_start,
    concat_ranges,
)
from peerworth.llm.blocks import (
    BLOCK_SCHEMA,
    Batches,
    HotKeys,
    compute_bucket_count,
    partition_into_blocks,
    estimate_hot_keys,
    map_buckets,
)
from peerworth.llm.count_tree import is_similar
from peerworth.llm.words import Slab, hash_ngrams, iter_slabs, split_words
from peerworth.operators.frames import broadcast_if_small
from peerworth.scratch import materialize

_SHUFFLE_BATCH_BYTES = 2**22
# Fixed per-document overhead, measured in shingles, so that tiles of very short texts are also bounded in size.
_ROW_WEIGHT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of ``shingle_words``-grams have a Jaccard similarity of at least ``percent``.

    The other fields only tune task sizes and never affect results: the bytes of text per counting bucket,
    the frequency at which a shingle is salted across all buckets, and the number of shingles per tile.
    """

    shingle_words: int = 5
    percent: int = 75
    bucket_bytes: int = 2**23
    hot_shingles: int = 20_000
    tile_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1."
            )


def compute_shingle_sets(
    slab: Slab, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, concatenated into one array, and the shingle count per text."""
    shingles, offsets = hash_ngrams(split_words(slab), shingle_words)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[offsets[offsets < len(shingles)]] = True
    return shingles[is_first_occurrence], np.diff(
        sizes_to_offsets(is_first_occurrence)[offsets]
    )


def tile_count(size: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of tiles needed to hold shingle sets of the given sizes."""
    return ceil(F.sum(size + _ROW_WEIGHT) / similarity.tile_shingles)


def neighbourhoods(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``neighbourhood``'s documents (``doc_id``, set ``size``) with its ``members`` and ``tiles`` counts."""
    buckets = compute_bucket_count(documents, similarity.bucket_bytes)
    hot = estimate_hot_keys(
        documents,
        partial(_emit_shingle_postings, similarity.shingle_words),
        similarity.hot_shingles,
    )
    postings = documents.mapInArrow(
        partial(_partition_shingles, similarity.shingle_words, hot, buckets),
        BLOCK_SCHEMA,
    )
    shared_postings = map_buckets(
        postings,
        buckets,
        (np.int64, np.int64, np.int32),
        partial(_count_document_frequencies, hot, buckets),
        BLOCK_SCHEMA,
    )
    dtypes = (np.int64, np.int32, np.int64, np.int64)
    schema = "neighbourhood long, doc_id long, size long, reach long"
    members = materialize(
        map_buckets(
            shared_postings,
            buckets,
            dtypes,
            partial(_assign_neighbourhoods, similarity.percent),
            schema,
        )
    )

    neighbourhood_stats = members.groupBy("neighbourhood").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        tile_count(col("size"), similarity).alias("tiles"),
    )
    members = members.join(
        broadcast_if_small(materialize(neighbourhood_stats.filter("members > 1"))),
        "neighbourhood",
    )
    can_meet_threshold = is_similar(
        col("reach"), col("size"), col("least_size"), similarity.percent
    )
    return members.filter(can_meet_threshold).drop("reach", "least_size")


def _emit_shingle_postings(shingle_words: int, batches: Batches) -> Batches:
    for slab in iter_slabs(batches):
        shingles, sizes = compute_shingle_sets(slab, shingle_words)
        yield pa.record_batch({"key": shingles, "doc_id": np.repeat(slab.ids, sizes)})


def _partition_shingles(
    shingle_words: int, hot: HotKeys, buckets: int, batches: Batches
) -> Batches:
    """Partition shingles into buckets for counting. Hot shingles need no counting and are salted to avoid skew."""
    for slab in iter_slabs(batches, _SHUFFLE_BATCH_BYTES):
        shingles, sizes = compute_shingle_sets(slab, shingle_words)
        doc_id = np.repeat(slab.ids, sizes)
        salted_keys = shingles + doc_id * hot.find(shingles)[0]
        yield partition_into_blocks(
            salted_keys,
            buckets,
            [shingles, doc_id, np.repeat(sizes.astype(np.int32), sizes)],
        )


def _count_document_frequencies(
    hot: HotKeys,
    buckets: int,
    shingle: np.ndarray,
    doc_id: np.ndarray,
    size: np.ndarray,
):
    """Emit each shared shingle's document frequency and representative id for every document that contains it."""
    order = np.argsort(shingle)
    run_starts, run_lengths = find_equal_runs(shingle[order])
    doc_frequencies = run_lengths.copy()
    representative_ids = np.minimum.reduceat(doc_id[order], run_starts)
    is_hot, hot_indices = hot.find(shingle[order[run_starts]])
    doc_frequencies[is_hot], representative_ids[is_hot] = (
        hot.counts[hot_indices],
        hot.holders[hot_indices],
    )
    shared_runs = np.flatnonzero(is_hot | (run_lengths > 1))
    rows = order[concat_ranges(run_starts[shared_runs], run_lengths[shared_runs])]
    run_indices = np.repeat(shared_runs, run_lengths[shared_runs])
    return partition_into_blocks(
        doc_id[rows],
        buckets,
        [
            doc_id[rows],
            size[rows],
            doc_frequencies[run_indices],
            representative_ids[run_indices],
        ],
    )


def _assign_neighbourhoods(
    percent: int,
    doc_id: np.ndarray,
    size: np.ndarray,
    count: np.ndarray,
    name: np.ndarray,
):
    """Assign documents to neighbourhoods by prefix. ``reach`` is the maximum possible overlap from that shingle onward."""
    order = np.lexsort((name, count, doc_id))
    doc_id = doc_id[order]
    size = size[order].astype(np.int64)
    name = name[order]
    doc_starts, shared_counts = find_equal_runs(doc_id)
    max_overlap = np.repeat(doc_starts + shared_counts, shared_counts) - np.arange(
        len(doc_id)
    )
    rows = pa.table(
        {"neighbourhood": name, "doc_id": doc_id, "size": size, "reach": max_overlap}
    )
    prefix_rows = rows.filter(100 * max_overlap >= percent * size)
    deduplicated = prefix_rows.group_by(
        rows.column_names[:-1], use_threads=False
    ).aggregate([("reach", "max")])
    return pa.record_batch(
        [column.combine_chunks() for column in deduplicated.columns],
        names=rows.column_names,
    )
