"""Exact near-duplicate search over embeddings, using tiled comparison with principal-component pruning.

Unit vectors are rotated onto their principal axes so that the leading dimensions carry the most energy. Each
pair's dot product is accumulated one block of dimensions at a time, and the pair is pruned as soon as the
partial sum plus the product of the two residual norms falls below the threshold. Vectors are partitioned into
tiles along the first dimension, and tiles that are too far apart on it are never compared.

Matching pairs are never stored: comparing two tiles yields a link count per vector and a spanning forest.
Identical vectors are deduplicated before comparison. Tile pairs are processed in waves, each materialized
before the next starts, so disk usage stays at a few copies of the vectors at any scale and losing an executor
only requires recomputing one wave. As with any exact method in high dimensions, runtime is still quadratic in
the number of distinct vectors that are close on the first dimension.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from peerworth.llm.arrays import sizes_to_offsets
from peerworth.llm.blocks import Batches
from peerworth.llm.components import find_components, union_edges
from peerworth.llm.tables import (
    deduplicate_by_key,
    materialize_sequentially,
    materialize_step,
)
from peerworth.scratch import materialize

# Fractions of the dimensions after which pairs are checked for pruning.
_PRUNING_CHECKPOINTS = (0, 1 / 4, 3 / 8, 1 / 2, 3 / 4)
_CHUNK_ROWS = 32
_BANDS_PER_RADIUS = 2
_MIN_BAND_WIDTH = 0.01
# In each wave, a tile is compared with this many tiles in each direction.
_PARTNERS_PER_WAVE = 2
# Tolerance on the bounds, so that floating-point rounding never prunes a matching pair.
_EPSILON = 1e-9
_TILE_RESULT_SCHEMA = "vec_id long, links long, root long"


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, tile_rows: int = 8192
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of direct links), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether that id is its own). Vectors that are null, empty or
    all zeros, or that contain a null or non-finite value, are never linked, nor are vectors of different
    lengths. ``tile_rows`` controls task size and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    vectors = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    return materialize_step(
        embeddings.sparkSession,
        partial(_assign_components, vectors, threshold, tile_rows),
    )


def _is_valid_vector(col_name: str) -> Column:
    is_finite = forall(col_name, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(col_name, lambda x: x != 0)


def _assign_components(
    vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    spark = vectors.sparkSession
    valid_df = vectors.filter(_is_valid_vector("embedding"))
    aggregates = F.min("vec_id").alias("first"), count("*").alias("copies")
    distinct_df = materialize(valid_df.groupBy("embedding").agg(*aggregates))
    dims = [
        row[0]
        for row in distinct_df.groupBy(size("embedding"))
        .count()
        .filter("count > 1")
        .collect()
    ]
    vectors_by_dim = {dim: distinct_df.filter(size("embedding") == dim) for dim in dims}
    waves = (
        _compare_tiles_in_waves(df, dim, threshold, tile_rows)
        for dim, df in vectors_by_dim.items()
    )
    tile_results = materialize_sequentially(
        spark, chain.from_iterable(waves), _TILE_RESULT_SCHEMA
    )

    components = find_components(
        tile_results.select(col("vec_id").alias("a"), col("root").alias("b")), "first"
    )
    link_counts = tile_results.groupBy(col("vec_id").alias("first")).agg(
        F.sum("links").alias("links")
    )
    exact_duplicates = valid_df.join(
        distinct_df.filter("copies > 1"), "embedding"
    ).drop("embedding")
    members = vectors.select("vec_id").join(
        materialize(exact_duplicates), "vec_id", "left"
    )
    members = members.withColumn("first", coalesce("first", "vec_id"))
    component_id = coalesce("component_id", "first")
    return members.join(
        materialize(link_counts.join(components, "first", "left")), "first", "left"
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, by descending eigenvalue."""

    def sum_moments(batches: Batches) -> Batches:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            total += unit_vectors.T @ unit_vectors
        indices = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"place": indices, "moment": total.ravel()[indices]})

    moments = (
        vectors.select("embedding")
        .mapInArrow(sum_moments, "place long, moment double")
        .groupBy("place")
        .sum("moment")
    )
    indices, sums = (column.to_numpy() for column in moments.toArrow().columns)
    return np.linalg.eigh(np.bincount(indices, sums, dim * dim).reshape(dim, dim))[1][
        :, ::-1
    ].copy()


def _compare_tiles_in_waves(
    vectors: DataFrame, dim: int, threshold: float, tile_rows: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per wave, comparing each tile with the tiles in bands within the threshold's radius."""
    axes = _compute_principal_axes(vectors, dim)
    width = max(
        math.sqrt(2 - 2 * threshold + _EPSILON) / _BANDS_PER_RADIUS, _MIN_BAND_WIDTH
    )

    @arrow_udf("int")
    def assign_band(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            (
                (_l2_normalize(_to_scaled_matrix(embeddings)) @ axes[:, 0] + 1) / width
            ).astype(np.int32)
        )

    banded = materialize(vectors.withColumn("band", assign_band("embedding")))
    bands, sizes = (
        column.to_numpy() for column in banded.groupBy("band").count().toArrow().columns
    )
    offsets = np.pad(
        sizes_to_offsets(np.ceil(np.bincount(bands, sizes) / tile_rows).astype(int)),
        _BANDS_PER_RADIUS,
        "edge",
    )

    def first_tile(band_shift: int) -> Column:
        return lit(offsets.tolist())[col("band") + _BANDS_PER_RADIUS + band_shift]

    tiled = banded.withColumn(
        "tile", first_tile(0) + pmod(xxhash64("first"), first_tile(1) - first_tile(0))
    )
    in_range = col("partner").between(
        first_tile(-_BANDS_PER_RADIUS), first_tile(_BANDS_PER_RADIUS + 1) - 1
    )
    pair_key = least("tile", "partner").alias("low"), greatest("tile", "partner").alias(
        "high"
    )
    max_partners = (
        offsets[bands + 2 * _BANDS_PER_RADIUS + 1] - offsets[bands + _BANDS_PER_RADIUS]
    ).max()
    for min_step in range(0, max_partners, _PARTNERS_PER_WAVE):
        steps = sorted(
            {
                sign * step
                for step in range(min_step, min_step + _PARTNERS_PER_WAVE)
                for sign in (1, -1)
            }
        )
        paired = tiled.withColumn("step", explode(lit(steps))).withColumn(
            "partner", col("tile") + col("step")
        )
        paired = paired.filter(in_range).select(
            *pair_key, (col("step") < 0).alias("is_high"), *vectors.columns
        )
        yield paired.groupBy("low", "high").applyInArrow(
            lambda tile_pair: _compare_tile_pair(tile_pair, axes, threshold),
            _TILE_RESULT_SCHEMA,
        )


def _compare_tile_pair(
    tile_pair: pa.Table, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Compare two tiles, or a tile with itself, and return each linked vector's local link count and root."""
    is_high = tile_pair["is_high"].to_numpy()
    order = np.argsort(is_high, kind="stable")
    split = np.count_nonzero(~is_high)
    ids, copies = (tile_pair[name].to_numpy()[order] for name in ("first", "copies"))
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for src, dst in _find_similar_pairs(
        _to_scaled_matrix(tile_pair["embedding"])[order], split, axes, threshold
    ):
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        union_edges(roots, src, dst)
    return pa.table({"vec_id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    vectors: np.ndarray, split: int, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of similar pairs, one chunk of rows at a time.

    Compares ``vectors[:split]`` with ``vectors[split:]``, or with itself if the latter is empty.
    """
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    rotated = _l2_normalize(vectors) @ axes
    cuts = [math.ceil(fraction * len(axes)) for fraction in _PRUNING_CHECKPOINTS]
    # Append the residual norm as an extra dimension, so one product gives the partial sum plus a bound on the rest.
    blocks = [
        np.c_[rotated[:, low:high], np.linalg.norm(rotated[:, high:], axis=1)]
        for low, high in pairwise(cuts)
    ]
    for row_start in range(0, split, _CHUNK_ROWS):
        col_start = split if split < len(vectors) else row_start
        rows = np.arange(row_start, min(row_start + _CHUNK_ROWS, split))
        cols = np.arange(col_start, len(vectors))
        upper_bounds = blocks[0][rows] @ blocks[0][col_start:].T
        for prev_block, block in pairwise([*blocks, None]):
            is_candidate = upper_bounds >= threshold - _EPSILON
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            rows, cols = rows[row_mask], cols[col_mask]
            if block is None or not len(rows):
                break
            sums = upper_bounds[np.ix_(row_mask, col_mask)] - np.outer(
                prev_block[rows, -1], prev_block[cols, -1]
            )
            upper_bounds = sums + block[rows] @ block[cols].T
        if len(rows):
            cosines = (
                vectors[rows]
                @ vectors[cols].T
                / np.sqrt(np.outer(sq_norms[rows], sq_norms[cols]))
            )
            i, j = np.nonzero((cosines >= threshold) & (rows[:, None] < cols))
            yield rows[i], cols[j]
