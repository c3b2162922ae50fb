"""Approximate nearest neighbour search that scales linearly with the number of points.

Points are sorted along several randomly rotated Z-order curves and split into fixed-size blocks.
Nearby points share a block on most curves, so each block is searched exactly and the candidates are
merged. Blocks are assigned by row number, so dense clusters and duplicate points cannot cause skew.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    floor,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from peerworth.operators.ordered import with_row_number
from peerworth.scratch import materialize

# Pickle by value so that executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BITS_PER_AXIS = 12
_CURVE_COUNT = 12


def find_nearest_neighbours(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    k: int,
    block_rows: int = 384,
) -> DataFrame:
    """Return each point's approximate ``k`` nearest neighbours as ``position``, ``neighbour`` and exact ``distance``."""
    coordinates = list(coordinates)
    points = materialize(points.select(key, *coordinates))

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(key)
        query_idx, neighbour_idx, distances = _find_nearest_in_block(
            block[coordinates].to_numpy(), k
        )
        ids = block[key].to_numpy()
        return pd.DataFrame(
            {
                key: ids[query_idx],
                "neighbour": ids[neighbour_idx],
                "distance": distances,
            }
        )

    key_type = points.schema[key].dataType
    candidate_schema = (
        StructType()
        .add(key, key_type)
        .add("neighbour", key_type)
        .add("distance", DoubleType())
    )
    top_k = F.slice(sort_array(collect_set(struct("distance", "neighbour"))), 1, k)
    return (
        _assign_blocks(points, key, coordinates, block_rows)
        .groupBy("_curve", "_block")
        .applyInPandas(search_block, candidate_schema)
        .groupBy(key)
        .agg(top_k.alias("best"))
        .select(key, posexplode("best").alias("index", "found"))
        .select(
            key,
            (col("index") + 1).alias("position"),
            "found.neighbour",
            "found.distance",
        )
    )


def _assign_blocks(
    points: DataFrame, key: str, coordinates: list[str], block_rows: int
) -> DataFrame:
    """Replicate each point per ``_curve`` and assign it to an evenly sized ``_block`` of at most ``block_rows`` rows."""
    values = array(*coordinates)
    num_points, low, high = points.agg(
        count("*"), F.min(array_min(values)), F.max(array_max(values))
    ).first()
    num_blocks = math.ceil(num_points / block_rows)

    def add_z_order_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            normalized = (batch[coordinates].to_numpy() - low) / (high - low or 1.0)
            for curve in range(_CURVE_COUNT):
                yield batch.assign(
                    _curve=curve, _place=_z_order_keys(normalized, curve)
                )

    curve_fields = [
        StructField("_curve", IntegerType()),
        StructField("_place", BinaryType()),
    ]
    keyed_df = points.mapInPandas(
        add_z_order_keys, StructType(points.schema.fields + curve_fields)
    )
    block_id = floor((col("position") - 1) / num_points * num_blocks).alias("_block")
    return with_row_number(keyed_df, ["_curve"], ["_place", key]).select(
        *points.columns, "_curve", block_id
    )


def _z_order_keys(normalized: np.ndarray, curve: int) -> list[bytes]:
    """Rotate and shift unit-cube coordinates for the given curve, then interleave their bits into sort keys."""
    num_rows, num_dims = normalized.shape
    rng = np.random.default_rng(curve)
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    transformed = (
        (normalized - 0.5) @ rotation / np.sqrt(num_dims) + 0.5 + rng.random(num_dims)
    ) / 2
    quantized = (transformed * (2**_BITS_PER_AXIS - 1)).astype(np.uint16)
    bit_shifts = np.arange(_BITS_PER_AXIS, dtype=np.uint16)[::-1, None]
    bits = (quantized[:, None, :] >> bit_shifts) & 1
    return [
        code.tobytes()
        for code in np.packbits(
            bits.reshape(num_rows, num_dims * _BITS_PER_AXIS), axis=1
        )
    ]


def _find_nearest_in_block(
    vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, neighbour indices and distances for each row's ``k`` nearest other rows."""
    k = min(k, len(vectors) - 1)
    centred = vectors - vectors.mean(axis=0)
    # Squared distance minus the query's squared norm, which is constant per row and does not affect ranking.
    partial_sq_distances = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(partial_sq_distances, np.inf)
    neighbour_idx = np.argpartition(partial_sq_distances, k, axis=1)[:, :k].ravel()
    query_idx = np.repeat(np.arange(len(vectors)), k)
    return (
        query_idx,
        neighbour_idx,
        np.sqrt(
            sum(diff**2 for diff in (vectors[query_idx] - vectors[neighbour_idx]).T)
        ),
    )
