"""Shuffle large numbers of small records as compressed blocks, with one row per task batch and bucket.

Using one Spark row per shingle or suffix would cost several times as much disk and time as the corpus itself.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, octet_length

from peerworth.llm.arrays import find_equal_runs, mix64

Batches = Iterator[pa.RecordBatch]

BLOCK_SCHEMA = "bucket int, columns array<binary>"
MAX_HOT_KEYS = 2**18
_SAMPLES_PER_HOT_KEY = 40
_BUCKETS_PER_TASK = 4


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(documents: DataFrame, bucket_bytes: int) -> int:
    """Return enough buckets for at most ``bucket_bytes`` of text each, and at least one per shuffle partition."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(-(-total_bytes // bucket_bytes), _get_shuffle_partitions(documents))


def group_by_bucket(
    keys: np.ndarray, num_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition the keys, yielding each non-empty bucket's ID and its key indexes in input order."""
    bucket_ids = (mix64(keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    for start, size in zip(*find_equal_runs(bucket_ids[order])):
        yield int(bucket_ids[order[start]]), order[start : start + size]


def encode_blocks(
    bucket_columns: Iterable[tuple[int, Sequence[np.ndarray]]],
) -> pa.RecordBatch:
    """Encode each bucket's arrays as one row, splitting them into byte planes for better compression."""
    compress = zstandard.ZstdCompressor(level=3).compress
    bucket_ids, blocks = [], []
    for bucket, columns in bucket_columns:
        bucket_ids.append(bucket)
        blocks.append(
            [
                compress(c.view(np.uint8).reshape(-1, c.itemsize).T.tobytes())
                for c in columns
            ]
        )
    schema = pa.schema({"bucket": pa.int32(), "columns": pa.list_(pa.binary())})
    return pa.record_batch([bucket_ids, blocks], schema=schema)


def partition_into_blocks(
    keys: np.ndarray, num_buckets: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Hash-partition records, given as parallel column arrays, by key and encode one block per bucket."""
    return encode_blocks(
        (bucket, [column[rows] for column in columns])
        for bucket, rows in group_by_bucket(keys, num_buckets)
    )


def map_buckets(
    blocks: DataFrame,
    num_buckets: int,
    dtypes: Sequence[type],
    func: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle the blocks by bucket and apply ``func`` to each bucket's decoded, concatenated columns."""

    def decode_and_apply(group: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        columns = []
        for dtype, parts in zip(
            map(np.dtype, dtypes), zip(*group["columns"].to_pylist()), strict=True
        ):
            planes = np.hstack(
                [
                    np.frombuffer(decompress(p), np.uint8).reshape(dtype.itemsize, -1)
                    for p in parts
                ]
            )
            columns.append(planes.T.ravel().view(dtype))
        return pa.Table.from_batches([func(*columns)])

    num_partitions = max(
        num_buckets // _BUCKETS_PER_TASK, _get_shuffle_partitions(blocks)
    )
    return (
        blocks.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(decode_and_apply, schema)
    )


class HotKeys(NamedTuple):
    """Sorted keys that would skew a bucket, each with its estimated count and the ID of a document containing it."""

    keys: np.ndarray
    counts: np.ndarray
    holders: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the hot keys in ``keys``, and their indexes in this table."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(0, np.int64)
        indexes = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        is_hot = self.keys[indexes] == keys
        return is_hot, indexes[is_hot]


def estimate_hot_keys(
    documents: DataFrame, extract_keys: Callable, min_count: int
) -> HotKeys:
    """Estimate which keys occur at least ``min_count`` times by sampling, as a range partitioner would.

    ``extract_keys`` maps batches of documents to batches of ``key`` and ``doc_id``. The result has at most
    ``MAX_HOT_KEYS`` entries. It only affects how records are partitioned, never the final output.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_count)
    sample_df = documents.sample(fraction, seed=0).mapInArrow(
        extract_keys, "key long, doc_id long"
    )
    counts_df = sample_df.groupBy("key").agg(
        ceil(count("*") / fraction).alias("count"), F.min("doc_id")
    )
    hot_keys_df = (
        counts_df.filter(col("count") >= min_count)
        .orderBy(desc("count"), "key")
        .limit(MAX_HOT_KEYS)
    )
    return HotKeys(
        *(column.to_numpy() for column in hot_keys_df.toArrow().sort_by("key").columns)
    )
