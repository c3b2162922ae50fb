"""Suffix-array deduplication: remove every passage that also occurs in an earlier document.

Suffixes are radix sorted on their first ``min_bytes`` bytes only, so groups of equal suffixes are exactly
the repeated windows. Matches are decided by comparing bytes, never by hash alone. The first radix digit is
a key shared by equal windows (see ``suffix_sort``), and that pass is implemented as the shuffle:

1. Each task sorts its own suffixes and resolves local duplicates, so a passage with a million copies is
   shuffled only once per slab. The remaining runs are partitioned into buckets by key.
2. Each bucket is sorted to find the spans that are duplicated across tasks.
3. The spans are repartitioned by document and merged.

To avoid skew, a hot key with many distinct windows, such as a common phrase, is partitioned per window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    substring,
    transform,
    try_validate_utf8,
    zip_with,
)

from peerworth.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    is_run_start,
    mix64,
    concat_ranges,
)
from peerworth.llm.blocks import (
    BLOCK_SCHEMA,
    Batches,
    HotKeys,
    compute_bucket_count,
    group_by_bucket,
    partition_into_blocks,
    estimate_hot_keys,
    map_buckets,
    encode_blocks,
)
from peerworth.llm.suffix_sort import (
    MIN_DEPTH,
    Runs,
    find_runs,
    mark_repeats,
    explode_runs,
)
from peerworth.llm.tables import (
    id_and_text_columns,
    deduplicate_by_key,
    materialize_step,
)
from peerworth.llm.words import iter_slabs

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]

_SORTED_BYTES = 2**23
# This many key bits distinguish most runs within a bucket; the sort resolves any collisions.
_SHUFFLE_KEY_BITS = 24
_SPAN_DTYPES = (np.int64, np.int32, np.int32)
_RUN_DTYPES = (np.uint8, np.int32, np.int64, np.int32, np.int32)
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    keep_row: bool = False,
    bucket_bytes: int = 2**22,
    hot_runs: int = 20_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs under a lower ``doc_id``.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges,
    end-exclusive), ``kept`` (the remaining bytes) and ``text`` (``kept`` without partial UTF-8 characters).
    Matches never cross document boundaries, and repeats within a single document are retained. Nothing is
    removed from null, empty or short texts; among identical texts, only the lowest id keeps its content.
    If ``keep_row`` is set, the input columns are included as the struct ``row``.

    ``bucket_bytes`` is the amount of text per sort task, and ``hot_runs`` is the run count at which a key is
    treated as hot and spread across buckets. Neither affects the result.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}, not {min_bytes}.")
    documents = deduplicate_by_key(documents)
    find_spans = partial(
        _find_repeated_spans,
        documents.select(*id_and_text_columns()),
        min_bytes,
        bucket_bytes,
        hot_runs,
    )
    df = documents.select(
        col("doc_id").cast("long"), struct("*" if keep_row else "text").alias("row")
    )
    df = df.join(materialize_step(documents.sparkSession, find_spans), "doc_id", "left")
    content = coalesce(col("row.text").cast("string"), lit("")).cast("binary")
    df = df.withColumns(
        {"bytes": content, "spans": coalesce("spans", array().cast(_SPANS_SCHEMA))}
    )
    retained_pieces = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("bytes")),
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    return df.withColumn("pieces", retained_pieces).select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        array_join("pieces", "").cast("binary").alias("kept"),
        array_join(transform("pieces", _trim_partial_utf8), "").alias("text"),
        *(["row"] if keep_row else []),
    )


def _trim_partial_utf8(piece: Column) -> Column:
    return coalesce(
        try_validate_utf8(piece),
        btrim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}")),
    )


def _find_repeated_spans(
    documents: DataFrame, depth: int, bucket_bytes: int, hot_runs: int
) -> DataFrame:
    buckets = compute_bucket_count(documents, bucket_bytes)
    hot_keys = estimate_hot_keys(
        documents, partial(_emit_unresolved_keys, depth), hot_runs
    )
    runs = documents.mapInArrow(
        partial(_partition_runs, depth, buckets, hot_keys), BLOCK_SCHEMA
    )
    spans = map_buckets(
        runs,
        buckets,
        _RUN_DTYPES + _SPAN_DTYPES,
        partial(_sort_bucket, depth, buckets),
        BLOCK_SCHEMA,
    )
    return map_buckets(
        spans,
        buckets,
        _SPAN_DTYPES,
        _collect_spans_by_doc,
        f"doc_id long, spans {_SPANS_SCHEMA}",
    )


def _sort_locally(depth: int, batches: Batches) -> Iterator[tuple[bytes, Runs, Spans]]:
    """Yield the buffer, unresolved runs and locally resolved spans for each chunk of a partition's text."""
    for slab in iter_slabs(batches, _SORTED_BYTES):
        size = int(slab.bounds[-1])
        chunk_bounds = np.linspace(0, size, max(size // _SORTED_BYTES, 1) + 1).astype(
            int
        )
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            runs = find_runs(slab, start, end, depth)
            spans, is_resolved = _marks_to_spans(
                mark_repeats(slab.data, runs, depth), runs, depth
            )
            yield slab.data, runs.take(~is_resolved), spans


def _emit_unresolved_keys(depth: int, batches: Batches) -> Batches:
    for _, runs, _ in _sort_locally(depth, batches):
        yield pa.record_batch({"key": runs.key, "doc_id": runs.doc_id})


def _partition_runs(
    depth: int, buckets: int, hot: HotKeys, batches: Batches
) -> Batches:
    for data, runs, spans in _sort_locally(depth, batches):
        is_hot, _ = hot.find(runs.key)
        runs = Runs.concatenate(
            [runs.take(~is_hot), explode_runs(data, runs.take(is_hot), depth)]
        )
        yield encode_blocks(
            _build_run_blocks(
                np.frombuffer(data, np.uint8), runs, spans, depth, buckets
            )
        )


def _build_run_blocks(
    data: np.ndarray, runs: Runs, spans: Spans, depth: int, buckets: int
) -> Iterator[tuple[int, list]]:
    """Yield each bucket's runs and their bytes, distributing the resolved spans round-robin across blocks."""
    bucket_groups = list(group_by_bucket(runs.key, buckets))
    for i, (bucket, indices) in enumerate(bucket_groups):
        bucket_runs = runs.take(indices)
        content = data[
            concat_ranges(bucket_runs.offset, bucket_runs.windows + depth - 1)
        ]
        short_key = (mix64(bucket_runs.key) >> (64 - _SHUFFLE_KEY_BITS)).astype(
            np.int32
        )
        block_spans = (column[i :: len(bucket_groups)].copy() for column in spans)
        yield bucket, [
            content,
            short_key,
            bucket_runs.doc_id,
            bucket_runs.position,
            bucket_runs.windows,
            *block_spans,
        ]


def _sort_bucket(
    depth: int, buckets: int, content, key, doc_id, position, windows, *settled
) -> pa.RecordBatch:
    runs = Runs(
        key, doc_id, position, windows, sizes_to_offsets(windows + depth - 1)[:-1]
    )
    new_spans, _ = _marks_to_spans(
        mark_repeats(content.tobytes() + bytes(8), runs, depth), runs, depth
    )
    spans = [np.concatenate(pair) for pair in zip(new_spans, settled)]
    return partition_into_blocks(spans[0], buckets, spans)


def _marks_to_spans(
    marks: np.ndarray, runs: Runs, depth: int
) -> tuple[Spans, np.ndarray]:
    """Return the spans covered by marked windows and a mask of fully marked runs. Runs must be sorted by offset."""
    is_boundary = np.diff(marks, prepend=False)
    is_boundary[runs.offset] = True
    boundaries = np.flatnonzero(is_boundary)
    is_marked = marks[boundaries[:-1]]
    span_offsets = boundaries[:-1][is_marked]
    window_counts = np.diff(boundaries)[is_marked]
    run_idx = np.searchsorted(runs.offset, span_offsets, side="right") - 1
    is_resolved = np.zeros(len(runs.key), bool)
    is_resolved[run_idx[window_counts == runs.windows[run_idx]]] = True
    start = runs.position[run_idx] + span_offsets - runs.offset[run_idx]
    return (
        _merge(runs.doc_id[run_idx], start, start + window_counts + depth - 1),
        is_resolved,
    )


def _merge(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> Spans:
    """Merge adjacent or overlapping spans and return them sorted by document and start."""
    order = np.lexsort((start, doc_id))
    doc_id = doc_id[order]
    doc_offset = np.cumsum(is_run_start(doc_id)) << 32
    start = start[order] + doc_offset
    max_end = np.maximum.accumulate(end[order] + doc_offset)
    is_first = start > np.append(-1, max_end)[:-1]
    is_last = np.roll(is_first, -1)
    return (
        doc_id[is_first],
        (start - doc_offset)[is_first].astype(np.int32),
        (max_end - doc_offset)[is_last].astype(np.int32),
    )


def _collect_spans_by_doc(*spans: np.ndarray) -> pa.RecordBatch:
    doc_id, start, end = _merge(*spans)
    doc_starts, span_counts = find_equal_runs(doc_id)
    span_structs = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": doc_id[doc_starts],
            "spans": pa.ListArray.from_arrays(
                sizes_to_offsets(span_counts), span_structs
            ),
        }
    )
