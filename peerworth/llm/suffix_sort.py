"""Depth-limited radix sort of the suffixes within a task, and the run encoding used to shuffle them.

A *window* is the first ``depth`` bytes of a suffix. Its *key* is the minimum hash of its k-grams (a
minimizer), so equal windows always share a key and adjacent windows usually do. A *run* is a sequence
of consecutive windows with the same key; because they overlap, their bytes are stored only once.
"""

from typing import NamedTuple

import numpy as np

from peerworth.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    sliding_uint64_view,
    find_equal_runs,
    is_run_start,
    mix64,
    concat_ranges,
)
from peerworth.llm.words import Slab

MIN_DEPTH = 8
_KEY_BYTES = 13
_WINDOW_BATCH_SIZE = 2**15


class Runs(NamedTuple):
    """Runs as parallel arrays. A run starts at ``position`` in its document and ``offset`` in the current buffer."""

    key: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    offset: np.ndarray

    def take(self, rows: np.ndarray) -> "Runs":
        """Select runs by index array, boolean mask or slice."""
        return Runs(*(column[rows] for column in self))

    @staticmethod
    def concatenate(parts: list["Runs"]) -> "Runs":
        """Concatenate sets of runs that refer to the same buffer."""
        return Runs(*map(np.concatenate, zip(*parts)))


def find_runs(slab: Slab, start: int, end: int, depth: int) -> Runs:
    """Return the runs of all windows that begin in ``[start, end)`` and lie within a single text."""
    batch_starts = range(start, end, _WINDOW_BATCH_SIZE)
    return Runs.concatenate(
        [
            _find_runs_in_range(slab, low, min(low + _WINDOW_BATCH_SIZE, end), depth)
            for low in batch_starts
        ]
    )


def _find_runs_in_range(slab: Slab, low: int, high: int, depth: int) -> Runs:
    keys = _compute_window_keys(
        slab.data[low : high + depth - 1].ljust(high - low + depth - 1), depth
    )
    is_start = is_run_start(keys)
    is_start[slab.bounds[slice(*np.searchsorted(slab.bounds, [low, high]))] - low] = (
        True
    )
    offset = np.flatnonzero(is_start) + low
    text_idx = np.searchsorted(slab.bounds, offset, side="right") - 1
    window_counts = (
        np.minimum(np.append(offset[1:], high), slab.bounds[text_idx + 1] - depth)
        - offset
    )
    position = offset - slab.bounds[text_idx]
    runs = Runs(
        keys[offset - low],
        slab.ids[text_idx],
        position.astype(np.int32),
        window_counts.astype(np.int32),
        offset,
    )
    return runs.take(window_counts > 0)


def _compute_window_keys(data: bytes, depth: int) -> np.ndarray:
    kgram_size = min(_KEY_BYTES, depth)
    chunks = sliding_uint64_view(data).copy()
    hashes = chunks[: len(chunks) - kgram_size + 8] * GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    hashes += chunks[kgram_size - 8 :]
    min_hashes = (hashes * GOLDEN_RATIO_64).view(np.int64)
    width = 1
    while step := min(width, depth - kgram_size + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def explode_runs(data: bytes, runs: Runs, depth: int) -> Runs:
    """Emit one run per window, keyed by a hash of the whole window, to spread a hot key across buckets."""
    offset = concat_ranges(runs.offset, runs.windows)
    chunks = sliding_uint64_view(data)
    keys = np.zeros(len(offset), np.uint64)
    for start in range(0, depth, 8):
        keys = mix64(keys + chunks[offset + min(start, depth - 8)])
    position = concat_ranges(runs.position, runs.windows).astype(np.int32)
    return Runs(
        keys.view(np.int64),
        np.repeat(runs.doc_id, runs.windows),
        position,
        np.ones_like(position),
        offset,
    )


def mark_repeats(data: bytes, runs: Runs, depth: int) -> np.ndarray:
    """Return a mask of the buffer offsets whose window also occurs in a document with a lower ``doc_id``."""
    runs = runs.take(np.argsort(runs.key))
    key_starts, key_sizes = find_equal_runs(runs.key)
    has_multiple_docs = np.minimum.reduceat(
        runs.doc_id, key_starts
    ) < np.maximum.reduceat(runs.doc_id, key_starts)
    runs = runs.take(np.repeat(has_multiple_docs, key_sizes))

    marks = np.zeros(len(data), bool)
    key_starts, _ = find_equal_runs(runs.key)
    batch_starts = key_starts[
        is_run_start(sizes_to_offsets(runs.windows)[key_starts] // _WINDOW_BATCH_SIZE)
    ]
    for low, high in zip(batch_starts, [*batch_starts[1:], len(runs.key)]):
        batch = runs.take(slice(low, high))
        group_ids = np.repeat(
            np.cumsum(is_run_start(batch.key), dtype=np.uint64), batch.windows
        )
        offsets = concat_ranges(batch.offset, batch.windows)
        doc_ids = np.repeat(batch.doc_id, batch.windows)
        suffixes, group_ids = radix_sort_groups(data, offsets, group_ids, depth)
        group_starts, group_sizes = find_equal_runs(group_ids)
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids[suffixes], group_starts), group_sizes
        )
        marks[offsets[suffixes[doc_ids[suffixes] > min_doc_ids]]] = True
    return marks


def radix_sort_groups(
    data: bytes, offsets: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes in each group by their first ``depth`` bytes, most significant digit first.

    Each digit is as many bytes as fit in 64 bits alongside the group id. Suffixes in singleton groups are
    unique and are dropped after each pass. Returns the remaining suffixes in sorted order, as indices into
    ``offsets``, and their final group ids, each of which identifies a set of equal windows.
    """
    chunks = sliding_uint64_view(data)
    suffixes = np.arange(len(offsets))
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        digit_bytes = min(
            (64 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes
        )
        digits = chunks[offsets[suffixes] + sorted_bytes].byteswap() >> (
            64 - 8 * digit_bytes
        )
        keys = (group_ids << (8 * digit_bytes)) | digits
        order = np.argsort(keys, kind="stable")
        is_group_start = is_run_start(keys[order])
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[order[has_duplicate]]
        group_ids = np.cumsum(is_group_start[has_duplicate], dtype=np.uint64)
        sorted_bytes += digit_bytes
    return suffixes, group_ids
