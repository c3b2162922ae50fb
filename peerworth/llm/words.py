"""Cutting many texts into hashed words and n-grams at once, inside a task.

Words are identified by 64-bit hashes, so two different ones are mistaken for each other with a
probability of 2^-64.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from peerworth.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64_view,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
SLAB_BYTES = 2**19

# Tables for ``bytes.translate`` that turn every separator into a space.
KEEP_CASE_TRANSLATION = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
LOWER_CASE_TRANSLATION = KEEP_CASE_TRANSLATION.lower()


class Slab(NamedTuple):
    """Whole texts in one buffer. Each is followed by a space, which ``bounds`` counts to it."""

    ids: np.ndarray
    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[bytes]) -> "Slab":
        """Join the texts, with padding that lets eight bytes be read from any position."""
        return cls(
            np.array(ids, np.int64),
            b" ".join([*texts, b" " * 8]),
            sizes_to_offsets([len(t) + 1 for t in texts]),
        )


class Words(NamedTuple):
    """The words of a slab; those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def iter_slabs(
    batches: Iterable[pa.RecordBatch], size: int = SLAB_BYTES
) -> Iterator[Slab]:
    """Regroup batches of id and text into slabs of about ``size`` bytes, which bounds a task's memory."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(
            batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())
        ):
            ids.append(key)
            texts.append(text.as_py())
            held += len(texts[-1]) + 64
            if held >= size:
                yield Slab.of(ids, texts)
                ids, texts, held = [], [], 0
    if ids:
        yield Slab.of(ids, texts)


def split_words(slab: Slab, table: bytes = LOWER_CASE_TRANSLATION) -> Words:
    """Translate the bytes by ``table``, and hash what lies between spaces, eight bytes at a time."""
    data = slab.data.translate(table)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    chunks = sliding_uint64_view(data)

    def hashed(places: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            mix64(chunks[places] << ((8 - np.minimum(remaining, 8)) << 3)) + remaining
        )

    # A word's hash is the sum over its chunks. Most words have one.
    hashes = hashed(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) >> 3
    word = np.repeat(long, further)
    skipped = concat_ranges(1, further) << 3
    np.add.at(hashes, word, hashed(starts[word] + skipped, lengths[word] - skipped))
    return Words(
        hashes.view(np.int64), starts, lengths, np.searchsorted(starts, slab.bounds)
    )


def hash_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's n-grams in order, and their bounds. One to ``n`` words make one n-gram."""
    sizes = np.diff(words.bounds)
    padded_bounds = sizes_to_offsets(sizes + n - 1)
    padded = np.zeros(padded_bounds[-1] + n, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], sizes)] = words.hashes.view(np.uint64)
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    for shift in range(n):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    counts = np.maximum(sizes - n + 1, sizes > 0)
    return hashes[concat_ranges(padded_bounds[:-1], counts)].view(
        np.int64
    ), sizes_to_offsets(counts)
