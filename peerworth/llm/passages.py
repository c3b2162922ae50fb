"""Split texts into passages and extract language-agnostic features from each one."""

import string

import numpy as np

from peerworth.llm.arrays import is_run_start, mix64, segment_ids, concat_ranges
from peerworth.llm.words import KEEP_CASE_TRANSLATION, Slab, hash_ngrams, split_words

PASSAGE_BYTES = 512

# One extra catch-all class covers every byte not listed here, including all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    string.punctuation,
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = 16
_REPEAT_NGRAM_SIZES = (1, 3)

FEATURE_COUNT = (
    256 + _CHAR_CLASS_COUNT**2 + _WORD_LENGTH_BINS + len(_REPEAT_NGRAM_SIZES) + 2
)


def extract_passage_features(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix (one row per passage, values in [0, 1]) and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``; an empty text yields one passage.
    The features are the frequencies of bytes, character-class bigrams and word lengths; the fraction of
    words equal to the previous word; the passage length; and the fractions of word unigrams and trigrams
    already seen earlier in the document.
    """
    text_sizes = np.diff(slab.bounds)
    passage_counts = -(-text_sizes // PASSAGE_BYTES)
    text_idx = segment_ids(passage_counts)
    starts = (
        slab.bounds[text_idx]
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * text_sizes[text_idx]
        // passage_counts[text_idx]
    )
    passage_sizes = np.diff(starts, append=slab.bounds[-1])

    def compute_frequencies(
        passage_idx: np.ndarray, bin_idx: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_idx * num_bins + bin_idx, minlength=len(starts) * num_bins
        ).astype(np.float32)
        counts = counts.reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    data = slab.data[: slab.bounds[-1]]
    byte_to_passage = segment_ids(passage_sizes)
    char_classes = np.frombuffer((b" " + data).translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    words = split_words(slab, KEEP_CASE_TRANSLATION)
    word_to_passage = byte_to_passage[words.starts]
    features = [
        np.sqrt(
            compute_frequencies(byte_to_passage, np.frombuffer(data, np.uint8), 256)
        ),
        np.sqrt(
            compute_frequencies(
                byte_to_passage,
                char_classes[:-1] * _CHAR_CLASS_COUNT + char_classes[1:],
                _CHAR_CLASS_COUNT**2,
            )
        ),
        np.sqrt(
            compute_frequencies(
                word_to_passage,
                np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
                _WORD_LENGTH_BINS,
            )
        ),
        compute_frequencies(
            word_to_passage,
            ~(is_run_start(words.hashes) | is_run_start(text_idx[word_to_passage])),
            2,
        )[:, 1:],
        (passage_sizes[:, None] / PASSAGE_BYTES).astype(np.float32),
    ]
    for n in _REPEAT_NGRAM_SIZES:
        ngrams, bounds = hash_ngrams(words, n)
        ngram_to_passage = word_to_passage[
            concat_ranges(words.bounds[:-1], np.diff(bounds))
        ]
        features.append(
            compute_frequencies(
                ngram_to_passage,
                _is_duplicate(
                    ngrams.view(np.uint64) + mix64(text_idx[ngram_to_passage])
                ),
                2,
            )[:, 1:]
        )
    return np.hstack(features), passage_counts


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_seen = np.ones(len(values), bool)
    is_seen[np.minimum.reduceat(order, np.flatnonzero(is_run_start(values[order])))] = (
        False
    )
    return is_seen
