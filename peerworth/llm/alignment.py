"""Smith-Waterman local alignment of two sequences of words."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def find_best_alignment_end(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its exclusive end offsets in the query and the passage.

    The scoring matrix is filled row by row. With a linear gap penalty, the gaps within a row can be
    computed with a single cumulative maximum.
    """
    gap_penalties = np.arange(len(passage) + 1) * GAP
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, start=1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), query_end, passage_end
    return best


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end word offsets in the passage."""
    score, query_end, passage_end = find_best_alignment_end(query, passage)
    _, _, length = find_best_alignment_end(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - length, passage_end
