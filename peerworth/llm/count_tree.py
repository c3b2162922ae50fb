"""An R-tree over count vectors, and the search for similar sets among those that one task holds.

Tokens are hashed into groups, and a set becomes the point of its counts per group. Two sets share at
most the sum of the coordinate minima of their points, and that bound also holds for the upper corner of
any box around one of them (Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search").
"""

import numpy as np

from peerworth.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    segment_ids,
    concat_ranges,
)

FANOUT = 16
_TOKENS_PER_GROUP = 3


def is_similar(overlap, size, other_size, percent: int):
    """Whether sets of these sizes and this overlap reach the Jaccard similarity; for arrays and columns."""
    return overlap * 100 >= (size + other_size - overlap) * percent


class CountTree:
    """A bulk-loaded R-tree from which points can be removed.

    Level 0 holds the points, and node ``i`` of a level covers ``FANOUT`` adjacent ones below it. Of each
    box only what the bound needs is kept: the upper corner and the size of the smallest set.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        self._place = np.argsort(self._order)
        self._corners, self._least_sizes = [points[self._order]], [sizes[self._order]]
        self._present = [np.ones(len(points), np.int64)]
        while len(self._present[-1]) > FANOUT:
            firsts = np.arange(0, len(self._present[-1]), FANOUT)
            self._corners.append(np.maximum.reduceat(self._corners[-1], firsts))
            self._least_sizes.append(np.minimum.reduceat(self._least_sizes[-1], firsts))
            self._present.append(np.add.reduceat(self._present[-1], firsts))

    def remove(self, points: np.ndarray) -> None:
        """Leave points, given by their numbers, out of later searches."""
        for level, present in enumerate(self._present):
            np.subtract.at(present, self._place[points] // FANOUT**level, 1)

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The numbers of the points whose sets may be similar to the set with this point and size."""
        nodes = np.zeros(1, np.int64)
        for corners, least_sizes, present in zip(
            self._corners[::-1], self._least_sizes[::-1], self._present[::-1]
        ):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(present)]
            nodes = nodes[present[nodes] > 0]
            most = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                is_similar(most, size, np.maximum(least_sizes[nodes], most), percent)
            ]
            if not len(nodes):
                break
        return self._order[nodes]


def _bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Halve the points along their widest coordinate, again and again, so that neighbours share boxes."""
    if len(rows) <= FANOUT:
        return rows
    rows = rows[
        np.argsort(points[rows, points[rows].var(axis=0).argmax()], kind="stable")
    ]
    half = 1 << ((len(rows) - 1).bit_length() - 1)
    return np.concatenate(
        [_bulk_load_order(points, rows[:half]), _bulk_load_order(points, rows[half:])]
    )


class _SharedTokens:
    """Sets without the tokens that only one of them holds, which cannot add to any overlap."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        _, numbers, holders = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = holders[numbers] > 1
        owner = segment_ids(sizes)[is_shared]
        self._numbers = numbers[is_shared]
        self._sizes = np.bincount(owner, minlength=len(sizes))
        self._bounds = sizes_to_offsets(self._sizes)
        self._is_held = np.zeros(len(holders), bool)
        groups = len(owner) // (len(sizes) * _TOKENS_PER_GROUP) + 1
        cells = owner * groups + tokens[is_shared] % groups
        self.points = (
            np.bincount(cells, minlength=len(sizes) * groups)
            .astype(np.int32)
            .reshape(-1, groups)
        )

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        """The exact number of tokens that one set has in common with each of some others."""
        own = self._numbers[self._bounds[one] : self._bounds[one + 1]]
        self._is_held[own] = True
        hits = self._is_held[
            self._numbers[concat_ranges(self._bounds[others], self._sizes[others])]
        ]
        self._is_held[own] = False
        return np.add.reduceat(
            hits, sizes_to_offsets(self._sizes[others])[:-1], dtype=np.int64
        )


def find_spanning_edges(
    tokens: np.ndarray, sizes: np.ndarray, labels: np.ndarray, percent: int
) -> np.ndarray:
    """Rows of two labels that together connect all that similar sets connect; at most one row per label.

    Sets with equal labels are known to be connected. The search spreads from set to set and takes what
    it reaches out of the tree, so a group of near copies costs about one verification for each member.
    """
    shared = _SharedTokens(tokens, sizes)
    tree = CountTree(shared.points, sizes)
    order = np.argsort(labels)
    largest_first = sorted(
        zip(*find_equal_runs(labels[order])), key=lambda run: -run[1]
    )
    unreached = {
        labels[order[start]]: order[start : start + size]
        for start, size in largest_first
    }
    links = []
    while unreached:
        origin, members = unreached.popitem()
        tree.remove(members)
        frontier = list(members)
        while frontier and unreached:
            probe = frontier.pop()
            found = tree.search(shared.points[probe], sizes[probe], percent)
            if len(found):
                found = found[
                    is_similar(
                        shared.overlaps(probe, found),
                        sizes[probe],
                        sizes[found],
                        percent,
                    )
                ]
            for label in set(labels[found]):
                members = unreached.pop(label)
                tree.remove(members)
                frontier.extend(members)
                links.append((origin, label))
    return np.array(links, np.int64).reshape(-1, 2)
