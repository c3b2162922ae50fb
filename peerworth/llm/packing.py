"""Pack document pieces into training sequences using shortest-pack-first histogram packing.

The packing plan is computed from the length histogram alone (Krell et al., "Efficient Sequence Packing without
Cross-contamination"), so its size depends on the sequence length rather than the corpus size. The n-th piece
of each length is then assigned to the plan's n-th slot for that length.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from peerworth.llm.tokens import TOKEN_ID_DTYPE
from peerworth.operators.ordered import with_row_number
from peerworth.scratch import materialize

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout shared by ``packs`` sequences, with ``parts`` listing its (piece length, repeat count) pairs."""

    packs: int
    parts: tuple[tuple[int, int], ...]

    @property
    def used(self) -> int:
        """The number of tokens in each sequence with this pattern."""
        return sum(length * repeats for length, repeats in self.parts)

    def extended(self, packs: int, length: int, repeats: int) -> "Pattern":
        """Return a pattern for ``packs`` sequences, each with ``repeats`` more pieces of the given length."""
        parts = dict(self.parts)
        parts[length] = parts.get(length, 0) + repeats
        return Pattern(packs, tuple(parts.items()))


def plan_patterns(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Assign lengths, longest first, to the packs with the most free space, adding packs when none has room.

    The shortest packs are filled with as many pieces of a length as fit. Each length splits at most one
    pattern into three, so there are at most twice as many patterns as distinct lengths.
    """
    if not all(
        length is not None and 1 <= length <= max_length for length in histogram
    ):
        raise ValueError(f"Every piece must have from 1 to {max_length} tokens.")
    heap: list[tuple[int, int, Pattern]] = []
    tie_breaker = count()
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            fits = heap and heap[0][0] + length <= max_length
            pattern = heapq.heappop(heap)[-1] if fits else Pattern(remaining, ())
            repeats = (max_length - pattern.used) // length
            full_packs, leftover = divmod(
                min(remaining, pattern.packs * repeats), repeats
            )
            remaining -= full_packs * repeats + leftover
            candidates = (
                pattern.extended(full_packs, length, repeats),
                pattern.extended(min(leftover, 1), length, leftover),
                Pattern(pattern.packs - full_packs - min(leftover, 1), pattern.parts),
            )
            for candidate in candidates:
                if candidate.packs and candidate.parts:
                    heapq.heappush(heap, (candidate.used, next(tie_breaker), candidate))
    return [pattern for *_, pattern in sorted(heap, reverse=True)]


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table mapping each pattern part to a range of ranks among the pieces of its length."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for packs, parts in patterns:
        offset = 0
        for length, repeats in parts:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + packs * repeats,
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += packs * repeats
            offset += length * repeats
        first_sequence += packs
    return pa.table(
        {
            "slot": pa.array(
                slots, pa.struct([(name, pa.int64()) for name in _SLOT_FIELDS])
            )
        }
    )


def pack_pieces(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both starting at 0 with no gaps.

    Pieces are keyed by ``doc_id`` and ``start``, which also break ties between pieces of equal ``length``.
    Existing ``sequence_id`` and ``offset`` columns are replaced; all other columns are preserved.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    piece_lengths = pieces.select("doc_id", "start", "length")
    valid_length = when(col("length").between(1, max_length), col("length"))
    patterns = plan_patterns(
        dict(piece_lengths.groupBy(valid_length).count().collect()), max_length
    )
    # A pack has fewer than sqrt(2 * max_length) distinct lengths, which bounds the size of the broadcast table.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(patterns)).select(
            "slot.*"
        )
    )

    ranked = with_row_number(piece_lengths, ["length"], ["doc_id", "start"]).withColumn(
        "rank", col("position") - 1
    )
    slot_rank = col("rank") - col("first_rank")
    matched = ranked.join(slots, "length").filter(
        (slot_rank >= 0) & (col("rank") < col("end_rank"))
    )
    assignments = matched.select(
        "doc_id",
        "start",
        (col("first_sequence") + call_function("div", slot_rank, col("repeats"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_rank % col("repeats") * col("length")).alias(
            "offset"
        ),
    )
    return pieces.join(assignments, ["doc_id", "start"])


def build_training_sequences(
    packed: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, max_length * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
