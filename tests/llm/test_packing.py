"""Tests for tokenization against the reference tokenizer, and for sequence packing invariants."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peerworth.llm.packing import pack_pieces, plan_patterns, build_training_sequences
from peerworth.llm.tokens import TOKEN_ID_DTYPE, tokenize_into_pieces
from tests.llm.corpora import (
    make_edge_case_dataframe,
    make_dataframe,
    make_edge_case_texts,
    generate_text,
    with_clashing_columns,
)


def tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def group_ids_by_document(pieces: list[dict]) -> dict[int, list[int]]:
    ids_by_doc = {}
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc.setdefault(piece["doc_id"], [])
        assert (
            piece["start"] == len(token_ids)
            and len(piece["ids"]) == 4 * piece["length"]
        )
        token_ids += np.frombuffer(piece["ids"], TOKEN_ID_DTYPE).tolist()
    assert all(
        piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in pieces
    )
    return ids_by_doc


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer(spark, name):
    unicode_text = " ".join(map(chr, range(0x2100)))
    texts = {
        1: "It's  a\n\n b <|endoftext|> 12 we'll ",
        2: unicode_text,
        3: " " * 1_100_000 + "x",
    } | make_edge_case_texts()
    pieces = (
        tokenize_into_pieces(
            make_edge_case_dataframe(spark, texts), tokenizer_file=tokenizer_path(name)
        )
        .toArrow()
        .to_pylist()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert (
        group_ids_by_document(pieces) == expected
        and max(piece["length"] for piece in pieces) == 2048
    )


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12) | st.integers(1, 9)))
def test_plan_packs_all_pieces_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 64)
    packed_counts = Counter()
    for num_packs, parts in patterns:
        packed_counts.update({length: num_packs * repeats for length, repeats in parts})
    assert packed_counts == histogram and all(
        pattern.used <= 64 for pattern in patterns
    )
    assert len(patterns) <= 2 * len(histogram)
    assert sum(pattern.packs for pattern in patterns if pattern.used <= 32) <= 1


def test_piece_is_assigned_to_shortest_pack():
    assert sorted(plan_patterns({8: 1, 6: 1, 2: 1}, 10)) == [
        (1, ((6, 1), (2, 1))),
        (1, ((8, 1),)),
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_patterns({length: 1}, 10)


@pytest.mark.usefixtures("as_if_large")
def test_sequences_are_contiguous_nearly_full_and_match_pieces(spark):
    texts = {n: generate_text(n, n % 70) for n in range(300)} | dict.fromkeys(
        range(300, 500), "the same few words"
    )
    packed = pack_pieces(
        with_clashing_columns(
            tokenize_into_pieces(make_dataframe(spark, texts.items()), 128)
        ),
        128,
    )
    sequences = {
        row["sequence_id"]: row
        for row in build_training_sequences(packed, 128, pad_id=7).toArrow().to_pylist()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    reconstructed = dict.fromkeys(sequences, b"")
    for piece in packed.toArrow().sort_by("offset").to_pylist():
        assert 4 * piece["offset"] == len(reconstructed[piece["sequence_id"]])
        reconstructed[piece["sequence_id"]] += piece["ids"]
    for sequence_id, ids in reconstructed.items():
        assert sequences[sequence_id]["ids"] == ids + b"\7\0\0\0" * (
            128 - sum(sequences[sequence_id]["lengths"])
        )
    assert sum(map(len, reconstructed.values())) / 4 >= 0.98 * 128 * len(sequences)
