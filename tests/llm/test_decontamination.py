"""Tests for local alignment against a reference Smith-Waterman, and for detecting synthetic benchmark items."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from peerworth.llm.alignment import GAP, MATCH, MISMATCH, align
from peerworth.llm.decontamination import find_benchmark_matches, detect_contamination
from tests.llm.corpora import (
    make_edge_case_dataframe,
    index_by_id,
    perturb_text,
    make_dataframe,
    make_edge_case_texts,
    generate_text,
)


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


def to_benchmark_items(df):
    return df.drop("item_id").withColumnRenamed("doc_id", "item_id")


@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
def test_alignment_returns_optimal_score_and_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_verbatim_and_edited_copies_but_not_clean_texts(spark):
    question = "which of the following statements is true"
    items = {n: f"{question} {generate_text(('item', n), 35)}" for n in range(8)}
    items |= {
        8: generate_text("long item", 400),
        9: "tiny",
        10: None,
        11: items[0],
        12: "five short words make this",
    }
    words = items[3].split()
    copies = {
        0: items[0],
        1: "“" + items[1].replace("ß", "ẞ").upper().replace(" ", ",\n") + "”",
        2: perturb_text(items[2], 2, 0.2),
        3: " ".join(words[:12] + ["quite", "new"] + words[12:25] + words[28:]),
        8: " ".join(items[8].split()[100:130]),
        12: items[12],
    }
    texts = {
        doc_id: f"{generate_text(doc_id, 700)} {copy} {generate_text(-doc_id, 50)}"
        for doc_id, copy in copies.items()
    }
    clean_texts = {
        20: f"{question} {generate_text(20, 80)}",
        21: " ".join(words[10:16]),
        22: "tiny",
        23: "five short words",
    }
    clean_texts |= {24: " ".join(reversed(words))} | make_edge_case_texts()
    rows = index_by_id(
        detect_contamination(
            make_edge_case_dataframe(spark, texts | clean_texts),
            to_benchmark_items(make_edge_case_dataframe(spark, items)),
        )
    )

    assert {
        doc_id: row["item_id"] for doc_id, row in rows.items() if row["contaminated"]
    } == {doc_id: doc_id for doc_id in copies}
    assert rows.keys() == texts.keys() | clean_texts.keys() and rows[9000]["score"] == 0
    assert (
        list(rows[0].values()) == [0, True, 2, 1.0, 0, 700, 742]
        and rows[1]["score"] == 1
    )


def test_scores_match_full_document_alignment(spark):
    item = generate_text("item", 20)
    texts = {
        n: f"{generate_text(n, 3 * n)} {perturb_text(item, n, 0.1)} {generate_text(-n, 30)}"
        for n in range(60)
    }
    rows = index_by_id(
        find_benchmark_matches(
            make_dataframe(spark, texts.items()),
            to_benchmark_items(make_dataframe(spark, [(1, item)])),
        )
    )
    expected = {
        doc_id: reference_alignment_score(item.split(), text.split())
        for doc_id, text in texts.items()
    }
    assert {doc_id: row["points"] for doc_id, row in rows.items()} == expected


def test_empty_benchmark_flags_no_documents(spark):
    rows = index_by_id(
        detect_contamination(
            make_dataframe(spark, [(1, generate_text(1, 20))]),
            to_benchmark_items(make_dataframe(spark, [])),
        )
    )
    assert not rows[1]["contaminated"]
