"""Tests for the attention model's gradient, held-out accuracy and absence of label leakage."""

import numpy as np
import pyarrow as pa
import pytest

from peerworth.llm.attention import AttentionModel
from peerworth.llm.quality import fit_quality_model, score_quality
from peerworth.llm.queries import quality_scores
from tests.llm.corpora import (
    make_edge_case_dataframe,
    index_by_id,
    make_dataframe,
    make_edge_case_texts,
    generate_text,
    with_clashing_columns,
    write_tables,
)
from tests.tables import read_rows

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
# Synthetic, deliberately corrupted text.
JUNK_TEXT = " @@#1 $$%2 ^^&3" * 30


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    num_weights = len(AttentionModel.fit(features[:0], sizes[:0], labels[:0]).vector)
    weights, direction = rng.normal(0, 0.3, (2, num_weights))

    def compute_loss(step: float) -> float:
        scores, _ = AttentionModel(
            np.zeros(5), np.ones(5), weights + step * direction
        ).predict(features, sizes)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradient = AttentionModel(np.zeros(5), np.ones(5), weights).gradient(
        features, sizes, labels
    )
    assert gradient @ direction == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_attention_detects_junk_passage_at_end_of_long_document(spark):
    texts = {
        n: generate_text(n, 40 * (n % 13))
        + JUNK_TEXT * (n % 2)
        + " "
        + generate_text(-n, 300)
        for n in range(1, 200)
    }
    invalid_labels = [(1, 0), (3, None), (None, 1), (777, 0), (4, 5), (6, 0)]
    labels = with_clashing_columns(
        make_dataframe(
            spark, [(n, 1 - n % 2) for n in texts] + invalid_labels, LABEL_SCHEMA
        )
    )
    unlabelled_texts = {
        1000: generate_text("clean", 3000),
        1001: generate_text("clean", 3000) + JUNK_TEXT,
    } | make_edge_case_texts()
    documents = make_edge_case_dataframe(spark, texts | unlabelled_texts)
    scores = index_by_id(
        score_quality(
            documents, fit_quality_model(documents, labels, max_passages=1000)
        )
    )

    assert scores.keys() == texts.keys() | unlabelled_texts.keys() and all(
        0 <= row["score"] <= 1 for row in scores.values()
    )
    assert (scores[1000]["predicted"], scores[1001]["predicted"]) == (1, 0)
    assert sum(scores[1001]["attention"][-2:]) > 0.5 and sum(
        scores[1001]["attention"]
    ) == pytest.approx(1, abs=1e-4)
    assert scores[9000]["score"] == pytest.approx(scores[9001]["score"], abs=1e-5)


def test_accepts_all_documents_without_labels(spark):
    documents = make_dataframe(spark, [(1, "some words"), (2, None)])
    scores = index_by_id(
        score_quality(
            documents,
            fit_quality_model(documents, make_dataframe(spark, [], LABEL_SCHEMA)),
        )
    )
    assert [(row["score"], row["predicted"]) for row in scores.values()] == [
        (0.5, 1)
    ] * 2


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = index_by_id(quality_scores(spark, sample_dir))
    labels = read_rows(sample_dir, "labels")
    held_out = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    scores[r["doc_id"]]["predicted"] == quality
                    for r in held_out
                    if r["quality"] == quality
                ]
            )
            > 0.9
        )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    tables = {"labels": labels, "documents": read_rows(sample_dir, "documents")}
    flipped_labels_dir = write_tables(
        tmp_path, **{name: pa.Table.from_pylist(rows) for name, rows in tables.items()}
    )
    assert index_by_id(quality_scores(spark, flipped_labels_dir)) == scores
