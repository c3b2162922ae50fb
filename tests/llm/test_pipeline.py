"""Tests for the corpus pipeline, using a synthetic corpus with a targeted case for each stage."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from peerworth.scratch import materialize
from tests.llm.corpora import (
    to_arrow_table,
    make_edge_case_dataframe,
    index_by_id,
    perturb_text,
    make_edge_case_texts,
    generate_text,
    write_tables,
)

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 40)
CLEAN_DOCS = {n: generate_text(n, 100 + n) for n in range(40)} | {
    40: f"{generate_text(40, 200)} {PASSAGE}"
}
# Deliberately corrupted text.
JUNK_DOCS = {n: generate_text(n, 100).replace(" ", "$$$ ") for n in range(100, 120)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: f"{CLEAN_DOCS[2]} one more"}
REPEATED_PASSAGE_DOCS = {
    300: f"{generate_text(300, 150)}-{PASSAGE}-{generate_text(301, 150)}"
}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 200)} {perturb_text(ITEM, 0, 0.1)}"}


@pytest.fixture
def folder(tmp_path) -> str:
    labelled_ids = [*list(CLEAN_DOCS)[::2], *list(JUNK_DOCS)[::2]]
    return write_tables(
        tmp_path,
        documents=to_arrow_table(
            CLEAN_DOCS
            | JUNK_DOCS
            | DUPLICATE_DOCS
            | REPEATED_PASSAGE_DOCS
            | CONTAMINATED_DOCS
        ),
        labels=pa.table(
            {
                "doc_id": labelled_ids,
                "quality": [int(doc_id in CLEAN_DOCS) for doc_id in labelled_ids],
            }
        ),
        benchmark=pa.table({"item_id": [1], "text": [ITEM]}),
    )


def test_only_clean_documents_are_packed(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toArrow()
    assert (
        set(packed["doc_id"].to_pylist())
        == CLEAN_DOCS.keys() | REPEATED_PASSAGE_DOCS.keys()
    )


def test_each_stage_drops_expected_documents_with_edge_case_input(spark, folder):
    texts = {
        1000 + doc_id: text
        for doc_id, text in (
            CLEAN_DOCS | DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS
        ).items()
    } | make_edge_case_texts()
    texts[1500] = PASSAGE
    docs = make_edge_case_dataframe(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    expected_dtypes, remaining, dropped_ids = docs.dtypes, texts, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs.union(docs.limit(3)), folder))
        previous, remaining = remaining, index_by_id(docs)
        dropped_ids.append(previous.keys() - remaining.keys())
        assert docs.dtypes == expected_dtypes

    assert dropped_ids == [set(), {1200, 1201, 9005}, {1500}, {1400}]
    texts[1300] = texts[1300].replace(PASSAGE, "")
    assert all(
        row["text"] == texts[doc_id] and row["score"] == "clash"
        for doc_id, row in remaining.items()
    )
    assert remaining[1300]["n_chars"] == len(texts[1300])
    assert (
        set(
            corpus_pipeline.pack_sequences(spark, docs, folder)
            .toArrow()["doc_id"]
            .to_pylist()
        )
        == remaining.keys()
    )


def test_empty_corpus_produces_no_sequences(spark, folder, tmp_path):
    write_tables(tmp_path, documents=to_arrow_table({}))
    assert corpus_pipeline.run(spark, folder).count() == 0
