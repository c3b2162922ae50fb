"""Test the jobs against their reference SQL on the supplied tables, and on empty tables."""

import zlib

import pyarrow.parquet as pq
import pytest

from peerworth.llm import queries
from peerworth.llm.tables import read_table
from peerworth.llm.tokens import tokenize_into_pieces
from tests.compare import assert_same_rows, get_expected_result, to_sorted_tuples
from tests.llm.corpora import write_tables
from tests.tables import read_rows

# Maps each job to its reference SQL query, which may cover only the columns expressible in SQL.
SQL_DEFINITIONS = {
    "repeated_passages": "repeated_passages",
    "archived_pages": "archived_pages",
    "near_duplicate_embeddings": "near_duplicate_embeddings",
    "near_duplicate_documents": "near_duplicate_documents",
    "license_scan": "base_license_phrases",
}
OTHER_JOBS = (
    "packed_sequences",
    "quality_scores",
    "language_model_scores",
    "benchmark_contamination",
)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
@pytest.mark.parametrize("tables", ["sample_dir", "supplied_odd_dir"])
def test_job_matches_reference_sql(request, spark, tables, name):
    input_dir = request.getfixturevalue(tables)
    expected = get_expected_result(input_dir, SQL_DEFINITIONS[name])
    assert_same_rows(
        getattr(queries, name)(spark, input_dir).select(*expected.column_names),
        expected,
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(
        scores_df.drop("score"), get_expected_result(sample_dir, "unigram_scores")
    )
    held_out = scores_df.where("held_out").toPandas()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_packed_sequences_have_correct_checksums_and_minimal_padding(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir).toPandas()
    pieces = to_sorted_tuples(
        tokenize_into_pieces(read_table(spark, sample_dir, "documents")).select(
            "doc_id", "start", "ids"
        )
    )
    checksums = packed[["doc_id", "start", "ids_crc32"]].itertuples(index=False)
    assert_same_rows(
        checksums, [(doc_id, start, zlib.crc32(ids)) for doc_id, start, ids in pieces]
    )
    assert packed.length.sum() >= 0.99 * 2048 * packed.sequence_id.nunique()


def test_flags_only_documents_containing_benchmark_text(spark, sample_dir):
    benchmark_texts = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    contaminated_ids = [
        (row["doc_id"],)
        for row in read_rows(sample_dir, "documents")
        if any(text in row["text"] for text in benchmark_texts)
    ]
    assert contaminated_ids
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .select("doc_id"),
        contaminated_ids,
    )


@pytest.mark.parametrize("name", [*SQL_DEFINITIONS, *OTHER_JOBS])
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, name):
    table_names = ("documents", "labels", "pages", "embeddings", "benchmark")
    input_dir = write_tables(
        tmp_path,
        **{
            t: pq.read_schema(f"{sample_dir}/{t}.parquet").empty_table()
            for t in table_names
        },
    )
    assert getattr(queries, name)(spark, input_dir).toArrow().num_rows == 0
