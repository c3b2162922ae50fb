"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the other input
tables. All stages except the last preserve their input schema, regardless of column names.
Every stage drops rows with a null ``doc_id``, deduplicates on ``doc_id``, treats null text as an
empty string, and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, length, size, when

from peerworth.llm.decontamination import detect_contamination
from peerworth.llm.jaccard import find_near_duplicates
from peerworth.llm.packing import pack_pieces
from peerworth.llm.quality import fit_quality_model, score_quality
from peerworth.llm.repeats import remove_repeats
from peerworth.llm.tables import deduplicate_by_key, read_table, materialize_step
from peerworth.llm.tokens import tokenize_into_pieces
from peerworth.operators.frames import broadcast_if_small
from peerworth.scratch import materialize


def _exclude_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(materialize(rejected_df.select("doc_id")))
    docs = deduplicate_by_key(docs)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the quality labels. Keep all if none is labeled."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_docs(docs, score_quality(docs, model).filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group of exact or near duplicates. Texts with no words never match."""
    return _exclude_docs(
        docs, find_near_duplicates(docs).filter("doc_id <> component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that already appear in an earlier document, and update ``n_chars``.

    Fully duplicated documents are dropped. Documents with no duplicated passages are returned unchanged.
    """
    cleaned_df = remove_repeats(docs, keep_row=True)
    has_repeats = size("spans") > 0
    updates = {"text": col("text"), "n_chars": length("text")}
    updated_row = col("row")
    for name in updates.keys() & set(docs.columns):
        updated_row = updated_row.withField(
            name, updates[name].cast(docs.schema[name].dataType)
        )
    first_span = get("spans", 0)
    remaining_df = cleaned_df.filter(
        ~(first_span["end"] - first_span["start"]).eqNullSafe(col("n_bytes"))
    )
    return remaining_df.select(
        when(has_repeats, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the benchmark table."""
    return _exclude_docs(
        docs,
        detect_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces, pack them into 2,048-token sequences, and checksum their token IDs."""
    packed_df = pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
