"""Jobs that run each operator with its production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from peerworth.llm.decontamination import detect_contamination
from peerworth.llm.embedding_dedup import find_embedding_duplicates
from peerworth.llm.jaccard import find_near_duplicates
from peerworth.llm.language_model import compute_log_probabilities
from peerworth.llm.licenses import scan_licenses
from peerworth.llm.packing import pack_pieces
from peerworth.llm.quality import fit_quality_model, score_quality
from peerworth.llm.repeats import remove_repeats
from peerworth.llm.tables import read_table
from peerworth.llm.tokens import tokenize_into_pieces
from peerworth.llm.warc import build_page_index, read_archives, write_archives
from peerworth.scratch import new_scratch_folder


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in earlier documents; return per-document counts and a digest of the rest."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read them back and build an index."""
    archive_dir = output_dir or new_scratch_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = build_page_index(read_archives(spark, archive_dir))
    return index if output_dir else index.drop("archive", "offset", "length")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six sevenths of the corpus."""
    return compute_log_probabilities(
        read_table(spark, data_dir, "documents"), held_out=_is_in_fold(2, 7)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked, directly or transitively, by a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a five-word shingle Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or edited copy of a benchmark item."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
