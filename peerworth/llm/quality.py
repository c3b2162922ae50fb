"""Score document quality using attention over each document's passages (see ``attention``)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, floor, octet_length, xxhash64

from peerworth.llm.arrays import sizes_to_offsets
from peerworth.llm.attention import AttentionModel
from peerworth.llm.blocks import Batches
from peerworth.llm.passages import (
    FEATURE_COUNT,
    PASSAGE_BYTES,
    extract_passage_features,
)
from peerworth.llm.tables import prepare_texts
from peerworth.llm.words import iter_slabs


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_passages: int = 40_000,
) -> AttentionModel:
    """Train on a random sample of whole labelled documents totalling at most ``max_passages`` passages.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Labels other than 0 and 1,
    labels with no matching document, and documents with conflicting labels are ignored. If no labels
    remain, the model scores every document 0.5.
    """
    label_value = col(label_col).cast("int")
    mean_labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_value).alias("label"))
    )
    documents = prepare_texts(documents)
    doc_sizes = documents.select(
        "doc_id", (floor(octet_length("text") / PASSAGE_BYTES) + 1).alias("passages")
    )
    eligible = doc_sizes.join(mean_labels, "doc_id").filter(
        col("label").isin(0, 1) & (col("passages") <= max_passages)
    )
    candidates = eligible.orderBy(xxhash64("doc_id")).limit(max_passages).toArrow()
    sample = candidates.filter(
        np.cumsum(candidates["passages"].to_numpy()) <= max_passages
    ).sort_by("doc_id")

    sampled_docs = documents.join(
        broadcast(documents.sparkSession.createDataFrame(sample)), "doc_id", "left_semi"
    )
    bags = (
        sampled_docs.mapInArrow(_build_feature_bags, "doc_id long, features binary")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(
        b"".join(bags["features"].to_pylist()), np.float16
    ).reshape(-1, FEATURE_COUNT)
    return AttentionModel.fit(
        features, sample["passages"].to_numpy(), sample["label"].to_numpy()
    )


def _build_feature_bags(batches: Batches) -> Batches:
    for slab in iter_slabs(batches):
        features, passage_counts = extract_passage_features(slab)
        bags = np.split(features.astype(np.float16), np.cumsum(passage_counts)[:-1])
        yield pa.record_batch(
            {"doc_id": slab.ids, "features": [bag.tobytes() for bag in bags]}
        )


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1], ``predicted`` (1 if score >= 0.5) and ``attention`` per document.

    ``attention`` holds each passage's weight in the score. The score depends only on the text, so identical
    texts get the same score. Null text is treated as an empty string.
    """

    def score_batches(batches: Batches) -> Batches:
        for slab in iter_slabs(batches):
            features, passage_counts = extract_passage_features(slab)
            scores, weights = model.predict(features, passage_counts)
            attention = pa.ListArray.from_arrays(
                sizes_to_offsets(passage_counts), weights
            )
            yield pa.record_batch(
                {"doc_id": slab.ids, "score": scores, "attention": attention}
            )

    scored = prepare_texts(documents).mapInArrow(
        score_batches, "doc_id long, score double, attention array<float>"
    )
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "attention",
    )
