"""Score documents with a GRU language model trained on the corpus itself.

The most frequent words each get their own network symbol (see ``gru``). Other words are bucketed by prefix
into shared symbols, and split the symbol's probability in proportion to their corpus counts. This keeps the
network small with an unbounded vocabulary: the counts stay in a DataFrame, and only the most frequent
tokens (the head) are broadcast.

Training makes one pass over the training documents, in rounds of increasing size. In each round, every task
runs truncated backpropagation on its own partition, and the weights are then averaged across tasks.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    pmod,
    posexplode,
    xxhash64,
)

from peerworth.llm.arrays import sizes_to_offsets, mix64
from peerworth.llm.blocks import Batches
from peerworth.llm.gru import Gru
from peerworth.llm.learning import Adam
from peerworth.llm.tables import materialize_step, prepare_texts
from peerworth.llm.words import Slab, iter_slabs, split_words

# One (cumulative fraction of training documents, learning rate) pair per round.
_TRAINING_SCHEDULE = ((1 / 32, 0.02), (1 / 8, 0.015), (3 / 8, 0.008), (1.0, 0.004))
_EOS_TOKEN = 0
_COUNT_BATCH_SIZE = 2**22


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model settings: ``initials`` symbols are prefix buckets for rare words; the top ``head_tokens`` counts are broadcast."""

    network: Gru = Gru()
    initials: int = 256
    head_tokens: int = 2**18

    def __post_init__(self):
        if not 0 < self.initials < self.network.symbols <= 2**16:
            raise ValueError(
                "The network needs more symbols than there are initials, and at most 65,536."
            )
        if self.head_tokens < self.word_symbols:
            raise ValueError(
                "head_tokens must cover the words that have a symbol of their own."
            )

    @property
    def word_symbols(self) -> int:
        """Number of tokens with a dedicated symbol."""
        return self.network.symbols - self.initials


class _Vocabulary(NamedTuple):
    """The most frequent tokens with their counts and symbols, and the smoothed count of every symbol (``masses``)."""

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    total: int
    distinct: int


def compute_log_probabilities(
    documents: DataFrame,
    held_out: Column,
    design: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the documents where ``held_out``, a predicate on ``doc_id``, is false or null, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an EOS token is appended; a null or empty text
    has only the EOS token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and the log10 probability of the whole text under an add-one smoothed unigram
    model (``base_score``) and under the network (``score``). With no training data, all symbols are equally
    likely. ``score`` varies slightly with how the documents are partitioned.
    """
    is_held_out = coalesce(held_out, lit(False))
    return materialize_step(
        documents.sparkSession,
        partial(_train_and_score, prepare_texts(documents), is_held_out, design),
    )


def _train_and_score(
    documents: DataFrame, is_held_out: Column, design: LanguageModelConfig
) -> DataFrame:
    spark = documents.sparkSession
    token_counts = materialize_step(
        spark, partial(_count_tokens, documents.where(~is_held_out), design.initials)
    )
    vocabulary = _build_vocabulary(token_counts, design)
    schema = (
        "doc_id long, symbols binary, known long, log_counts double, tail array<long>"
    )
    encoded = materialize_step(
        spark,
        lambda: documents.mapInArrow(partial(_encode, vocabulary, design), schema),
    )
    weights = _train(encoded.where(~is_held_out), design.network, vocabulary.masses)

    schema = (
        "doc_id long, known long, log_counts double, n_tokens long, log_shares double"
    )
    head_scores = encoded.drop("tail").mapInArrow(
        partial(_add_log_likelihoods, design.network, weights, vocabulary.masses),
        schema,
    )
    tail_scores = encoded.select("doc_id", explode("tail").alias("token")).join(
        token_counts, "token"
    )
    tail_scores = tail_scores.select(
        "doc_id", lit(1).alias("known"), log10(col("count") + 1).alias("log_counts")
    )
    doc_totals = head_scores.unionByName(tail_scores, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    doc_totals = doc_totals.agg(
        *(F.sum(name).alias(name) for name in head_scores.columns[1:])
    )
    log_total = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return doc_totals.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        col("known").alias("n_known"),
        lit(vocabulary.total).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        (col("log_counts") + col("log_shares")).alias("score"),
    )


def _tokenize(
    slab: Slab, initial_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a slab's token hashes, each token's prefix bucket, and the document offsets."""
    words = split_words(slab)
    data = np.frombuffer(slab.data.lower(), np.uint8)
    prefixes = data[words.starts].astype(np.int64) << 8 | data[words.starts + 1] * (
        words.lengths > 1
    )
    prefix_buckets = (mix64(prefixes) % np.uint64(initial_count)).astype(np.int32)
    doc_ends = words.bounds[1:]
    offsets = words.bounds + np.arange(len(words.bounds))
    return (
        np.insert(words.hashes, doc_ends, _EOS_TOKEN),
        np.insert(prefix_buckets, doc_ends, 0),
        offsets,
    )


def _count_tokens(documents: DataFrame, initial_count: int) -> DataFrame:
    def aggregate_chunks(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens, prefix_buckets = map(np.concatenate, zip(*chunks))
        codes, unique_tokens = pd.factorize(tokens)
        bucket_by_code = np.empty(len(unique_tokens), np.int32)
        bucket_by_code[codes] = prefix_buckets
        return pa.record_batch(
            {
                "token": unique_tokens,
                "initials": bucket_by_code,
                "count": np.bincount(codes),
            }
        )

    def count_partition(batches: Batches) -> Batches:
        chunks = []
        for slab in iter_slabs(batches):
            chunks.append(_tokenize(slab, initial_count)[:2])
            if sum(len(tokens) for tokens, _ in chunks) >= _COUNT_BATCH_SIZE:
                yield aggregate_chunks(chunks)
                chunks = []
        if chunks:
            yield aggregate_chunks(chunks)

    partial_counts = documents.mapInArrow(
        count_partition, "token long, initials int, count long"
    )
    return partial_counts.groupBy("token").agg(
        F.min("initials").alias("initials"), F.sum("count").alias("count")
    )


def _build_vocabulary(
    token_counts: DataFrame, design: LanguageModelConfig
) -> _Vocabulary:
    """Rank tokens by frequency, with the EOS token first so that it maps to the network's ``EOS_SYMBOL``."""
    top_tokens = token_counts.orderBy(
        col("token") != _EOS_TOKEN, desc("count"), "token"
    ).limit(design.head_tokens)
    tokens, prefix_buckets, frequencies = (
        column.to_numpy() for column in top_tokens.toArrow().columns
    )
    ranks = np.arange(len(tokens))
    symbols = np.where(
        ranks < design.word_symbols, ranks, design.word_symbols + prefix_buckets
    )

    # Apply add-one smoothing, reserving one count per prefix bucket for unseen words.
    bucket_stats = (
        token_counts.groupBy("initials").agg(F.sum("count"), count("*")).toArrow()
    )
    bucket_ids, total_counts, distinct_counts = (
        column.to_numpy() for column in bucket_stats.columns
    )
    masses = np.ones(design.network.symbols)
    dedicated_symbols = ranks[: design.word_symbols]
    masses[design.word_symbols + bucket_ids] += total_counts + distinct_counts
    masses[dedicated_symbols] = frequencies[dedicated_symbols] + 1
    np.subtract.at(
        masses,
        design.word_symbols + prefix_buckets[dedicated_symbols],
        masses[dedicated_symbols],
    )
    return _Vocabulary(
        tokens,
        frequencies,
        symbols.astype(np.uint16),
        masses,
        int(total_counts.sum()),
        int(distinct_counts.sum()),
    )


def _encode(
    vocabulary: _Vocabulary, design: LanguageModelConfig, batches: Batches
) -> Batches:
    """Yield each document's symbols, its totals over head tokens, and the tail tokens to look up in a later join."""
    head_index = pd.Index(vocabulary.tokens)
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    for slab in iter_slabs(batches):
        tokens, prefix_buckets, offsets = _tokenize(slab, design.initials)
        indices = head_index.get_indexer(tokens)
        in_head = indices >= 0
        symbols = (design.word_symbols + prefix_buckets).astype(np.uint16)
        symbols[in_head] = vocabulary.symbols[indices[in_head]]
        known_counts = np.add.reduceat(in_head, offsets[:-1], dtype=np.int64)
        yield pa.record_batch(
            {
                "doc_id": slab.ids,
                "symbols": [
                    doc_symbols.tobytes()
                    for doc_symbols in np.split(symbols, offsets[1:-1])
                ],
                "known": known_counts,
                "log_counts": np.add.reduceat(log_counts[indices], offsets[:-1]),
                "tail": pa.ListArray.from_arrays(
                    offsets - sizes_to_offsets(known_counts), tokens[~in_head]
                ),
            }
        )


def _train(encoded: DataFrame, network: Gru, masses: np.ndarray) -> np.ndarray:
    weights = network.initial_weights(masses)
    start_fraction = 0.0
    sample_key = pmod(xxhash64("doc_id"), lit(2**20)) / 2**20
    num_files = len(encoded.inputFiles())
    num_cores = encoded.sparkSession.sparkContext.defaultParallelism
    for end_fraction, rate in _TRAINING_SCHEDULE:
        # Use fewer tasks for small rounds so that each has enough documents to make training progress.
        num_tasks = max(
            math.ceil(num_files * (end_fraction - start_fraction)), num_cores
        )
        sampled = (
            encoded.where((sample_key >= start_fraction) & (sample_key < end_fraction))
            .select("symbols")
            .coalesce(num_tasks)
        )
        task_weights = sampled.mapInArrow(
            partial(_train_partition, network, weights, rate),
            "tokens long, weights array<float>",
        )
        exploded_weights = task_weights.select(
            "tokens", posexplode("weights").alias("place", "weight")
        )
        weighted_mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum(
            "tokens"
        )
        indices, means = (
            column.to_numpy()
            for column in exploded_weights.groupBy("place")
            .agg(weighted_mean)
            .toArrow()
            .columns
        )
        weights = weights.copy()
        start_fraction = end_fraction
        weights[indices] = means
    return weights


def _train_partition(
    network: Gru, start: np.ndarray, rate: float, batches: Batches
) -> Batches:
    weights, num_tokens = start.copy(), 0
    optimizer = Adam(weights)
    for batch in batches:
        symbols, _ = _flatten_symbols(batch)
        network.train(weights, optimizer, symbols, rate)
        num_tokens += len(symbols)
    if num_tokens:
        yield pa.record_batch(
            {
                "tokens": [num_tokens],
                "weights": pa.ListArray.from_arrays([0, len(weights)], weights),
            }
        )


def _add_log_likelihoods(
    network: Gru, weights: np.ndarray, masses: np.ndarray, batches: Batches
) -> Batches:
    """Add ``n_tokens`` and ``log_shares``: the log10 likelihood of a document's symbols minus their log10 smoothed counts."""
    log_masses = np.log10(masses)
    for batch in batches:
        symbols, sizes = _flatten_symbols(batch)
        log_shares = network.log_likelihoods(weights, symbols, sizes) / np.log(10)
        log_shares -= [
            log_masses[doc_symbols].sum()
            for doc_symbols in np.split(symbols, np.cumsum(sizes)[:-1])
        ]
        yield batch.drop_columns("symbols").append_column(
            "n_tokens", sizes
        ).append_column("log_shares", log_shares)


def _flatten_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of a batch and the symbol count per document."""
    symbols = np.frombuffer(b"".join(batch["symbols"].to_pylist()), np.uint16)
    return (
        symbols,
        pc.binary_length(batch["symbols"]).to_numpy().astype(np.int64)
        // symbols.itemsize,
    )
