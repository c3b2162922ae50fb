"""Tests for the GRU's gradient and probabilities, and for language model training and scoring."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit

from peerworth.llm.gru import EOS_SYMBOL, Gru
from peerworth.llm.language_model import LanguageModelConfig, compute_log_probabilities
from peerworth.llm.learning import named_views, sigmoid
from tests.compare import assert_same_rows, get_expected_result
from tests.llm.corpora import (
    to_arrow_table,
    make_edge_case_dataframe,
    index_by_id,
    make_dataframe,
    make_edge_case_texts,
    generate_text,
    write_tables,
)

TINY_MODEL = Gru(classes=3, class_size=2, embedding=3, hidden=4, window=2)


def make_random_weights(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(
        0, 0.7, len(TINY_MODEL.initial_weights(np.ones(6)))
    )


def compute_log_likelihoods(weights: np.ndarray, *documents) -> np.ndarray:
    stream = np.concatenate([[*symbols, EOS_SYMBOL] for symbols in documents]).astype(
        np.uint16
    )
    return TINY_MODEL.log_likelihoods(
        weights, stream, np.array([len(symbols) + 1 for symbols in documents])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = make_random_weights(1)
    direction = make_random_weights(2)
    window = *rng.integers(6, size=(2, 7, 5)).astype(np.uint16), rng.normal(size=(4, 5))
    losses = [
        TINY_MODEL.loss_and_gradient(weights + step * direction, *window)[0]
        for step in (-1e-6, 1e-6)
    ]
    assert TINY_MODEL.loss_and_gradient(weights, *window)[
        1
    ] @ direction == pytest.approx(np.diff(losses)[0] / 2e-6, rel=1e-6)


def test_continuation_probabilities_sum_to_one():
    total = 0.0
    for symbols in product(range(6), repeat=3):
        sequence = np.array([EOS_SYMBOL, *symbols], np.uint16)[:, None]
        total += np.exp(
            -3
            * TINY_MODEL.loss_and_gradient(
                make_random_weights(3), sequence[:-1], sequence[1:], np.zeros((4, 1))
            )[0]
        )
    assert total == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents():
    rng = np.random.default_rng(4)
    weights = make_random_weights(4)
    documents = [
        rng.integers(1, 6, size) for size in (3000, 0, *rng.integers(40, size=600))
    ]
    for symbols, log_likelihood in zip(
        documents[:20], compute_log_likelihoods(weights, *documents)
    ):
        sequence = np.array([EOS_SYMBOL, *symbols, EOS_SYMBOL], np.uint16)[:, None]
        mean_loss = TINY_MODEL.loss_and_gradient(
            weights, sequence[:-1], sequence[1:], np.zeros((4, 1))
        )[0]
        assert log_likelihood == pytest.approx(-mean_loss * (len(symbols) + 1))


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("scale", [1, 300])
def test_hidden_states_match_gru_equations_even_with_saturated_gates(scale):
    weights = named_views(
        (scale * make_random_weights(5)).astype(np.float32), TINY_MODEL._shapes
    )
    symbols = np.array([[1], [4], [2], [5]], np.uint16)
    state = np.zeros(4)
    actual_states = TINY_MODEL._advance(
        weights, symbols, np.zeros((4, 1), np.float32)
    ).states
    for (symbol,), actual_state in zip(symbols, actual_states):
        input_with_bias = np.append(weights.embedding[:, symbol], 1)
        update, reset = sigmoid(
            weights.gates @ np.append(state, input_with_bias)
        ).reshape(2, -1)
        state = update * state + (1 - update) * np.tanh(
            weights.proposal @ np.append(reset * state, input_with_bias)
        )
        assert actual_state[:, 0] == pytest.approx(state, abs=1e-5)


def test_counts_are_exact_for_tokens_outside_broadcast_vocabulary(spark, tmp_path):
    texts = {n: generate_text(n % 40, n) for n in range(1, 60)} | make_edge_case_texts()
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    scores = compute_log_probabilities(
        make_edge_case_dataframe(spark, texts),
        held_out,
        LanguageModelConfig(Gru(4, 4), initials=8, head_tokens=20),
    )
    input_dir = write_tables(tmp_path, documents=to_arrow_table(texts))
    assert_same_rows(
        scores.drop("score"), get_expected_result(input_dir, "unigram_scores")
    )
    assert all(-np.inf < row["score"] < 0 for row in index_by_id(scores).values())


def test_learned_word_order_generalizes_to_held_out_texts(spark):
    words = list(dict.fromkeys(generate_text("cycle", 30).split()))
    texts = {n: " ".join((words * 9)[n % 20 :]) for n in range(400)}
    texts[-1] = " ".join(Random(0).sample(texts[0].split(), 9 * len(words)))
    scores = index_by_id(
        compute_log_probabilities(
            make_dataframe(spark, texts.items()), col("doc_id") <= 0
        )
    )
    assert scores[0]["base_score"] == pytest.approx(scores[-1]["base_score"])
    assert scores[-1]["score"] < scores[0]["base_score"] < 4 * scores[0]["score"]


def test_empty_training_set_gives_uniform_distribution(spark):
    (row,) = index_by_id(
        compute_log_probabilities(make_dataframe(spark, [(1, "two words")]), lit(True))
    ).values()
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert row["score"] == pytest.approx(-3 * np.log10(Gru().symbols), rel=1e-5)
