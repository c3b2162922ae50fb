"""A multiple-instance classifier over bags of passages, trained on bag-level labels.

A single layer encodes each passage. Gated attention pools a bag's passage embeddings into a weighted
mean, which is then scored (Ilse et al., "Attention-based Deep Multiple Instance Learning").
"""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from peerworth.llm.arrays import sizes_to_offsets, concat_ranges
from peerworth.llm.learning import Adam, Shapes, named_views, sigmoid, zero_vector

_EMBEDDING_SIZE = 32
_ATTENTION_SIZE = 16
_TRAIN_STEPS = 800
_BATCH_SIZE = 96
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4
# Features range from 0 to 1. Adding this to their standard deviation avoids over-scaling rare features.
_MIN_STD = 0.1


@dataclass(frozen=True)
class AttentionModel:
    """Flat model weights (``vector``) with the mean (``centre``) and scale (``spread``) that standardize features."""

    centre: np.ndarray
    spread: np.ndarray
    vector: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> "AttentionModel":
        """Train on bags of ``sizes`` consecutive rows with binary labels. With no labels, every score is 0.5."""
        num_features = features.shape[1]
        rng = np.random.default_rng(seed)
        params = zero_vector(_shapes(num_features))
        if not len(labels):
            return cls(
                np.zeros(num_features, np.float32),
                np.ones(num_features, np.float32),
                params,
            )
        scale = (
            np.array([column.std(dtype=np.float32) for column in features.T]) + _MIN_STD
        )
        model = cls(features.mean(axis=0, dtype=np.float32), scale, params)
        weights = named_views(params, _shapes(num_features))
        for matrix in (
            weights.encoder,
            weights.content,
            weights.gate,
            weights.attention,
        ):
            matrix[:] = rng.normal(0, len(matrix) ** -0.5, matrix.shape)

        optimizer = Adam(params)
        starts = sizes_to_offsets(sizes)[:-1]
        for step in range(_TRAIN_STEPS):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            gradient = model.gradient(
                features[concat_ranges(starts[batch], sizes[batch])],
                sizes[batch],
                labels[batch],
            )
            optimizer.step(
                gradient + _WEIGHT_DECAY * params,
                _LEARNING_RATE * (1 - step / _TRAIN_STEPS),
            )
        return model

    def predict(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each passage's attention weight within its bag."""
        cache = self._forward(features, sizes)
        return cache.scores, cache.shares

    def gradient(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        gradient = np.zeros_like(self.vector)
        cache = self._forward(features, sizes)
        weights, grads = (
            named_views(vector, _shapes(len(self.centre)))
            for vector in (self.vector, gradient)
        )
        errors = ((cache.scores - labels) / len(labels)).astype(gradient.dtype)
        grads.output[:], grads.output_bias[:] = errors @ cache.bags, errors.sum()

        weighted_errors = np.repeat(errors, sizes) * cache.shares
        d_logits = weighted_errors * (
            cache.codes @ weights.output - np.repeat(cache.bags @ weights.output, sizes)
        )
        grads.attention[:] = d_logits @ (cache.contents * cache.gates)
        d_gated = np.outer(d_logits, weights.attention)
        d_contents = d_gated * cache.gates * (1 - cache.contents**2)
        d_gates = d_gated * cache.contents * cache.gates * (1 - cache.gates)
        grads.content[:], grads.gate[:] = (
            cache.codes.T @ d_contents,
            cache.codes.T @ d_gates,
        )

        d_embeddings = np.outer(weighted_errors, weights.output)
        d_embeddings += d_contents @ weights.content.T + d_gates @ weights.gate.T
        d_embeddings *= 1 - cache.codes**2
        grads.encoder[:], grads.encoder_bias[:] = (
            cache.inputs.T @ d_embeddings,
            d_embeddings.sum(axis=0),
        )
        return gradient

    def _forward(self, features: np.ndarray, sizes: np.ndarray) -> SimpleNamespace:
        weights = named_views(self.vector, _shapes(len(self.centre)))
        starts = sizes_to_offsets(sizes)[:-1]
        cache = SimpleNamespace(inputs=(features - self.centre) / self.spread)
        cache.codes = np.tanh(cache.inputs @ weights.encoder + weights.encoder_bias)
        cache.contents, cache.gates = np.tanh(cache.codes @ weights.content), sigmoid(
            cache.codes @ weights.gate
        )
        logits = (cache.contents * cache.gates) @ weights.attention
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), sizes)
        )
        cache.shares = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), sizes
        )
        cache.bags = np.add.reduceat(cache.codes * cache.shares[:, None], starts)
        cache.scores = sigmoid(
            (cache.bags @ weights.output + weights.output_bias).astype(np.float64)
        )
        return cache


def _shapes(num_features: int) -> Shapes:
    return {
        "encoder": (num_features, _EMBEDDING_SIZE),
        "encoder_bias": (_EMBEDDING_SIZE,),
        "content": (_EMBEDDING_SIZE, _ATTENTION_SIZE),
        "gate": (_EMBEDDING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
        "output": (_EMBEDDING_SIZE,),
        "output_bias": (1,),
    }
