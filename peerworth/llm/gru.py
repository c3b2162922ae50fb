"""A gated recurrent unit (GRU) language model over a small vocabulary, with a class-factored softmax.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``, and its probability is the class
probability times the member probability within that class. Sequences are processed in batches, with the batch
as the last axis of the hidden state. The last column of each weight matrix is the bias, which is multiplied by
a constant input of 1.
"""

from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from peerworth.llm.arrays import sizes_to_offsets
from peerworth.llm.learning import Adam, Shapes, named_views, zero_vector

EOS_SYMBOL = 0
_MAX_BATCH_SIZE = 512
_MIN_BATCH_SIZE = 8
_UPDATES_PER_STREAM = 64
_MAX_SAFE_LOGIT = 75


@dataclass(frozen=True)
class Gru:
    """GRU dimensions, with ``window`` as the backpropagation truncation length. Weights are passed to each method.

    Every document ends with ``EOS_SYMBOL``. As an input, it resets the hidden state and starts the next document.
    """

    classes: int = 32
    class_size: int = 32
    embedding: int = 8
    hidden: int = 16
    window: int = 16

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.class_size

    @property
    def _shapes(self) -> Shapes:
        input_size = self.hidden + self.embedding + 1
        return {
            "embedding": (self.embedding, self.symbols),
            "gates": (2 * self.hidden, input_size),
            "proposal": (self.hidden, input_size),
            "to_class": (self.classes, self.hidden + 1),
            "to_member": (self.classes, self.class_size, self.hidden + 1),
        }

    def initial_weights(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial weights with which the model predicts the unigram distribution, regardless of context."""
        params = zero_vector(self._shapes)
        rng = np.random.default_rng(seed)
        weights = named_views(params, self._shapes)
        weights.embedding[:] = rng.normal(
            0, self.embedding**-0.5, weights.embedding.shape
        )
        for matrix in (weights.gates, weights.proposal):
            for block in (matrix[:, : self.hidden], matrix[:, self.hidden : -1]):
                block[:] = rng.normal(0, block.shape[1] ** -0.5, block.shape)
        # Spread the update gate biases so initial memory timescales range from one step to a few dozen.
        weights.gates[: self.hidden, -1] = np.linspace(-1, 3, self.hidden)
        by_class = frequencies.reshape(self.classes, self.class_size)
        weights.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        weights.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return params

    def train(
        self,
        params: np.ndarray,
        optimizer: Adam,
        stream: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run one epoch of truncated backpropagation on concatenated documents, split into equal-length sequences."""
        batch_size = int(
            np.clip(
                len(stream) // (self.window * _UPDATES_PER_STREAM),
                _MIN_BATCH_SIZE,
                _MAX_BATCH_SIZE,
            )
        )
        steps = -(-len(stream) // batch_size)
        wrapped = np.resize(np.roll(stream, 1), batch_size * steps + 1)
        inputs, targets = (
            np.ascontiguousarray(x.reshape(batch_size, steps).T)
            for x in (wrapped[:-1], wrapped[1:])
        )
        state = np.zeros((self.hidden, batch_size), params.dtype)
        for start in range(0, steps, self.window):
            window = slice(start, start + self.window)
            _, gradient, state = self.loss_and_gradient(
                params, inputs[window], targets[window], state
            )
            optimizer.step(
                gradient / max(1.0, float(np.linalg.norm(gradient))), learning_rate
            )

    def log_likelihoods(
        self, params: np.ndarray, stream: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-likelihood of each document, carrying its hidden state across windows."""
        weights = named_views(params, self._shapes)
        starts = sizes_to_offsets(sizes)[:-1]
        inputs = np.roll(stream, 1)
        totals = np.zeros(len(sizes))
        longest_first = np.argsort(-sizes)
        for batch_start in range(0, len(sizes), _MAX_BATCH_SIZE):
            batch = longest_first[batch_start : batch_start + _MAX_BATCH_SIZE]
            step_start = 0
            state = np.zeros((self.hidden, len(batch)), params.dtype)
            while len(batch := batch[sizes[batch] > step_start]):
                step_end = min(
                    step_start + self.window * _MAX_BATCH_SIZE // len(batch),
                    sizes[batch[0]],
                )
                steps = np.arange(step_start, step_end)[:, None]
                positions = starts[batch] + np.minimum(steps, sizes[batch] - 1)
                states = self._advance(
                    weights, inputs[positions], state[:, : len(batch)]
                ).states
                log_probs, _ = self._predict(weights, states, stream[positions])
                totals[batch] += (log_probs * (steps < sizes[batch])).sum(
                    axis=0, dtype=np.float64
                )
                state, step_start = states[-1], step_end
        return totals

    def loss_and_gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean negative log-likelihood of a (steps, batch) window, its gradient and the final state."""
        gradient = np.zeros_like(params)
        hidden = self.hidden
        weights = named_views(params, self._shapes)
        grads = named_views(gradient, self._shapes)
        cache = self._advance(weights, inputs, state)
        log_probs, d_outputs = self._predict(weights, cache.states, targets, grads)

        d_embedded = np.empty((self.embedding, *inputs.shape), params.dtype)
        d_state = np.zeros_like(state)
        d_gates = np.empty_like(cache.gates[0])
        for t in reversed(range(len(inputs))):
            prev_state = cache.sources[t, :hidden]
            gates = cache.gates[t]
            candidate = cache.proposals[t]
            d_state += d_outputs[t].T
            d_prev_state = d_state * gates[:hidden]
            d_candidate = (d_state - d_prev_state) * (1 - candidate * candidate)
            grads.proposal += d_candidate @ cache.recalled[t].T
            d_candidate_input = weights.proposal[:, :-1].T @ d_candidate
            d_candidate_input[:hidden] *= gates[hidden:]
            np.multiply(d_prev_state, prev_state - candidate, out=d_gates[:hidden])
            np.multiply(d_candidate_input[:hidden], prev_state, out=d_gates[hidden:])
            d_gates *= 1 - gates
            grads.gates += d_gates @ cache.sources[t].T
            d_input = weights.gates[:, :-1].T @ d_gates
            d_input += d_candidate_input
            d_embedded[:, t] = d_input[hidden:]
            d_state = (d_prev_state + d_input[:hidden]) * cache.carries[t]
        symbols = inputs.ravel().astype(np.intp)
        for row, values in zip(grads.embedding, d_embedded):
            row[:] = np.bincount(symbols, values.ravel(), self.symbols)
        return -float(log_probs.mean()), gradient / inputs.size, cache.states[-1]

    def _advance(
        self, weights: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        """Run the forward pass, returning the hidden ``states`` and the activations needed for backpropagation.

        ``gates`` holds the update gate followed by the reset gate.
        """
        hidden, (steps, batch_size) = self.hidden, inputs.shape
        gate_inputs, candidate_inputs = np.empty(
            (2, steps, weights.gates.shape[1], batch_size), state.dtype
        )
        gate_inputs[:, hidden:-1] = candidate_inputs[:, hidden:-1] = (
            weights.embedding.take(inputs, axis=1).swapaxes(0, 1)
        )
        gate_inputs[:, -1] = candidate_inputs[:, -1] = 1
        gates = np.empty((steps, 2 * hidden, batch_size), state.dtype)
        masks = (inputs != EOS_SYMBOL).astype(state.dtype)
        candidates, states = np.empty((2, steps, hidden, batch_size), state.dtype)
        # exp is twice as fast as tanh, so compute tanh(x) as 2 / (1 + exp(-2x)) - 1. Overflow saturates correctly.
        gate_weights = -weights.gates
        candidate_weights = -2 * weights.proposal
        one = np.array(1, state.dtype)
        two = np.array(2, state.dtype)
        timesteps = zip(gate_inputs, candidate_inputs, gates, masks, candidates, states)
        with np.errstate(over="ignore"):
            for (
                gate_input,
                candidate_input,
                gate,
                mask,
                candidate,
                next_state,
            ) in timesteps:
                prev_state = np.multiply(state, mask, out=gate_input[:hidden])
                np.exp(np.dot(gate_weights, gate_input, out=gate), out=gate)
                gate += one
                np.reciprocal(gate, out=gate)
                np.multiply(prev_state, gate[hidden:], out=candidate_input[:hidden])
                np.exp(
                    np.dot(candidate_weights, candidate_input, out=candidate),
                    out=candidate,
                )
                candidate += one
                np.divide(two, candidate, out=candidate)
                candidate -= one
                state = np.subtract(prev_state, candidate, out=next_state)
                state *= gate[:hidden]
                state += candidate
        return SimpleNamespace(
            sources=gate_inputs,
            recalled=candidate_inputs,
            gates=gates,
            carries=masks,
            proposals=candidates,
            states=states,
        )

    def _predict(
        self,
        weights: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target.

        If ``grads`` is given, fill in its output-layer gradients and also return the gradients of the states.
        """
        outputs = np.ones((*targets.shape, self.hidden + 1), states.dtype)
        outputs[:, :, :-1] = states.swapaxes(1, 2)
        order = np.argsort(targets, axis=None, kind="stable")
        inverse_order = np.empty(targets.shape, np.intp)
        inverse_order.ravel()[order] = np.arange(len(order))
        rows = outputs.reshape(len(order), -1).take(order, axis=0)
        symbols = targets.take(order)
        classes = symbols // self.class_size
        offsets = np.searchsorted(
            classes, np.arange(self.classes + 1, dtype=classes.dtype)
        ).tolist()
        segments = [
            (class_id, slice(*span))
            for class_id, span in enumerate(pairwise(offsets))
            if span[0] < span[1]
        ]

        class_weights = weights.to_class
        member_weights = weights.to_member
        class_logits = rows @ class_weights.T
        member_logits = np.empty((len(rows), self.class_size), rows.dtype)
        log_probs = _log_softmax(
            class_logits, class_weights, classes, grads is not None
        )
        for class_id, segment in segments:
            np.dot(
                rows[segment], member_weights[class_id].T, out=member_logits[segment]
            )
        log_probs += _log_softmax(
            member_logits,
            member_weights,
            symbols - classes * self.class_size,
            grads is not None,
        )
        if grads is None:
            return log_probs[inverse_order], None
        grads.to_class[:], d_rows = (
            class_logits.T @ rows,
            class_logits @ class_weights[:, :-1],
        )
        for class_id, segment in segments:
            np.dot(
                member_logits[segment].T, rows[segment], out=grads.to_member[class_id]
            )
            d_rows[segment] += member_logits[segment] @ member_weights[class_id, :, :-1]
        return log_probs[inverse_order], d_rows.take(inverse_order, axis=0)


def _log_softmax(
    logits: np.ndarray, weights: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log probability of each row's target column.

    ``logits`` is overwritten in place, and holds the gradient of the loss afterward if ``compute_grad`` is set.
    Hidden states lie in [-1, 1], so the layer's weights alone determine whether exponentiating could overflow.
    """
    if np.abs(weights).sum(axis=-1).max() > _MAX_SAFE_LOGIT:
        logits -= logits.max(axis=1, keepdims=True)
    target_indices = np.arange(0, logits.size, logits.shape[1]) + targets
    flat_logits = logits.ravel()
    target_logits = flat_logits[target_indices]
    exp_sums = np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)
    if compute_grad:
        logits *= (1 / exp_sums)[:, None]
        flat_logits[target_indices] -= 1
    return target_logits - np.log(exp_sums)
