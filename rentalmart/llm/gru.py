"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that labels every byte of a window.

Each window is a column of the input symbol matrix. Both directions are computed in the same array operations: hidden
states have shape (direction, window, unit), and the reset, update and candidate terms are stacked on a leading axis.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = 257
_RESET, _UPDATE, _CANDIDATE = range(3)


class BidirectionalGRU(NamedTuple):
    """The network's weights or their gradients. `inputs` is an embedding table with a row per symbol and direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, labels: int, units: int, random: np.random.Generator
    ) -> BidirectionalGRU:
        """Initialize small random weights. Padding saturates the update gate: no state change and no gradient."""
        inputs = random.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, units))
        inputs[_UPDATE] += np.linspace(-1, 1.5, units)
        inputs[_UPDATE, PADDING::_VOCAB_SIZE] = 50
        recurrent = random.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        outputs = random.normal(0, 1 / np.sqrt(units), (2, labels, units))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, outputs, np.zeros((labels, 1)))
            )
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, with shape (position, label, window)."""
        return self._softmax(
            [
                self.outputs @ state.mT
                for state, *_ in self._steps(_bidirectional_indices(symbols))
            ]
        )

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BidirectionalGRU]:
        """Return the mean cross-entropy over non-padding positions and its gradients, backpropagated through time."""
        indices = _bidirectional_indices(symbols)
        states, gates, candidates, recurrent_terms = map(
            np.stack, zip(*self._steps(indices))
        )
        probabilities = self._softmax(self.outputs @ states.mT)
        loss_weights = (
            (symbols != PADDING) / np.count_nonzero(symbols != PADDING)
        ).astype(states.dtype)[:, None]
        one_hot = labels[:, None] == np.arange(len(self.bias))[:, None]
        loss = -(np.log(probabilities + 1e-30) * one_hot * loss_weights).sum()

        errors = (probabilities - one_hot) * loss_weights
        d_logits = np.stack([errors, errors[::-1]], axis=1)
        d_states = d_logits.mT @ self.outputs
        previous_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_inputs = np.empty((len(indices), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_carry = 0
        recurrent_transposed = self.recurrent.mT.copy()
        for step in reversed(range(len(indices))):
            (reset, update), candidate, d_state = (
                gates[step],
                candidates[step],
                d_states[step] + d_carry,
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_inputs[step, _CANDIDATE] = d_candidate * reset
            d_inputs[step, _RESET] = (
                d_inputs[step, _CANDIDATE] * recurrent_terms[step] * (2 - 2 * reset)
            )
            d_inputs[step, _UPDATE] = (
                d_state
                * (previous_states[step] - candidate)
                * update
                * (2 - 2 * update)
            )
            d_recurrent += previous_states[step].mT @ d_inputs[step]
            d_carry = d_state * update + (d_inputs[step] @ recurrent_transposed).sum(
                axis=0
            )
            d_inputs[step, _CANDIDATE] = d_candidate

        units = states.shape[-1]
        flat_indices = (indices[..., None] * units + np.arange(units)).ravel()
        gradient_sums = [
            np.bincount(flat_indices, d_inputs[:, term].ravel(), self.inputs[term].size)
            for term in range(3)
        ]
        d_embeddings = (
            np.stack(gradient_sums).reshape(self.inputs.shape).astype(states.dtype)
        )
        return loss, BidirectionalGRU(
            d_embeddings,
            d_recurrent,
            (d_logits @ states).sum(axis=0),
            errors.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's hidden state, both gates, candidate state and the candidate's recurrent term."""
        state = np.zeros((*indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        for step_indices in indices:
            input_terms = self.inputs.take(step_indices, axis=1)
            recurrent_terms = state @ self.recurrent
            gates = input_terms[:_CANDIDATE]
            candidate = input_terms[_CANDIDATE]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is much faster.
            gates += recurrent_terms[:_CANDIDATE]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * recurrent_terms[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[_UPDATE]
            state += candidate
            yield state, gates, candidate, recurrent_terms[_CANDIDATE]

    def _softmax(self, step_logits: Iterable[np.ndarray]) -> np.ndarray:
        """Combine the per-step logits of both directions and convert them to label probabilities."""
        stacked_logits = np.asarray(step_logits)
        logits = stacked_logits[:, 0] + stacked_logits[::-1, 1] + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the row indices into `BidirectionalGRU.inputs` for each time step and direction."""
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def train(
    network: BidirectionalGRU,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.05,
) -> BidirectionalGRU:
    """Train in place on (symbols, labels) batches, using Adam with gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, gradients = network.gradients(*next(batches))
        clip_divisor = max(np.sqrt(sum((grad**2).sum() for grad in gradients)), 1)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * ((gradient / clip_divisor) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network
