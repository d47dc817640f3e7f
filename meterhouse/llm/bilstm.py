"""A bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are batched without padding: they are sorted by descending length, so those still
active at any time step always form a prefix of the batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from meterhouse.llm.adam import Adam
from meterhouse.llm.batches import sizes_to_offsets, offsets_to_row_indices
from meterhouse.llm.terms import sigmoid

_LEARNING_RATE = 0.012
_DIRECTIONS = np.arange(2)[:, None]


class BiLstm(NamedTuple):
    """A BiLSTM that classifies each item from its embedding and its forward and backward hidden states.

    ``from_item`` (input weights), ``from_state`` (recurrent weights) and ``gate_bias`` hold one array
    per direction, with the four gates concatenated.
    """

    embedding: np.ndarray
    embedding_bias: np.ndarray
    from_item: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, dtype: type = np.float32
    ) -> BiLstm:
        """Initialise a model for ``input_size`` features, with embeddings and states of ``hidden_size``."""
        rng = np.random.default_rng(0)
        gate_bias = np.zeros((2, 1, 4 * hidden_size))
        gate_bias[:, :, hidden_size : 2 * hidden_size] = 1
        input_weights, recurrent_weights = rng.normal(
            0, (2 * hidden_size) ** -0.5, (2, 2, hidden_size, 4 * hidden_size)
        )
        embedding = rng.normal(0, 0.03, (input_size, hidden_size))
        readout = rng.normal(0, 0.1, (3, hidden_size))
        parameters = (
            embedding,
            np.zeros(hidden_size),
            input_weights,
            recurrent_weights,
            gate_bias,
            readout,
            np.zeros(1),
        )
        return cls(*(param.astype(dtype) for param in parameters))

    def log_odds(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of ``features``. ``offsets`` delimits the sequences."""
        return self._judge(self._read(features, offsets, None))

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute each parameter's gradient of the mean cross-entropy loss by backpropagation through time."""
        tape = []
        activations = self._read(features, offsets, tape)
        grad_logits = (sigmoid(self._judge(activations)) - labels) / len(labels)
        grad_activations = grad_logits[:, None] * self.readout[:, None]

        hidden_size = activations.shape[2]
        grad_gates = np.zeros((2, len(features), 4 * hidden_size), features.dtype)
        prev_hidden_states = np.zeros_like(activations[1:])
        grad_hidden, grad_cell = np.zeros(
            (2, 2, len(offsets) - 1, hidden_size), features.dtype
        )
        for (
            rows,
            prev_hidden,
            prev_cell,
            (input_gate, forget_gate, output_gate),
            candidate,
            tanh_cell,
        ) in reversed(tape):
            num_active = rows.shape[1]
            step_grad_hidden = (
                grad_hidden[:, :num_active] + grad_activations[1 + _DIRECTIONS, rows]
            )
            step_grad_cell = grad_cell[
                :, :num_active
            ] + step_grad_hidden * output_gate * (1 - tanh_cell**2)
            step_grad_gates = np.concatenate(
                [
                    step_grad_cell * candidate * input_gate * (1 - input_gate),
                    step_grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                    step_grad_hidden * tanh_cell * output_gate * (1 - output_gate),
                    step_grad_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            grad_gates[_DIRECTIONS, rows], prev_hidden_states[_DIRECTIONS, rows] = (
                step_grad_gates,
                prev_hidden,
            )
            grad_hidden[:, :num_active], grad_cell[:, :num_active] = (
                step_grad_gates @ self.from_state.mT,
                step_grad_cell * forget_gate,
            )

        grad_embedded = (
            grad_activations[0] + (grad_gates @ self.from_item.mT).sum(axis=0)
        ) * (activations[0] > 0)
        return BiLstm(
            features.T @ grad_embedded,
            grad_embedded.sum(axis=0),
            activations[0].T @ grad_gates,
            prev_hidden_states.mT @ grad_gates,
            grad_gates.sum(axis=1, keepdims=True),
            grad_logits @ activations,
            grad_logits.sum(keepdims=True),
        )

    def _judge(self, activations: np.ndarray) -> np.ndarray:
        return np.einsum("lis,ls->i", activations, self.readout) + self.readout_bias

    def _read(
        self, features: np.ndarray, offsets: np.ndarray, tape: list | None
    ) -> np.ndarray:
        """Run the forward pass and return each item's embedding and its forward and backward hidden states.

        If ``tape`` is given, each step's intermediate values are appended to it for backpropagation.
        """
        hidden_size = len(self.embedding_bias)
        activations = np.zeros((3, len(features), hidden_size), features.dtype)
        activations[0] = np.maximum(features @ self.embedding + self.embedding_bias, 0)

        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        rows = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
        hidden = cell = np.zeros((2, len(lengths), hidden_size), features.dtype)
        for num_active in len(lengths) - np.cumsum(np.bincount(lengths))[:-1]:
            rows = rows[:, :num_active]
            prev_hidden = hidden[:, :num_active]
            prev_cell = cell[:, :num_active]
            gates = (
                activations[0, rows] @ self.from_item
                + prev_hidden @ self.from_state
                + self.gate_bias
            )
            sigmoid_gates = sigmoid(gates[:, :, : 3 * hidden_size])
            candidate = np.tanh(gates[:, :, 3 * hidden_size :])
            input_gate = sigmoid_gates[:, :, :hidden_size]
            forget_gate = sigmoid_gates[:, :, hidden_size : 2 * hidden_size]
            output_gate = sigmoid_gates[:, :, 2 * hidden_size :]
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            activations[1 + _DIRECTIONS, rows] = hidden = output_gate * tanh_cell
            if tape is not None:
                tape.append(
                    (
                        rows,
                        prev_hidden,
                        prev_cell,
                        (input_gate, forget_gate, output_gate),
                        candidate,
                        tanh_cell,
                    )
                )
            rows = rows + 1 - 2 * _DIRECTIONS
        return activations


def fit_bilstm(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 24,
    epochs: int = 8,
    batch_size: int = 24,
) -> BiLstm:
    """Train a BiLSTM on the labelled sequences delimited by ``offsets``. Training is deterministic."""
    model = BiLstm.untrained(features.shape[1], hidden_size)
    optimiser = Adam(model)
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)
    order = np.concatenate(
        [rng.permutation(np.flatnonzero(lengths)) for _ in range(epochs)]
    )
    for start in range(0, len(order), batch_size):
        batch_indices = order[start : start + batch_size]
        batch_offsets = sizes_to_offsets(lengths[batch_indices])
        rows = (
            np.arange(batch_offsets[-1])
            + (offsets[batch_indices] - batch_offsets[:-1])[
                offsets_to_row_indices(batch_offsets)
            ]
        )
        gradients = model.gradients(
            features[rows], batch_offsets, labels[rows].astype(features.dtype)
        )
        optimiser.step(gradients, _LEARNING_RATE * (1 - start / len(order)))
    return model
