"""A bidirectional LSTM for binary sequence labelling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cartlake.llm.arrays import Lockstep, lengths_to_offsets
from cartlake.llm.learning import Adam, sigmoid

_BATCH_SIZE = 24
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class Direction:
    """Weights for one LSTM direction. Gate columns are input, forget, output and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    @classmethod
    def random(
        cls, num_features: int, units: int, rng: np.random.Generator
    ) -> "Direction":
        shapes = (num_features, 4 * units), (units, 4 * units), (4 * units,), (units,)
        direction = cls(
            *(rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes)
        )
        direction.bias[units : 2 * units] = 1
        return direction

    def read(self, features: np.ndarray, steps: list[slice]) -> tuple[np.ndarray, ...]:
        """Return the hidden states, cell states and gates for features in ``Lockstep`` order."""
        units = len(self.output)
        gates = features @ self.inputs + self.bias
        hidden, cells = np.empty((2, len(features), units), gates.dtype)
        for step, prev in _with_previous(steps):
            z = gates[step]
            if prev:
                z += hidden[prev] @ self.recurrent
            z[:, :-units], z[:, -units:] = sigmoid(z[:, :-units]), np.tanh(
                z[:, -units:]
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(z)
            cells[step] = input_gate * candidate + (
                forget_gate * cells[prev] if prev else 0
            )
            hidden[step] = output_gate * np.tanh(cells[step])
        return hidden, cells, gates

    def gradients(
        self,
        features: np.ndarray,
        steps: list[slice],
        states: tuple,
        d_logits: np.ndarray,
    ) -> list[np.ndarray]:
        """Backpropagate through time, given the states from ``read`` and the logit gradients."""
        hidden, cells, gates = states
        d_hidden = np.outer(d_logits, self.output)
        d_cells = np.zeros_like(cells)
        d_gates = np.zeros_like(gates)
        h_prev = np.zeros_like(hidden)
        for step, prev in reversed(_with_previous(steps)):
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates[step])
            d_input, d_forget, d_output, d_candidate = _split_gates(d_gates[step])
            tanh_cell = np.tanh(cells[step])
            d_cell = d_cells[step] + d_hidden[step] * output_gate * (1 - tanh_cell**2)
            d_input[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_output[:] = d_hidden[step] * tanh_cell * output_gate * (1 - output_gate)
            d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
            if prev:
                d_forget[:] = d_cell * cells[prev] * forget_gate * (1 - forget_gate)
                d_cells[prev] = d_cell * forget_gate
                d_hidden[prev] += d_gates[step] @ self.recurrent.T
                h_prev[step] = hidden[prev]
        return [
            features.T @ d_gates,
            h_prev.T @ d_gates,
            d_gates.sum(axis=0),
            d_logits @ hidden,
        ]


@dataclass(frozen=True)
class SequenceLabeller:
    """A BiLSTM whose logits are linear in the input features and both directions' hidden states."""

    forward: Direction
    backward: Direction
    direct: np.ndarray

    @classmethod
    def random(cls, num_features: int, units: int, seed: int) -> "SequenceLabeller":
        rng = np.random.default_rng(seed)
        directions = (Direction.random(num_features, units, rng) for _ in range(2))
        return cls(*directions, np.zeros(num_features, np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            *vars(self.forward).values(),
            *vars(self.backward).values(),
            self.direct,
        ]

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a logit per row of the concatenated sequences; above 0 is the positive class."""
        return self._read(features, offsets)[0]

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to ``parameters``."""
        logits, passes = self._read(features, offsets)
        d_logits = (sigmoid(logits) - labels) / len(features)
        grads = []
        for direction, layout, states in passes:
            grads += direction.gradients(
                features[layout.order], layout.steps, states, d_logits[layout.order]
            )
        return [*grads, d_logits @ features]

    def fit(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]], steps: int, seed: int
    ) -> None:
        """Train in place on seeded random mini-batches of (features, labels) sequences."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.parameters)
        for step in range(steps):
            batch = [examples[i] for i in rng.integers(len(examples), size=_BATCH_SIZE)]
            features, labels = map(np.concatenate, zip(*batch, strict=True))
            offsets = lengths_to_offsets([len(seq_labels) for _, seq_labels in batch])
            learning_rate = _LEARNING_RATE * (1 - step / steps)
            optimizer.step(self.gradients(features, offsets, labels), learning_rate)
            for direction in (self.forward, self.backward):
                direction.inputs[:] *= 1 - learning_rate * _WEIGHT_DECAY

    def _read(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list]:
        logits, passes = features @ self.direct, []
        for direction in (self.forward, self.backward):
            layout = Lockstep.of(offsets, backward=direction is self.backward)
            states = direction.read(features[layout.order], layout.steps)
            logits[layout.order] += states[0] @ direction.output
            passes.append((direction, layout, states))
        return logits, passes


def _with_previous(steps: list[slice]) -> list[tuple[slice, slice | None]]:
    """Pair each time step's slice with the slice of the same sequences at the previous step."""
    return [
        (step, prev and slice(prev.start, prev.start + step.stop - step.start))
        for step, prev in zip(steps, [None, *steps])
    ]


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, -1).swapaxes(0, 1)
