"""A hidden Markov model over integer symbols, using Rabiner's scaled forward-backward algorithm.

Sequences are concatenated into one array and processed in lockstep, so each time step is one matrix
product over the batch. Normalizing each step to sum to 1 prevents underflow at any sequence length.
"""

from dataclasses import dataclass

import numpy as np

from cartlake.llm.arrays import Lockstep, segment_sums

_STATE_EXIT_PROB = 0.05


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial, transition (row to column) and emission (symbol by state) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior: np.ndarray) -> "HiddenMarkovModel":
        """Run the Baum-Welch M-step. ``prior`` holds a pseudocount for each symbol.

        ``counts`` has a column per state, and a row for the start, each state and each symbol.
        """
        n_states = counts.shape[1]
        transitions = counts[: n_states + 1] + 1 / n_states
        emission_counts = counts[n_states + 1 :]
        transitions /= transitions.sum(axis=1, keepdims=True)
        occupancy = emission_counts.sum(axis=0) + 1
        emission_counts = emission_counts + np.outer(prior, occupancy / occupancy.sum())
        return cls(
            transitions[0],
            transitions[1:],
            emission_counts / emission_counts.sum(axis=0),
        )

    @classmethod
    def random(
        cls, frequencies: np.ndarray, n_states: int, seed: int, group_size: int = 2
    ) -> "HiddenMarkovModel":
        """Initialize a random model in which transitions between groups of states are rare.

        Groups tend to learn topics or languages, and the states within a group learn word order.
        """
        rng = np.random.default_rng(seed)
        shape = (len(frequencies), n_states)
        group = np.arange(n_states) // group_size
        transitions = rng.gamma(1, size=(n_states, n_states))
        transitions[group[:, None] != group] *= _STATE_EXIT_PROB / n_states
        emissions = frequencies[:, None] * rng.gamma(4, size=shape)[:, group]
        emissions *= rng.gamma(2, size=shape)
        start = np.full(n_states, 1 / n_states)
        return cls(
            start,
            transitions / transitions.sum(axis=1)[:, None],
            emissions / emissions.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        lockstep = Lockstep.of(offsets)
        log_scales = np.empty(len(symbols))
        emission_probs = self.emissions[symbols[lockstep.order]]
        log_scales[lockstep.order] = np.log10(
            self._forward(emission_probs, lockstep.steps)
        )
        return segment_sums(log_scales, offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step and return expected counts in the ``from_counts`` layout."""
        lockstep = Lockstep.of(offsets)
        symbols = symbols[lockstep.order].astype(np.intp)
        transitions = self.moves.astype(np.float32)
        emissions = self.emissions.astype(np.float32)
        posterior = emissions.take(symbols, axis=0)
        scales = self._forward(posterior, lockstep.steps)

        transition_counts = np.zeros(transitions.shape)
        weighted_backward = posterior[:0]
        for step in reversed(lockstep.steps):
            active_probs = posterior[step][: len(weighted_backward)]
            transition_counts += active_probs.T @ weighted_backward
            backward = weighted_backward @ transitions.T
            active_probs *= backward
            weighted_backward = (
                emissions.take(symbols[step], axis=0) / scales[step, None]
            )
            weighted_backward[: len(backward)] *= backward

        start_counts = posterior[: np.count_nonzero(np.diff(offsets))].sum(axis=0)
        emission_counts = [
            np.bincount(symbols, column, len(emissions)) for column in posterior.T
        ]
        return np.vstack(
            [
                start_counts,
                transition_counts * self.moves,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(self, probs: np.ndarray, steps: list[slice]) -> np.ndarray:
        """Convert emission probabilities to forward probabilities in place; return the scales."""
        transitions = self.moves.astype(probs.dtype)
        ones = np.ones(len(self.start), probs.dtype)
        scales = np.empty(len(probs), probs.dtype)
        previous = None
        for step in steps:
            current = probs[step]
            current *= (
                self.start
                if previous is None
                else previous[: len(current)] @ transitions
            )
            scales[step] = total = current @ ones
            current /= total[:, None]
            previous = current
        return scales
