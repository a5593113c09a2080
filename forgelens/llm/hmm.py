"""A discrete hidden Markov model over integer symbols, vectorised across sequences."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from forgelens.llm import arrays

# A high self-transition probability lets the states separate text types within a few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.9


class ExpectedCounts(NamedTuple):
    """Expected initial-state, transition and emission counts."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def of(cls, stacked: np.ndarray) -> Self:
        """Unpack counts that were stacked into one matrix with ``np.vstack``."""
        num_states = stacked.shape[1]
        return cls(stacked[0], stacked[1 : 1 + num_states], stacked[1 + num_states :])


class HiddenMarkovModel(NamedTuple):
    """``transitions[i, j]`` is P(state j | state i); ``emissions[s, i]`` is P(symbol s | state i)."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, num_states: int) -> Self:
        """Initialise a model whose emissions are the symbol frequencies with fixed-seed noise."""
        noise = np.random.default_rng(0).lognormal(size=(len(frequencies), num_states))
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        emissions = _normalise(frequencies[:, None] * noise, 0)
        return cls(np.full(num_states, 1 / num_states), transitions, emissions)

    @classmethod
    def estimated(cls, counts: ExpectedCounts, symbol_prior: np.ndarray) -> Self:
        """Run the Baum-Welch M-step. Pseudocounts keep every sequence's probability above zero."""
        emissions = _normalise(counts.emissions + symbol_prior[:, None], 0)
        transitions = _normalise(counts.transitions + 1, 1)
        return cls(_normalise(counts.initial + 1, 0), transitions, emissions)

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        steps = _Steps(symbols, offsets)
        scales = self._forward(steps, None)
        return np.bincount(steps.sequences, np.log10(scales), len(offsets) - 1)

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> ExpectedCounts:
        """Run the Baum-Welch E-step using the scaled forward-backward algorithm."""
        steps = _Steps(symbols, offsets)
        state_probs = np.empty((len(symbols), len(self.initial)))
        scales = self._forward(steps, state_probs)

        beta = np.ones_like(state_probs[steps.slices[0]])
        transition_weights = np.zeros_like(self.transitions)
        for step, prev_step in pairwise(reversed(steps.slices)):
            active_beta = beta[: step.stop - step.start]
            state_probs[step] *= active_beta
            message = self.emissions.take(steps.symbols[step], axis=0)
            message *= active_beta
            message /= scales[step, None]
            transition_weights += state_probs[prev_step][: len(active_beta)].T @ message
            np.dot(message, self.transitions.T, out=active_beta)
        state_probs[steps.slices[0]] *= beta

        emission_counts = [
            np.bincount(steps.symbols, probs, len(self.emissions))
            for probs in state_probs.T
        ]
        initial_counts = state_probs[steps.slices[0]].sum(axis=0)
        return ExpectedCounts(
            initial_counts,
            transition_weights * self.transitions,
            np.column_stack(emission_counts),
        )

    def _forward(self, steps: "_Steps", state_probs: np.ndarray | None) -> np.ndarray:
        """Run the forward pass and return each symbol's probability given the preceding symbols.

        If ``state_probs`` is provided, fill it in place with the filtered state probabilities.
        """
        scales = np.empty(len(steps.symbols))
        ones = np.ones(len(self.initial))
        predicted = self.initial[None]
        for step in steps.slices:
            alpha = self.emissions.take(steps.symbols[step], axis=0)
            alpha *= predicted[: len(alpha)]
            alpha /= np.dot(alpha, ones, out=scales[step])[:, None]
            predicted = np.dot(alpha, self.transitions)
            if state_probs is not None:
                state_probs[step] = alpha
        return scales


class _Steps:
    """Sequences packed in time-major order.

    They are sorted longest first, so those active at each step are a prefix of the previous step's.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = arrays.lengths_to_offsets(active_counts)
        self.sequences = np.argsort(-lengths)[
            arrays.concat_ranges(np.zeros_like(active_counts), active_counts)
        ]
        self.symbols = symbols[
            offsets[self.sequences] + arrays.offsets_to_row_indices(step_offsets)
        ]
        self.symbols = self.symbols.astype(np.intp)
        self.slices = [
            slice(start, end) for start, end in pairwise(step_offsets.tolist())
        ]


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
