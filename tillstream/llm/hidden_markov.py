"""A hidden Markov model using the scaled forward-backward algorithm (Rabiner, 1989), vectorized over sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import iter_timestep_indices, iter_batch_slices

_SYMBOLS_PER_BATCH = 300_000
_STATE_PSEUDOCOUNT = 0.1


class HiddenMarkovModel(NamedTuple):
    """HMM probabilities, indexed as `start[state]`, `transition[state, next state]` and `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, unigram: np.ndarray, num_states: int) -> "HiddenMarkovModel":
        """Initialize with randomly perturbed `unigram` emissions and sticky transitions so states specialize quickly."""
        emission = unigram[:, None] * np.random.default_rng(0).gamma(
            2.0, size=(len(unigram), num_states)
        )
        return cls(
            np.full(num_states, 1 / num_states),
            0.9 * np.eye(num_states) + 0.1 / num_states,
            emission / emission.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, unigram: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the Baum-Welch M-step on summed `expected_counts`, smoothing emissions toward `unigram`."""
        num_states = counts.shape[1]
        transition = counts[: num_states + 1] + _STATE_PSEUDOCOUNT
        emission = counts[num_states + 1 :]
        transition = transition / transition.sum(axis=1, keepdims=True)
        emission = emission + len(unigram) * unigram[:, None]
        return cls(transition[0], transition[1:], emission / emission.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood over all state paths, keeping only the current timestep's state."""
        order = np.argsort(-np.diff(offsets))
        totals = np.zeros(len(order))
        for _, _, scale in self._forward(
            symbols, offsets[order], np.diff(offsets)[order]
        ):
            totals[: len(scale)] += np.log10(scale[:, 0])
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return E-step counts with one column per state: a start row, then transition rows, then emission rows."""
        float32_model = HiddenMarkovModel(*(param.astype(np.float32) for param in self))
        order = np.argsort(-lengths)
        num_states = len(self.start)
        counts = np.zeros((1 + num_states + len(self.emission), num_states))
        for batch in iter_batch_slices(lengths[order], _SYMBOLS_PER_BATCH):
            counts += float32_model._forward_backward(
                symbols, starts[order[batch]], lengths[order[batch]]
            )
        return counts

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (observed symbols, filtered state probabilities, conditional symbol probabilities) per timestep."""
        alpha = None
        ones = np.ones((len(self.start), 1), self.start.dtype)
        for indices in iter_timestep_indices(starts, lengths):
            observed = symbols[indices]
            prior = (
                self.start
                if alpha is None
                else alpha[: len(observed)] @ self.transition
            )
            alpha = self.emission.take(observed, axis=0)
            alpha *= prior
            scale = alpha @ ones
            alpha /= scale
            yield observed, alpha, scale

    def _forward_backward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        steps = list(self._forward(symbols, starts, lengths))
        transition_sums = np.zeros(self.transition.shape)
        weighted_beta = self.emission[:0]
        for observed, alpha, scale in reversed(steps):
            active = slice(len(weighted_beta))
            beta = weighted_beta @ self.transition.T
            transition_sums += alpha[active].T @ weighted_beta
            alpha[active] *= beta
            weighted_beta = self.emission.take(observed, axis=0)
            weighted_beta[active] *= beta
            weighted_beta /= scale
        observed = np.concatenate([step[0] for step in steps]).astype(np.int64)
        posteriors = np.concatenate(
            [step[1].T for step in steps],
            axis=1,
            out=np.empty((len(self.start), len(observed))),
        )
        emission_counts = np.array(
            [
                np.bincount(observed, posterior, len(self.emission))
                for posterior in posteriors
            ]
        )
        return np.vstack(
            [
                steps[0][1].sum(axis=0, dtype=float),
                transition_sums * self.transition,
                emission_counts.T,
            ]
        )
