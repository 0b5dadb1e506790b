"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

A chain is a sequence of steps. Each step has named features, whose weights sum to the score of label 1,
and the type of its edge to the previous step, which selects the transition score matrix.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import iter_timestep_indices, lengths_to_offsets

Step = tuple[Sequence[str], int]

_EPOCHS = 120
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0


class ChainCrf(NamedTuple):
    weights: dict[str, float]
    # Indexed by [edge type][previous label][current label].
    transitions: list[list[list[float]]]

    def decode(self, chain: Sequence[Step]) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm."""
        scores, backpointers = (0.0, 0.0), []
        for features, edge_type in chain:
            transition = (
                self.transitions[edge_type] if backpointers else ((0, 0), (0, 0))
            )
            candidates = [
                (scores[0] + transition[0][label], scores[1] + transition[1][label])
                for label in (0, 1)
            ]
            backpointers.append(
                [bool(from_one > from_zero) for from_zero, from_one in candidates]
            )
            scores = max(candidates[0]), max(candidates[1]) + sum(
                self.weights.get(name, 0.0) for name in features
            )
        label, labels = bool(scores[1] > scores[0]), []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_chain_crf(
    examples: Sequence[tuple[Sequence[Step], Sequence[bool]]], num_edge_types: int
) -> ChainCrf:
    """Fit a CRF to (chain, labels) examples, maximizing the L2-regularized conditional likelihood with Adam."""
    examples = sorted(
        (example for example in examples if example[0]),
        key=lambda example: -len(example[0]),
    )
    steps = [step for chain, _ in examples for step in chain]
    labels = np.array(
        [label for _, chain_labels in examples for label in chain_labels], np.int64
    )
    lengths = np.array([len(chain) for chain, _ in examples], np.int64)
    edge_types = np.array([edge_type for _, edge_type in steps], np.int64)
    vocab = {}
    features = np.array(
        [vocab.setdefault(name, len(vocab)) for names, _ in steps for name in names],
        np.int64,
    )
    step_ids = np.repeat(np.arange(len(steps)), [len(names) for names, _ in steps])
    timesteps = list(iter_timestep_indices(lengths_to_offsets(lengths)[:-1], lengths))
    observed = np.zeros((num_edge_types, 2, 2))
    for idx in timesteps[1:]:
        np.add.at(observed, (edge_types[idx], labels[idx - 1], labels[idx]), 1)

    parameters, momentum, variance = np.zeros((3, len(vocab) + observed.size))
    weights = parameters[: len(vocab)]
    transitions = parameters[len(vocab) :].reshape(observed.shape)
    for epoch in range(1, _EPOCHS + 1):
        probs, expected = marginals(
            np.bincount(step_ids, weights[features], len(steps)),
            transitions,
            edge_types,
            timesteps,
        )
        gradient = np.append(
            np.bincount(features, (labels - probs)[step_ids], len(vocab)),
            observed - expected,
        )
        gradient -= _L2_PENALTY * parameters
        momentum += 0.1 * (gradient - momentum)
        variance += 0.1 * (gradient**2 - variance)
        parameters += (
            _LEARNING_RATE
            * (1 - epoch / _EPOCHS)
            * momentum
            / (np.sqrt(variance) + 1e-8)
        )
    return ChainCrf(
        dict(zip(vocab, weights.tolist(), strict=True)), transitions.tolist()
    )


def marginals(
    scores: np.ndarray,
    transitions: np.ndarray,
    edge_types: np.ndarray,
    timesteps: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on all chains and return P(label = 1) per step and the expected transition counts."""
    potentials = np.exp(np.column_stack([-scores, scores]) / 2)
    edge_potentials = np.exp(transitions)[edge_types] * potentials[:, None, :]
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.ones((len(scores), 1))
    for step, idx in enumerate(timesteps):
        unscaled = (
            np.einsum("ni,nij->nj", forward[idx - 1], edge_potentials[idx])
            if step
            else forward[idx]
        )
        scales[idx] = unscaled.sum(axis=1, keepdims=True)
        forward[idx] = unscaled / scales[idx]
    edge_potentials /= scales[:, None]
    for idx in reversed(timesteps[1:]):
        backward[idx - 1] = np.einsum("nij,nj->ni", edge_potentials[idx], backward[idx])
    edge_idx = np.concatenate([edge_types[:0], *timesteps[1:]])
    edge_probs = (
        forward[edge_idx - 1, :, None]
        * edge_potentials[edge_idx]
        * backward[edge_idx, None, :]
    )
    expected = np.array(
        [
            edge_probs[edge_types[edge_idx] == i].sum(axis=0)
            for i in range(len(transitions))
        ]
    )
    return (forward * backward)[:, 1], expected
