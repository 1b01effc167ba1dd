"""A linear-chain conditional random field (CRF), vectorised over all chains in a batch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
)

LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.01

# Lower bound on a label's score relative to the best label, in nats. Prevents float32 underflow.
_MIN_SCORE = -30.0


class Chains(NamedTuple):
    """A batch of sequences to label. Identical items, such as a repeated word, share their features.

    Attributes:
        offsets: the chain boundaries within ``items``.
        items: the item id at each position, less than ``item_count``.
        features: groups of parallel (item ids, feature ids) arrays that assign features to items.
    """

    offsets: np.ndarray
    items: np.ndarray
    item_count: int
    features: list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores a label sequence by summing ``weights[label, feature]`` and ``transitions[from, to]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Chains, np.ndarray]],
        label_count: int,
        feature_count: int,
        steps: int,
    ) -> ChainCrf:
        """Maximise the conditional likelihood of (chains, true labels) batches with AdaGrad, one batch per step."""
        model = cls(
            np.zeros((label_count, feature_count)), np.zeros((label_count, label_count))
        )
        params = (model.weights, model.transitions)
        accumulators = [np.ones_like(param) for param in params]
        for step in range(steps if batches else 0):
            for param, accumulator, grad in zip(
                params, accumulators, model.gradients(*batches[step % len(batches)])
            ):
                grad -= WEIGHT_DECAY * param
                accumulator += grad * grad
                param += LEARNING_RATE * grad / np.sqrt(accumulator)
        return model

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of each label at each position, given the whole chain."""
        marginals, _, _, packed_indices = self._forward_backward(chains)
        return marginals.take(packed_indices, axis=0)

    def shares(self, chains: Chains, sizes: np.ndarray) -> np.ndarray:
        """Return each chain's mean marginals, weighting positions by ``sizes``. Empty chains get zeros."""
        chain_ids = get_segment_ids(chains.offsets)
        chain_count = len(chains.offsets) - 1
        totals = np.stack(
            [
                np.bincount(chain_ids, sizes * p, chain_count)
                for p in self.marginals(chains).T
            ],
            axis=1,
        )
        return totals / np.maximum(
            totals.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )

    def gradients(
        self, chains: Chains, true_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for weights and transitions: observed minus expected counts."""
        *packed_arrays, packed_indices = self._forward_backward(chains)
        marginals, forward, backward = (
            values.take(packed_indices, axis=0) for values in packed_arrays
        )
        weight_grad = np.zeros_like(self.weights)
        for label, label_grad in enumerate(weight_grad):
            item_grad = np.bincount(
                chains.items,
                (true_labels == label) - marginals[:, label],
                chains.item_count,
            )
            for item_ids, feature_ids in chains.features:
                np.add.at(label_grad, feature_ids, item_grad[item_ids])

        next_indices = np.flatnonzero(get_segment_positions(chains.offsets))
        alpha = forward[next_indices - 1]
        beta = backward[next_indices]
        exp_trans = np.exp(self.transitions)
        transition_grad = -exp_trans * (
            alpha.T @ (beta / ((alpha @ exp_trans) * beta).sum(axis=1, keepdims=True))
        )
        np.add.at(
            transition_grad,
            (true_labels[next_indices - 1], true_labels[next_indices]),
            1,
        )
        return weight_grad, transition_grad

    def _potentials(self, chains: Chains) -> np.ndarray:
        scores = np.zeros((len(self.weights), chains.item_count))
        for label_scores, weights in zip(scores, self.weights):
            for item_ids, feature_ids in chains.features:
                label_scores += np.bincount(
                    item_ids, weights[feature_ids], chains.item_count
                )
        return np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE)).T.astype(
            np.float32, order="C"
        )

    def _forward_backward(
        self, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed marginals, forward and backward messages, and each position's packed index.

        The packed layout is time-major: all first positions, then all second positions and so on,
        longest chain first. Each time step across all chains is therefore one contiguous slice.
        """
        lengths = np.diff(chains.offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        packed_indices = step_offsets[
            get_segment_positions(chains.offsets)
        ] + np.repeat(ranks, lengths)
        packed_items = np.empty_like(chains.items)
        packed_items[packed_indices] = chains.items
        potentials = self._potentials(chains).take(packed_items, axis=0)

        spans = list(pairwise(step_offsets.tolist()))
        exp_trans = np.exp(self.transitions).astype(np.float32)
        forward = _propagate_messages(potentials, spans, exp_trans)
        backward = _propagate_messages(potentials, reversed(spans), exp_trans.T)
        marginals = forward / potentials * backward
        marginals /= marginals @ np.ones_like(exp_trans)
        return marginals, forward, backward, packed_indices


def _propagate_messages(
    potentials: np.ndarray, spans: Iterable[tuple[int, int]], exp_trans: np.ndarray
) -> np.ndarray:
    """Propagate normalised messages across time steps. Each message includes its own position's potential."""
    messages = potentials.copy()
    ones = np.ones_like(exp_trans)
    previous = messages[:0]
    for start, end in spans:
        current = messages[start:end]
        current[: len(previous)] *= previous[: end - start] @ exp_trans
        current /= current @ ones
        previous = current
    return messages


def shuffle_segments(
    offsets: np.ndarray, mean_run_length: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a permutation of positions that splits each chain into contiguous runs and shuffles the runs.

    Each training text has a single label, so splicing runs together gives the CRF label transitions to learn from.
    """
    run_ids = np.cumsum(
        (get_segment_positions(offsets) == 0)
        | (rng.random(offsets[-1]) < 1 / mean_run_length)
    )
    return np.argsort(rng.permutation(len(run_ids) + 1)[run_ids], kind="stable")
