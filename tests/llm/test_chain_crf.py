"""Test the linear-chain CRF against brute-force enumeration of all label sequences."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.chain_crf import ChainCrf, Chains

LABELS, FEATURES, ITEMS = 3, 5, 4


@pytest.fixture
def example():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([3, 0, 1, 5, 3, 0])
    features = [
        (rng.integers(ITEMS, size=size), rng.integers(FEATURES, size=size))
        for size in (6, 3)
    ]
    chains = Chains(offsets, rng.integers(ITEMS, size=offsets[-1]), ITEMS, features)
    crf = ChainCrf(
        rng.normal(size=(LABELS, FEATURES)), rng.normal(size=(LABELS, LABELS))
    )
    return crf, chains, rng.integers(LABELS, size=offsets[-1])


def compute_labelling_probabilities(
    crf: ChainCrf, chains: Chains, start: int, end: int
) -> dict[tuple, float]:
    """Return the probability of every possible label sequence for one chain."""
    item_features = [pair for group in chains.features for pair in zip(*group)]

    def score(labels):
        labelled_items = zip(labels, chains.items[start:end])
        emission_score = sum(
            crf.weights[label, feature]
            for label, chain_item in labelled_items
            for item, feature in item_features
            if item == chain_item
        )
        return np.exp(
            emission_score
            + sum(crf.transitions[transition] for transition in pairwise(labels))
        )

    scores = {
        labels: score(labels) for labels in product(range(LABELS), repeat=end - start)
    }
    total = sum(scores.values())
    return {labels: value / total for labels, value in scores.items()}


def test_marginals_match_brute_force(example):
    crf, chains, _ = example
    expected = np.zeros((chains.offsets[-1], LABELS))
    for start, end in pairwise(chains.offsets):
        for labels, probability in compute_labelling_probabilities(
            crf, chains, start, end
        ).items():
            expected[np.arange(start, end), list(labels)] += probability
    assert crf.marginals(chains) == pytest.approx(expected, abs=1e-5)


def test_gradients_match_finite_differences(example):
    crf, chains, true_labels = example

    def compute_log_likelihood():
        spans = pairwise(chains.offsets)
        return sum(
            np.log(
                compute_labelling_probabilities(crf, chains, start, end)[
                    tuple(true_labels[start:end])
                ]
            )
            for start, end in spans
        )

    baseline = compute_log_likelihood()
    for params, gradient in zip(
        (crf.weights, crf.transitions), crf.gradients(chains, true_labels)
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (compute_log_likelihood() - baseline) / 1e-6, abs=1e-3
            )
            params[index] -= 1e-6


def test_long_chains_with_extreme_scores_are_numerically_stable():
    chains = Chains(
        np.array([0, 20_000]), np.arange(20_000) % 2, 2, [(np.arange(2), np.arange(2))]
    )
    marginals = ChainCrf(1000 * np.eye(2), 5 * np.eye(2)).marginals(chains)
    assert marginals[:, 1] == pytest.approx(chains.items, abs=1e-4)
