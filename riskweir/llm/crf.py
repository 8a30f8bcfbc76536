"""A two-label linear-chain conditional random field (CRF) over named binary features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from riskweir.llm.batches import sizes_to_offsets
from riskweir.llm.optimize import minimize

Features = Sequence[str]


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF: feature weights for label 1 and transition scores between labels."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: Sequence[Features]) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding.

        Ties resolve to label 0, and unknown features have zero weight.
        """
        if not items:
            return []
        first, *rest = (
            sum(map(self.weights.get, features, repeat(0.0))) for features in items
        )
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0, score_1, backpointers = 0.0, first, []
        for emission in rest:
            to_zero = score_0 + trans_00, score_1 + trans_10
            to_one = score_0 + trans_01, score_1 + trans_11
            backpointers.append((to_zero[1] > to_zero[0], to_one[1] > to_one[0]))
            score_0 = max(to_zero)
            score_1 = max(to_one) + emission
        labels = [int(score_1 > score_0)]
        for prev_labels in reversed(backpointers):
            labels.append(int(prev_labels[labels[-1]]))
        return labels[::-1]


class SequenceBatch:
    """Labelled sequences, flattened so that each time step is vectorized across the batch."""

    def __init__(
        self, examples: Sequence[tuple[Sequence[Features], Sequence[int]]]
    ) -> None:
        items = [features for sequence, _ in examples for features in sequence]
        self.names = sorted(set(chain.from_iterable(items)))
        feature_ids = {name: i for i, name in enumerate(self.names)}
        self._features = np.array(
            [feature_ids[name] for name in chain.from_iterable(items)], int
        )
        self._owners = np.repeat(np.arange(len(items)), list(map(len, items)))
        self._labels = np.array(
            [label for _, labels in examples for label in labels], int
        )
        lengths = np.array([len(labels) for _, labels in examples], int)
        starts = sizes_to_offsets(lengths)[:-1]
        # Item indices grouped by time step, starting from the second item of each sequence.
        self._steps = [
            starts[lengths > t] + t for t in range(1, lengths.max(initial=0))
        ]
        self._followers = np.concatenate([np.empty(0, int), *self._steps])
        self._firsts = starts[lengths > 0]

    def loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights, then transitions)."""
        transitions = params[-4:].reshape(2, 2)
        labels = self._labels
        next_idx = self._followers
        emissions = np.zeros((len(labels), 2))
        emissions[:, 1] = np.bincount(self._owners, params[self._features], len(labels))
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self._steps:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + transitions, axis=1
            )
        for idx in reversed(self._steps):
            next_scores = transitions + (emissions[idx] + backward[idx])[:, None, :]
            backward[idx - 1] = np.logaddexp.reduce(next_scores, axis=2)

        log_z = np.logaddexp.reduce(forward + backward, axis=1)
        positive_probs = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        log_suffix = (emissions + backward - log_z[:, None])[next_idx, None, :]
        expected_pairs = np.exp(
            forward[next_idx - 1, :, None] + transitions + log_suffix
        ).sum(axis=0)
        observed_pairs = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        )
        gold_score = (emissions[:, 1] * labels).sum() + observed_pairs @ params[-4:]
        residuals = (positive_probs - labels)[self._owners]
        weight_gradient = np.bincount(self._features, residuals, len(self.names))
        gradient = np.append(weight_gradient, expected_pairs.ravel() - observed_pairs)
        return log_z[self._firsts].sum() - gold_score, gradient

    def fit(self, penalty: float = 0.5, max_evaluations: int = 80) -> LinearChainCRF:
        """Fit a CRF by maximum likelihood with L2 regularization."""

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = self.loss(params)
            return loss + penalty / 2 * params @ params, gradient + penalty * params

        solution = minimize(objective, len(self.names) + 4, max_evaluations)
        return LinearChainCRF(
            dict(zip(self.names, solution.tolist())),
            solution[-4:].reshape(2, 2).tolist(),
        )
