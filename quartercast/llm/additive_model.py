"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair, so a score can be
interpreted term by term. Boosting cycles through the terms, adding a shallow tree fitted on only that term's features.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from quartercast.llm.arrays import sigmoid


def _bin_features(edges: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, features.T, strict=True)
        ]
    )


class AdditiveModel(NamedTuple):
    """Per-feature bin ``edges`` and bin-indexed log-odds ``tables``, keyed by feature or feature pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = _bin_features(self.edges, features)
        margins = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            margins += table[tuple(bins[feature] for feature in term)]
        return sigmoid(margins)


@dataclass(frozen=True)
class CyclicBoosting:
    """Boost each feature for ``cycles`` rounds, then the top ``pairs`` interactions by gain for ``pair_cycles``.

    Each update adds a depth-2 tree scaled by the learning ``rate``. Leaf values are Newton steps with penalty ``l2``.
    """

    bins: int = 64
    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 20
    rate: float = 0.05
    l2: float = 1.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model to 0/1 labels. With no training rows, the model always predicts 0.5."""
        edges = [self._edges(column) for column in features.T]
        bins = _bin_features(edges, features)
        intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        margins = np.full(len(labels), intercept)
        tables = self._boost(
            [(feature,) for feature in range(len(bins))],
            self.cycles,
            bins,
            labels,
            margins,
        )
        derivatives = _derivatives(margins, labels)
        pairs = combinations(range(len(bins)), 2)
        gains = {
            pair: self._crossing(self._sums(bins, pair, derivatives))[0]
            for pair in pairs
        }
        top_pairs = sorted(gains, key=gains.get, reverse=True)[: self.pairs]
        return AdditiveModel(
            edges,
            intercept,
            tables | self._boost(top_pairs, self.pair_cycles, bins, labels, margins),
        )

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Place bin edges between adjacent values.

        Half are at quantiles and half are in the widest gaps, where classes tend to separate.
        """
        values = np.unique(column).astype(float)
        if len(values) < 2:
            return values[:0]
        quantiles = np.quantile(
            column, np.linspace(0, 1, self.bins // 2), method="lower"
        )
        splits = np.union1d(
            np.searchsorted(values[:-2], quantiles),
            np.argsort(-np.diff(values))[: self.bins // 2 - 1],
        )
        return (values[splits] + values[splits + 1]) / 2

    def _cells(self, bins: np.ndarray, term: tuple[int, ...]) -> np.ndarray:
        return (
            bins[term[0]]
            if len(term) == 1
            else bins[term[0]] * self.bins + bins[term[1]]
        )

    def _sums(self, bins: np.ndarray, term: tuple[int, ...], derivatives) -> np.ndarray:
        """Build the histogram of residual and Hessian sums over the cells of a term's table."""
        cells = self._cells(bins, term)
        shape = [self.bins] * len(term)
        return np.array(
            [
                np.bincount(cells, weights, self.bins ** len(term)).reshape(shape)
                for weights in derivatives
            ]
        )

    def _boost(
        self,
        terms: list,
        cycles: int,
        bins: np.ndarray,
        labels: np.ndarray,
        margins: np.ndarray,
    ) -> dict:
        """Fit and return a lookup table per term, adding their contributions to ``margins`` in place."""
        tables = {term: np.zeros([self.bins] * len(term)) for term in terms}
        for _ in range(cycles):
            for term in terms:
                hist = self._sums(bins, term, _derivatives(margins, labels))
                step = self.rate * (
                    self._tree(hist, depth=2)
                    if len(term) == 1
                    else self._crossing(hist)[1]
                )
                tables[term] += step
                margins += step.take(self._cells(bins, term))
        return tables

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self.l2)

    def _leaf(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] / (sums[1] + self.l2)

    def _tree(self, hist: np.ndarray, depth: int) -> np.ndarray:
        """Fit a greedy tree on one feature and return the leaf value for each bin."""
        total = hist.sum(axis=1, keepdims=True)
        left_sums = hist.cumsum(axis=1)[:, :-1]
        gains = (
            self._worth(left_sums) + self._worth(total - left_sums) - self._worth(total)
        )
        if not depth or gains.max(initial=0) <= 0:
            return np.repeat(self._leaf(total), hist.shape[1])
        return np.concatenate(
            [
                self._tree(child, depth - 1)
                for child in np.split(hist, [gains.argmax() + 1], axis=1)
            ]
        )

    def _crossing(self, hist: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gain and cell values of the best tree with one split on each of two features.

        The splits are chosen jointly, because in a pure interaction neither has any gain on its own.
        """
        prefix = hist.cumsum(axis=1).cumsum(axis=2)
        rows = prefix[:, :, -1:]
        columns = prefix[:, -1:, :]
        total = prefix[:, -1:, -1:]
        quadrants = np.stack(
            [prefix, rows - prefix, columns - prefix, total - rows - columns + prefix],
            axis=-1,
        )
        gains = self._worth(quadrants).sum(axis=-1)
        row, column = np.unravel_index(gains.argmax(), gains.shape)
        cells = np.arange(self.bins)
        return (
            gains[row, column],
            self._leaf(quadrants[:, row, column])[
                2 * (cells[:, None] > row) + (cells > column)
            ],
        )


def _derivatives(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = sigmoid(margins)
    return labels - probabilities, probabilities * (1 - probabilities)
