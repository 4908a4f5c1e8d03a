"""Train a classifier from noisy labeler votes, without ground-truth labels (weak supervision).

Both the label model and the classifier are fitted on aggregated data: distinct rows of votes or features, each
weighted by its number of occurrences.
"""

from typing import NamedTuple

import numpy as np

from quartercast.llm.arrays import sigmoid

# Priors for the positive rate and labeler accuracy, and their strength as a pseudo-count of rows.
TRUE_SHARE = 0.15
RELIABILITY = 0.94
GUESSED_ROWS = 20


def _log_odds(probability):
    return np.log(probability / (1 - probability))


class LabelModel(NamedTuple):
    """Generative model of independent labelers, each with its own accuracy (Ratner et al., "Data programming", 2016)."""

    true_share: float
    reliabilities: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return sigmoid(
            _log_odds(self.true_share) + votes @ _log_odds(self.reliabilities)
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate labeler accuracies and the positive rate by expectation-maximisation.

    Only overlapping votes carry information about a labeler, so a row's sole vote is counted at the prior accuracy.
    Accuracies are floored at 0.5, and the prior keeps two thirds of the weight in the positive rate. Without this
    regularisation, a large corpus dominated by one vote pattern could skew the estimates arbitrarily.
    """
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    overlap_votes = overlap_counts @ np.abs(votes)
    prior_votes = (counts - overlap_counts) @ np.abs(votes) + GUESSED_ROWS
    n_rows = counts.sum()
    model = LabelModel(TRUE_SHARE, np.full(votes.shape[1], RELIABILITY))
    for _ in range(500):
        posterior = model.posterior(votes)
        correct_votes = (overlap_counts * posterior) @ (votes > 0) + (
            overlap_counts * (1 - posterior)
        ) @ (votes < 0)
        positive_rate = TRUE_SHARE + (counts @ posterior - TRUE_SHARE * n_rows) / (
            3 * n_rows + GUESSED_ROWS
        )
        model = LabelModel(
            positive_rate,
            np.maximum(
                (correct_votes + RELIABILITY * prior_votes)
                / (overlap_votes + prior_votes),
                0.5,
            ),
        )
        if np.abs(model.posterior(votes) - posterior).max(initial=0) < 1e-9:
            break
    return model


def fit_soft_logistic(
    design_matrix: np.ndarray, targets: np.ndarray, weights: np.ndarray, l2: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft labels by Newton's method and return its coefficients."""
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        predicted = sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (predicted - targets)) + l2 * coefficients
        )
        hessian = (
            design_matrix.T * (weights * predicted * (1 - predicted))
        ) @ design_matrix + l2 * np.eye(len(coefficients))
        coefficients -= (step := np.linalg.solve(hessian, gradient))
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
