"""Test the class-weighted logistic regression against a gradient descent reference implementation."""

import numpy as np
import pytest
from quartercast.plans import fold_scores_sql, meta_model
from quartercast.plans.fold_scores import level2_columns
from quartercast.sources.tables import StoredTable
from tests.helpers import reference_kappa, run_sql
from tests.planted import SyntheticDataset, make_synthetic_dataset

WIDE = make_synthetic_dataset(400)
DATA = SyntheticDataset(WIDE.values[:, [0, 1, 3]], WIDE.targets, WIDE.folds % 2)


def fit_predict_gradient_descent(
    inputs: np.ndarray, targets: np.ndarray, c: float, test_inputs: np.ndarray
) -> np.ndarray:
    """Fit by gradient descent with momentum and return class probabilities for ``test_inputs``."""
    classes, class_counts = np.unique(targets, return_counts=True)
    one_hot = targets[:, None] == classes
    design = np.column_stack([inputs, np.ones(len(inputs))])
    sample_weight = c * len(targets) / len(classes) / (one_hot @ class_counts)
    l2_mask = np.arange(design.shape[1])[:, None] < inputs.shape[1]
    learning_rate = 1 / (1 + sample_weight @ (design**2).sum(axis=1))

    def predict_proba(rows, weights):
        exp_logits = np.exp(rows @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    weights = velocity = np.zeros((design.shape[1], len(classes)))
    for _ in range(3000):
        gradient = (
            design.T
            @ ((predict_proba(design, weights) - one_hot) * sample_weight[:, None])
            + weights * l2_mask
        )
        velocity = 0.985 * velocity - learning_rate * gradient
        weights = weights + velocity
    return (
        predict_proba(
            np.column_stack([test_inputs, np.ones(len(test_inputs))]), weights
        )
        @ np.eye(3)[classes]
    )


def get_level2_arrays(tables: str):
    level2_pdf = run_sql(
        f"{fold_scores_sql.LEVEL2_TABLE} ORDER BY cust_no", tables
    ).df()
    return (
        level2_pdf[level2_columns()].to_numpy(),
        level2_pdf["target"].to_numpy(),
        level2_pdf["fold"].to_numpy(),
    )


def test_meta_grid_search_matches_manual_cross_validation(spark, small_tables):
    inputs, targets, folds = get_level2_arrays(small_tables)
    rows = meta_model.meta_grid_search(spark, small_tables).collect()
    for row in rows:
        kappas = []
        for held_out in (folds == fold for fold in range(5)):
            predicted = fit_predict_gradient_descent(
                inputs[~held_out], targets[~held_out], row.c, inputs[held_out]
            ).argmax(axis=1)
            kappas.append(
                reference_kappa(zip(targets[held_out], predicted, strict=True))
            )
        assert (row.folds, row.mean_kappa) == (5, pytest.approx(np.mean(kappas)))
    assert [row.c for row in rows] == [1, 2, 4, 0.5]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.mean_kappa)
    ]


def test_holdout_predictions_use_mean_probabilities_per_family(spark, tables, tmp_path):
    means_sql = f"({fold_scores_sql.AVERAGE_FOLD_PROBABILITIES})"
    holdout_rows = run_sql(
        f"""SELECT a.p0, a.p1, a.p2, b.p0, b.p1, b.p2 FROM {means_sql} a JOIN {means_sql} b USING (cust_no)
            WHERE a.family = 'a' AND b.family = 'b' ORDER BY cust_no""",
        tables,
    ).fetchall()
    expected = fit_predict_gradient_descent(
        *get_level2_arrays(tables)[:2], 1.0, np.array(holdout_rows)
    )
    rows = sorted(
        meta_model.stacked_predict(spark, tables, path=str(tmp_path)).collect()
    )
    assert np.array([row[1:4] for row in rows]) == pytest.approx(expected, abs=1e-7)
    assert [row.pred for row in rows] == (expected.argmax(axis=1) - 1).tolist()
    assert sorted(StoredTable(spark, tmp_path).read().collect()) == [
        (row.cust_no, row.pred) for row in rows
    ]
