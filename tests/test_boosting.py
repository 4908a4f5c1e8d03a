"""Tests for boosted trees: agreement with brute force, held-out performance and invariance to partitioning."""

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from quartercast.errors import MissingInputError
from quartercast.ml.boosting import BoostedTreesClassifier, BoostedTreesModel
from quartercast.ml.passes import BoostingRows, Layout
from quartercast.ml.shared_work import SharedWork
from tests.helpers import reference_kappa
from tests.planted import SyntheticDataset, column_matrix, make_synthetic_dataset

DATA = make_synthetic_dataset(1200)
BINS_AND_FOLDS = [(3, None), (256, 0), (256, 1)]
LEARNER = BoostedTreesClassifier(
    maxIter=60,
    maxDepth=3,
    maxLeaves=6,
    stepSize=0.5,
    rowFraction=0.7,
    featureFraction=0.7,
    l1=0.5,
    patience=4,
)


@pytest.fixture(scope="module")
def model(spark):
    return LEARNER.fit(DATA.frame(spark))


def brute_force_stumps(
    features: np.ndarray, targets: np.ndarray, rounds: int, rate: float, l2: float
) -> np.ndarray:
    margins = np.zeros((len(features), 3))
    splits = [
        column > threshold
        for column in features.T
        for threshold in [-np.inf, *np.unique(column[~np.isnan(column)])]
    ]
    for _ in range(rounds):
        p = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        residuals, hessians = np.eye(3)[targets] - p, (p * (1 - p)).sum(axis=1) / 2
        candidates = []
        for right_mask in splits:
            leaf_stats = [
                (residuals[mask].sum(axis=0), hessians[mask].sum() + l2)
                for mask in (~right_mask, right_mask)
            ]
            updates = np.array(
                [residual_sum / weight for residual_sum, weight in leaf_stats]
            )[right_mask.astype(int)]
            candidates.append(
                (
                    sum(
                        residual_sum @ residual_sum / weight
                        for residual_sum, weight in leaf_stats
                    ),
                    updates,
                )
            )
        margins += rate * max(candidates, key=lambda candidate: candidate[0])[1]
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)


def test_stumps_match_exhaustive_search(spark):
    discretized = SyntheticDataset(
        DATA.values.round().clip(-1, 1), DATA.targets, np.zeros_like(DATA.folds)
    )
    examples_df = discretized.frame(spark)
    fitted_model = BoostedTreesClassifier(
        maxIter=5, maxDepth=1, stepSize=0.4, l2=3.0, minLeafWeight=0.0
    ).fit(examples_df)
    expected = brute_force_stumps(
        discretized.values, discretized.targets, rounds=5, rate=0.4, l2=3.0
    )
    assert fitted_model.best_round == 4
    assert column_matrix(fitted_model.transform(examples_df)) == pytest.approx(
        expected, abs=1e-4
    )


def brute_force_staggered(
    features: np.ndarray, targets: np.ndarray, rounds: int, depth: int
) -> np.ndarray:
    """Return reference class probabilities for staggered boosting with an exhaustive split search.

    Each pass starts a tree and splits every leaf (a row mask) of all unfinished trees using the current residuals.
    """
    margins, active_trees = np.zeros((len(features), 3)), []
    splits = [
        column > threshold
        for column in features.T
        for threshold in [-np.inf, *np.unique(column[~np.isnan(column)])]
    ]

    def compute_probabilities():
        return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)

    def compute_leaf_stats(mask):
        p = compute_probabilities()[mask]
        return (np.eye(3)[targets[mask]] - p).sum(axis=0), (p * (1 - p)).sum() / 2 + 3.0

    def find_best_split(leaf):
        candidates = ((leaf & ~right_mask, leaf & right_mask) for right_mask in splits)
        return max(
            candidates,
            key=lambda children: sum(
                residual_sum @ residual_sum / weight
                for residual_sum, weight in map(compute_leaf_stats, children)
            ),
        )

    for pass_index in range(rounds + depth - 1):
        active_trees += [[np.ones(len(features), bool)]] * (pass_index < rounds)
        active_trees = [
            [child for leaf in tree for child in find_best_split(leaf)]
            for tree in active_trees
        ]
        for leaf in active_trees.pop(0) if len(active_trees[0]) == 2 ** depth else []:
            margins[leaf] += 0.4 * np.divide(*compute_leaf_stats(leaf))
    return compute_probabilities()


def test_deeper_trees_match_exhaustive_search_with_same_stale_residuals(spark):
    discretized = SyntheticDataset(
        DATA.values.round().clip(-1, 1), DATA.targets, np.zeros_like(DATA.folds)
    )
    examples_df = discretized.frame(spark)
    fitted_model = BoostedTreesClassifier(
        maxIter=5, maxDepth=3, stepSize=0.4, l2=3.0, minLeafWeight=0.0
    ).fit(examples_df)
    expected = brute_force_staggered(
        discretized.values, discretized.targets, rounds=5, depth=3
    )
    assert column_matrix(fitted_model.transform(examples_df)) == pytest.approx(
        expected, abs=1e-4
    )


def test_max_bins_is_per_learner_and_classes_are_inferred_from_targets(spark):
    features = np.arange(1000.0)[:, None]
    examples_df = SyntheticDataset(
        features, 4 * (features[:, 0] > 100), np.arange(1000) % 2
    ).frame(spark)
    requests = [
        (BoostedTreesClassifier(maxIter=1, maxDepth=1, maxBins=max_bins), fold)
        for max_bins, fold in BINS_AND_FOLDS
    ]
    coarse_tree, *fine_trees = (
        model.trees[0]
        for model in BoostedTreesClassifier.fit_together(examples_df, requests)
    )
    assert coarse_tree.thresholds[0] == 499 and all(
        abs(tree.thresholds[0] - 100) <= 4 for tree in fine_trees
    )
    assert coarse_tree.scores.shape == (2, 5)


def test_model_generalizes_to_held_out_rows(spark, model):
    held_out = make_synthetic_dataset(1000, seed=1)
    rows = model.transform(held_out.frame(spark)).collect()
    assert reference_kappa((row.target, row.prediction) for row in rows) > 0.55
    assert all(
        sum(row.probability) == pytest.approx(1) and min(row.probability) >= 0
        for row in rows
    )
    assert all(row.prediction == np.argmax(row.probability) for row in rows)


def test_early_stopping_respects_patience_and_keeps_best_round(model):
    kappas = [point.kappa for point in model.curve if point.split == "validation"]
    assert model.best_round == np.argmax(kappas)
    assert len(kappas) - 1 == model.best_round + 4 < 59


def test_learning_curve_at_best_round_matches_model_metrics(spark, model):
    probabilities = column_matrix(model.transform(DATA.frame(spark)))
    for split, mask in {"train": DATA.folds >= 0, "validation": DATA.folds < 0}.items():
        (point,) = [
            point
            for point in model.curve
            if (point.split, point.iter) == (split, model.best_round)
        ]
        kappa = reference_kappa(
            zip(DATA.targets[mask], probabilities[mask].argmax(axis=1), strict=True)
        )
        loss = -np.log(probabilities[mask, DATA.targets[mask]]).mean()
        assert (point.n, point.kappa, point.log_loss) == pytest.approx(
            (mask.sum(), kappa, loss)
        )


def test_trees_respect_max_depth_and_max_leaves(model):
    leaf_counts = [len(np.unique(tree.leaf_of(DATA.values.T))) for tree in model.trees]
    assert {tree.depth for tree in model.trees} == {3} and max(leaf_counts) == 6


def test_model_is_invariant_to_sharding_shuffling_checkpointing_and_joint_fitting(
    spark, model
):
    shuffled_df = DATA.frame(spark).orderBy(F.rand(1)).repartition(5)
    layout = Layout(
        fewest_rows_per_shard=1,
        most_rows_per_shard=300,
        fan_in=3,
        passes_per_checkpoint=4,
    )
    symmetric_learner = BoostedTreesClassifier(maxIter=2, maxDepth=2, symmetric=True)
    refitted_model, symmetric_model = LEARNER.fit_together(
        shuffled_df, [(LEARNER, None), (symmetric_learner, 1)], layout=layout
    )
    assert refitted_model.getOrDefault("treeLists") == model.getOrDefault("treeLists")
    assert all(tree.features[1] == tree.features[2] for tree in symmetric_model.trees)


def test_model_is_invariant_to_cache_eviction_between_passes(spark, model, monkeypatch):
    original_run_pass = BoostingRows.run_pass

    def clear_cache_and_run_pass(rows, steps):
        spark.catalog.clearCache()
        return original_run_pass(rows, steps)

    monkeypatch.setattr(BoostingRows, "run_pass", clear_cache_and_run_pass)
    (refitted_model,) = LEARNER.fit_together(
        DATA.frame(spark), [(LEARNER, None)], layout=Layout(passes_per_checkpoint=5)
    )
    assert refitted_model.getOrDefault("treeLists") == model.getOrDefault("treeLists")


def test_serialized_tasks_exclude_tree_building_code(spark, monkeypatch):
    make_task, serialized_tasks = SharedWork.task, []

    def make_and_record_task(*args):
        task = make_task(*args)
        serialized_tasks.append(cloudpickle.dumps(task))
        return task

    monkeypatch.setattr(SharedWork, "task", make_and_record_task)
    BoostedTreesClassifier(maxIter=2, maxDepth=2).fit(DATA.frame(spark))
    assert serialized_tasks and not any(b"leaf_of" in task for task in serialized_tasks)


def test_held_out_fold_labels_and_features_do_not_leak_into_training(spark):
    is_held_out = DATA.folds == 1
    perturbed_data = DATA._replace(
        targets=np.where(is_held_out, 0, DATA.targets),
        values=DATA.values + 9 * is_held_out[:, None],
    )
    learner = BoostedTreesClassifier(maxIter=3, maxDepth=2)
    requests = [(learner, 1), (learner, 2)]
    baseline_models, perturbed_models = (
        learner.fit_together(data.frame(spark), requests)
        for data in (DATA, perturbed_data)
    )
    assert baseline_models[0].getOrDefault("treeLists") == perturbed_models[
        0
    ].getOrDefault("treeLists")
    assert baseline_models[1].getOrDefault("treeLists") != perturbed_models[
        1
    ].getOrDefault("treeLists")


def test_save_and_load_preserves_predictions_and_learning_curve(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded_model = BoostedTreesModel.load(str(tmp_path / "model"))
    examples_df = DATA.frame(spark)
    assert np.array_equal(
        column_matrix(loaded_model.transform(examples_df)),
        column_matrix(model.transform(examples_df)),
    )
    assert loaded_model.curve == model.curve


def test_fit_handles_single_class_and_rejects_empty_training_set(spark):
    single_class_df = SyntheticDataset(
        np.full((6, 2), np.nan), np.ones(6, int), np.array([0, 0, 1, 1, -1, -1])
    ).frame(spark)
    learner = BoostedTreesClassifier(maxIter=2, maxDepth=2)
    assert {
        row.prediction
        for row in learner.fit(single_class_df).transform(single_class_df).collect()
    } == {1}
    with pytest.raises(MissingInputError, match="no training rows"):
        learner.fit(single_class_df.filter("fold IS NULL"))


def test_layout_uses_available_cores_without_oversized_tasks():
    assert Layout().divide(rows=1_000, fits=10, cores=8) == (1, 5)
    assert Layout().divide(rows=150_000, fits=2, cores=8) == (4, 2)
    assert Layout().divide(rows=240_000, fits=1, cores=13) == (13, 1)
    assert Layout().divide(rows=10**10, fits=10, cores=4000) == (40_000, 1)
