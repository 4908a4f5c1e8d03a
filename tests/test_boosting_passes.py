"""Boosting pass optimisations match the naive implementation while doing less work."""

import numpy as np
import pytest

from quartercast.ml import gradients
from quartercast.ml.binning import VALIDATION_FOLD, Block
from quartercast.ml.boosting import BoostedTreesClassifier
from quartercast.ml.gradients import GRADIENT_GRID, Step, StepSums
from quartercast.ml.passes import BoostingRows, Layout
from quartercast.ml.trees import TreeGrowthParams, Tree, add_scores, swapped_margins
from tests.planted import make_synthetic_dataset

WIDTH, BINS = 10, 32


def random_tree(rng: np.random.Generator, depth: int) -> Tree:
    num_splits = 2**depth - 1
    return Tree(
        rng.integers(WIDTH, size=num_splits),
        rng.integers(BINS, size=num_splits),
        rng.normal(size=(num_splits + 1, 3)),
    )


@pytest.mark.parametrize("classes, by_fold", [(2, False), (3, True), (4, True)])
def test_shared_feature_scans_match_per_tree_histograms(monkeypatch, classes, by_fold):
    rng, rows = np.random.default_rng(0), 60_000
    trees = [random_tree(rng, depth) for depth in range(5, -1, -1)]
    candidates = [np.sort(rng.choice(WIDTH, 6, replace=False)) for _ in trees]
    bin_ids = rng.integers(BINS, size=(WIDTH, rows), dtype=np.uint8)
    targets = rng.integers(classes, size=rows)
    folds = rng.choice([VALIDATION_FOLD, 0, 1, 2], rows)
    p = rng.dirichlet(np.ones(classes), rows).T
    folds = np.sort(folds) if by_fold else folds
    sums_by_cell, scans = gradients._sums_by_cell, []
    monkeypatch.setattr(
        gradients, "_sums_by_cell", lambda *args: scans.append(1) or sums_by_cell(*args)
    )

    sums = StepSums(
        Step(
            1,
            [],
            trees,
            candidates,
            1.0,
            0,
            TreeGrowthParams(BINS, 0, False, 0, 0, 1, 0.1),
        ),
        classes,
    )
    sums.add(Block(bin_ids, targets, folds, np.zeros(rows, np.uint64)), p)

    assert len(scans) <= sum(map(len, candidates)) / 2
    statistics = np.vstack(
        [
            (p * (1 - p)).sum(axis=0) / (classes - 1),
            (np.eye(classes)[:, targets] - p)[:-1],
        ]
    )
    statistics = (
        np.rint(statistics * GRADIENT_GRID) / GRADIENT_GRID * np.isin(folds, [0, 2])
    )
    for tree, features, histogram in zip(
        trees, candidates, sums.histograms, strict=True
    ):
        cells = tree.leaf_of(bin_ids).astype(int) * BINS + bin_ids[features]
        expected = [
            [np.bincount(cell, weights, BINS << tree.depth) for cell in cells]
            for weights in statistics
        ]
        assert np.array_equal(histogram.ravel(), np.ravel(expected))


@pytest.mark.parametrize("shared", [(), ("features",), ("features", "thresholds")])
@pytest.mark.parametrize("rows", [50, 7_000])
def test_leaf_indices_use_one_byte_and_match_rowwise_traversal(shared, rows):
    rng = np.random.default_rng(1)
    tree, level = random_tree(rng, 6), np.log2(np.arange(1, 64)).astype(int)
    tree = tree._replace(**{name: getattr(tree, name)[level] for name in shared})
    values = np.where(
        rng.random((rows, WIDTH)) < 0.1, np.nan, rng.integers(BINS, size=(rows, WIDTH))
    )

    def find_leaf(row: np.ndarray) -> int:
        node = 0
        while node < 63:
            node = 2 * node + 1 + int(row[tree.features[node]] > tree.thresholds[node])
        return node - 63

    leaves = tree.leaf_of(values.T)
    assert leaves.tolist() == list(map(find_leaf, values)) and leaves.nbytes == rows


def test_feature_swap_reevaluates_only_affected_trees(monkeypatch):
    rng = np.random.default_rng(2)
    trees, (original, replacement) = [
        random_tree(rng, 2) for _ in range(8)
    ], rng.uniform(0, BINS, (2, WIDTH, 200))
    variants = [
        np.where(np.arange(WIDTH)[:, None] == feature, replacement, original)
        for feature in range(WIDTH + 1)
    ]
    expected = np.stack(
        [add_scores(np.zeros(200), trees, variant) for variant in variants], axis=1
    )
    leaf_of, calls = Tree.leaf_of, []
    monkeypatch.setattr(
        Tree, "leaf_of", lambda *args: calls.append(1) or leaf_of(*args)
    )
    assert swapped_margins(trees, original, replacement) == pytest.approx(
        expected, abs=1e-12
    )
    assert len(calls) <= 4 * len(trees)


def test_partition_count_is_multiple_of_cores_for_large_inputs():
    assert Layout().divide(rows=1_400_000, fits=10, cores=12) == (12, 1)
    assert Layout().divide(rows=3_100_000, fits=1, cores=12) == (24, 1)


def test_aggregation_tasks_per_stage_do_not_exceed_shard_count(spark, monkeypatch):
    run_pass = BoostingRows.run_pass
    sc = spark.sparkContext

    def run_pass_in_job_group(rows, steps):
        sc.setLocalProperty("spark.jobGroup.id", "passes")
        try:
            return run_pass(rows, steps)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    monkeypatch.setattr(BoostingRows, "run_pass", run_pass_in_job_group)
    estimator = BoostedTreesClassifier(maxIter=1, maxDepth=1)
    layout = Layout(most_rows_per_shard=100, fan_in=2)
    estimator.fit_together(
        make_synthetic_dataset(400).frame(spark), [(estimator, None)], layout=layout
    )
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("passes")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage) == 4
    )


@pytest.mark.parametrize(
    "classes, rows, additions", [(3, 5_000, 1), (5, 5_000, 2), (3, 300_000, 2)]
)
def test_similar_trees_scan_each_feature_once_with_fewest_exact_additions(
    monkeypatch, classes, rows, additions
):
    rng = np.random.default_rng(3)
    full_tree = random_tree(rng, 7)
    trees = [
        Tree(*(array[: 2**depth - 1] for array in full_tree))
        for depth in range(7, -1, -1)
    ]
    bin_ids = rng.integers(BINS, size=(WIDTH, rows), dtype=np.uint8)
    targets = rng.integers(classes, size=rows)
    bin_ids[0], p = targets, rng.dirichlet(np.ones(classes), rows).T
    sums_by_cell, scans = gradients._sums_by_cell, []
    monkeypatch.setattr(
        gradients,
        "_sums_by_cell",
        lambda *args: scans.append(len(args[1])) or sums_by_cell(*args),
    )

    growth_params = TreeGrowthParams(BINS, 0, False, 0, 0, 1, 0.1)
    sums = StepSums(
        Step(None, [], trees, [np.arange(WIDTH)] * len(trees), 1.0, 0, growth_params),
        classes,
    )
    sums.add(Block(bin_ids, targets, np.zeros(rows, int), np.zeros(rows, np.uint64)), p)

    assert scans == [additions] * WIDTH
    statistics = np.vstack(
        [
            (p * (1 - p)).sum(axis=0) / (classes - 1),
            (np.eye(classes)[:, targets] - p)[:-1],
        ]
    )
    statistics = np.rint(statistics * GRADIENT_GRID) / GRADIENT_GRID
    for tree, histogram in zip(trees, sums.histograms, strict=True):
        cells = tree.leaf_of(bin_ids).astype(int) * BINS + bin_ids
        expected = [
            [np.bincount(cell, weights, BINS << tree.depth) for cell in cells]
            for weights in statistics
        ]
        assert np.array_equal(histogram.ravel(), np.ravel(expected))


def test_pass_applies_only_recent_trees_and_recomputes_evicted_margins(
    spark, monkeypatch
):
    estimator = BoostedTreesClassifier(maxIter=14, maxDepth=2)
    train_df = make_synthetic_dataset(400).frame(spark)
    requests = [(estimator, 0), (estimator, None)]
    run_pass = BoostingRows.run_pass
    applied_tree_counts = []
    baseline_models = estimator.fit_together(
        train_df, requests, layout=Layout(passes_per_update=100)
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    def run_pass_with_eviction(rows, steps):
        applied_tree_counts.append(max(len(step.recent) for step in steps.values()))
        if len(applied_tree_counts) == 13:
            rows._blocks.unpersist(blocking=True)
        return run_pass(rows, steps)

    monkeypatch.setattr(BoostingRows, "run_pass", run_pass_with_eviction)
    for model, expected in zip(
        estimator.fit_together(train_df, requests), baseline_models, strict=True
    ):
        assert (
            model.getOrDefault("treeLists") == expected.getOrDefault("treeLists")
            and model.curve == expected.curve
        )
    assert (
        max(applied_tree_counts) < 10
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    )


def test_handles_shard_containing_only_held_out_fold(spark):
    data = make_synthetic_dataset(12)
    estimator = BoostedTreesClassifier(maxIter=3, maxDepth=2, minLeafWeight=0.0)
    train_df = data._replace(folds=np.array([0] * 10 + [1, 1])).frame(spark)
    sharded_layout = Layout(
        fewest_rows_per_shard=1,
        most_rows_per_shard=2,
        passes_per_checkpoint=3,
        passes_per_update=2,
    )
    (model,), (expected,) = (
        estimator.fit_together(train_df, [(estimator, 0)], 3, layout)
        for layout in (sharded_layout, Layout())
    )
    assert model.getOrDefault("treeLists") == expected.getOrDefault("treeLists")
