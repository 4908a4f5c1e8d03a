"""Training and scoring avoid unnecessary work and match the reference implementations."""

import numpy as np
import pytest

from quartercast.functions.matrices import softmax
from quartercast.ml import boosting
from quartercast.ml.boosting import BoostedTreesClassifier, BoostedTreesModel
from quartercast.ml.compiled import CompiledRows
from quartercast.ml.passes import Layout
from quartercast.ml.trees import Tree, add_scores
from quartercast.plans.models import family_a, family_b
from tests.planted import make_synthetic_dataset

SYNTHETIC_DATA = make_synthetic_dataset(5000)
SPARSE_WIDTH = 300
SPARSE_DATA = SYNTHETIC_DATA._replace(
    values=np.hstack([np.zeros((5000, SPARSE_WIDTH - 6)), SYNTHETIC_DATA.values])
)


@pytest.fixture
def observed(monkeypatch):
    """Provide a helper that asserts JVM and NumPy fits match and returns the probe result after each JVM pass."""
    run_pass = CompiledRows.run_pass

    def compare_backends(probe, train_df, requests, classes=3, **layout_options):
        observations = []

        def run_pass_with_probe(rows, steps):
            results = run_pass(rows, steps)
            observations.append(probe(rows))
            return results

        monkeypatch.setattr(CompiledRows, "run_pass", run_pass_with_probe)
        jvm_models = BoostedTreesClassifier.fit_together(
            train_df, requests, classes, Layout(**layout_options)
        )
        monkeypatch.setattr(boosting, "compiled_passes", lambda context: None)
        numpy_models = BoostedTreesClassifier.fit_together(train_df, requests, classes)
        for model, expected in zip(jvm_models, numpy_models, strict=True):
            assert model.getOrDefault("treeLists") == expected.getOrDefault("treeLists")
            for point, expected_point in zip(model.curve, expected.curve, strict=True):
                assert point == expected_point._replace(
                    log_loss=pytest.approx(expected_point.log_loss, rel=1e-10)
                )
        return observations

    return compare_backends


def bytes_of_blocks(rows: CompiledRows) -> int:
    sc = rows._context._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sum(
        rdd_info.memSize()
        for rdd_info in sc.getRDDStorageInfo()
        if rdd_info.id() == rows._blocks.id()
    )


def test_sparse_blocks_omit_most_frequent_bin_of_each_feature(spark, observed):
    sizes = observed(bytes_of_blocks, SPARSE_DATA.frame(spark), [(family_a(3), None)])
    assert 0 < max(sizes) < SPARSE_DATA.values.size / 3


def count_blocks(rows: CompiledRows) -> int:
    return rows._blocks._jrdd.count()


def test_tasks_cover_few_folds_to_limit_partial_aggregates(
    spark, monkeypatch, observed
):
    monkeypatch.setattr(Layout, "divide", lambda *args: (4, 1))
    requests = [
        (family(2), fold) for family in (family_a, family_b) for fold in range(3)
    ]
    assert set(
        observed(count_blocks, SYNTHETIC_DATA.frame(spark), requests, fan_in=2)
    ) == {6}


def make_random_model(
    rng: np.random.Generator, depth: int, num_trees: int = 20
) -> BoostedTreesModel:
    """Build a random model that splits only on the odd-indexed features of a ten-feature input."""
    num_splits = 2**depth - 1
    features = 2 * rng.integers(5, size=(num_trees, num_splits)) + 1
    thresholds = rng.integers(-4, 5, size=(num_trees, num_splits)) / 2
    trees = map(
        Tree, features, thresholds, rng.normal(size=(num_trees, num_splits + 1, 3))
    )
    return BoostedTreesModel()._set(treeLists=list(map(Tree.as_lists, trees)))


def make_edge_case_values(rng: np.random.Generator, rows: int) -> np.ndarray:
    return rng.choice(
        [np.nan, -np.inf, np.inf, -0.0, *np.arange(-10, 11) / 4], (10, rows)
    )


def predict_tree_by_tree(model: BoostedTreesModel, values: np.ndarray) -> np.ndarray:
    return softmax(add_scores(np.zeros(values.shape[1]), model.trees, values))


@pytest.mark.parametrize("depth, rows", [(1, 0), (2, 1), (6, 11_003), (10, 77)])
def test_scores_any_batch_size_without_per_tree_traversal(monkeypatch, depth, rows):
    rng = np.random.default_rng(depth)
    model = make_random_model(rng, depth)
    values = make_edge_case_values(rng, rows)
    expected = predict_tree_by_tree(model, values)
    monkeypatch.delattr(Tree, "leaf_of")
    assert np.array_equal(model.predictor()(values), expected)


def test_reloaded_model_scores_identically_without_per_tree_traversal(
    spark, monkeypatch, tmp_path
):
    model = family_b(3).fit(SYNTHETIC_DATA.frame(spark))
    model.save(str(tmp_path / "model"))
    expected = predict_tree_by_tree(model, SYNTHETIC_DATA.values.T)
    monkeypatch.delattr(Tree, "leaf_of")
    assert np.array_equal(
        BoostedTreesModel.load(str(tmp_path / "model")).predictor()(
            SYNTHETIC_DATA.values.T
        ),
        expected,
    )


def test_merged_blocks_stay_aligned_with_margins_after_eviction(
    spark, monkeypatch, observed
):
    def evict_blocks(rows: CompiledRows) -> int:
        count = count_blocks(rows)
        storage_level = rows._blocks.getStorageLevel()
        rows._blocks.unpersist(blocking=True).persist(storage_level)
        return count

    monkeypatch.setattr(Layout, "divide", lambda *args: (3, 1))
    requests = [
        (BoostedTreesClassifier(maxIter=5, maxDepth=2), fold) for fold in range(3)
    ]
    assert set(
        observed(
            evict_blocks,
            SYNTHETIC_DATA.frame(spark),
            requests,
            passes_per_checkpoint=4,
            passes_per_update=2,
        )
    ) == {3}


@pytest.mark.parametrize("classes", [4, 9])
def test_sparse_blocks_support_any_class_count(spark, observed, classes):
    data = SPARSE_DATA._replace(
        targets=(
            SYNTHETIC_DATA.targets
            + 3 * np.digitize(SYNTHETIC_DATA.values[:, 1], [-0.5, 0.5])
        )
        % classes
    )
    sizes = observed(bytes_of_blocks, data.frame(spark), [(family_a(2), 0)], classes)
    assert 0 < max(sizes) < SPARSE_DATA.values.size / 3


@pytest.mark.parametrize("depth", [6, 10])
def test_sparse_blocks_support_learning_curve_of_deep_symmetric_trees(
    spark, observed, depth
):
    estimator = BoostedTreesClassifier(
        maxIter=4, maxDepth=depth, maxBins=8, symmetric=True, featureFraction=0.3
    )
    sizes = observed(bytes_of_blocks, SPARSE_DATA.frame(spark), [(estimator, None)])
    assert 0 < max(sizes) < SPARSE_DATA.values.size / 3


def test_margins_are_restored_from_checkpoint_without_shuffle(spark, observed):
    def get_lineage(rows: CompiledRows) -> str | None:
        return rows._folder and rows._margins.toDebugString()

    layout_options = {"most_rows_per_shard": 2000, "passes_per_checkpoint": 6}
    checkpoint_lineage = observed(
        get_lineage,
        SYNTHETIC_DATA.frame(spark),
        [(family_a(4), None)],
        **layout_options,
    )[6]
    assert checkpoint_lineage and "ShuffledRDD" not in checkpoint_lineage
