"""Boosting passes run in the JVM and produce the same models as the NumPy backend."""

from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from quartercast.ml import boosting, jvm
from quartercast.ml.boosting import BoostedTreesClassifier
from quartercast.ml.passes import BoostingRows, Layout
from quartercast.ml.shared_work import SharedWork
from quartercast.plans.models import family_a, family_b, build_stacking_classifier
from tests.planted import make_synthetic_dataset

DATA = make_synthetic_dataset(1500)


@pytest.fixture
def python_tasks(monkeypatch):
    """Record a pickled copy of each Python task created during boosting."""
    make_task, pickled_tasks = SharedWork.task, []

    def record_task(*args):
        task = make_task(*args)
        pickled_tasks.append(cloudpickle.dumps(task))
        return task

    monkeypatch.setattr(SharedWork, "task", record_task)
    return pickled_tasks


@pytest.fixture
def compare(monkeypatch, python_tasks):
    """Return a helper that asserts JVM and NumPy fits match. The JVM fit's only Python task builds the blocks."""

    def assert_backends_match(train_df, requests, classes=3, **layout_options):
        jvm_models = BoostedTreesClassifier.fit_together(
            train_df, requests, classes, Layout(**layout_options)
        )
        assert len(python_tasks) == 1
        monkeypatch.setattr(boosting, "compiled_passes", lambda context: None)
        numpy_models = BoostedTreesClassifier.fit_together(
            train_df, requests, classes, Layout(**layout_options)
        )
        assert len(python_tasks) > 2
        for model, expected in zip(jvm_models, numpy_models, strict=True):
            assert model.getOrDefault("treeLists") == expected.getOrDefault("treeLists")
            for point, expected_point in zip(model.curve, expected.curve, strict=True):
                assert point == expected_point._replace(
                    log_loss=pytest.approx(expected_point.log_loss, rel=1e-10)
                )

    return assert_backends_match


def test_fold_models_of_both_families_need_no_python_task_per_round(spark, compare):
    requests = [
        (family(4), fold) for family in (family_a, family_b) for fold in range(3)
    ]
    compare(
        DATA.frame(spark),
        requests,
        most_rows_per_shard=500,
        fan_in=2,
        passes_per_checkpoint=7,
    )


def test_backends_match_with_leaf_limit_and_bins_beyond_signed_byte_range(
    spark, compare
):
    estimator = BoostedTreesClassifier(
        maxIter=3, maxDepth=3, maxLeaves=5, maxBins=256, minLeafWeight=0.0, l2=0.0
    )
    compare(
        DATA.frame(spark),
        [
            (estimator, 0),
            (estimator, 1),
            (BoostedTreesClassifier(maxIter=1, maxBins=3), None),
        ],
    )


def test_missing_javac_is_logged_and_falls_back_to_python(
    spark, monkeypatch, caplog, python_tasks
):
    monkeypatch.setattr(jvm, "_loaded", WeakKeyDictionary())
    monkeypatch.setattr(jvm.shutil, "which", lambda *args, **kwargs: None)
    assert BoostedTreesClassifier(maxIter=2, maxDepth=2).fit(DATA.frame(spark)).trees
    assert "has no javac" in caplog.text
    assert len(python_tasks) > 2 and not any(
        b"leaf_of" in task for task in python_tasks
    )


def test_evicted_blocks_and_margins_are_recomputed(spark, monkeypatch, compare):
    run_pass = BoostingRows.run_pass

    def run_pass_with_eviction(rows, steps):
        for rdd in (rows._blocks, *rows._cached):
            storage_level = rdd.getStorageLevel()
            rdd.unpersist(blocking=True).persist(storage_level)
        return run_pass(rows, steps)

    monkeypatch.setattr(BoostingRows, "run_pass", run_pass_with_eviction)
    estimator = BoostedTreesClassifier(maxIter=7, maxDepth=2)
    compare(
        DATA.frame(spark),
        [(estimator, 0), (estimator, 1)],
        passes_per_checkpoint=5,
        passes_per_update=2,
    )


def test_backends_produce_same_curve_for_single_symmetric_model(spark, compare):
    compare(DATA.frame(spark), [(family_b(6), None)], fewest_rows_per_shard=500)


@pytest.mark.parametrize("classes", [2, 4, 5])
def test_backends_match_for_any_class_count(spark, compare, classes):
    data = DATA._replace(targets=(DATA.targets + 3 * (DATA.values[:, 1] > 0)) % classes)
    compare(data.frame(spark), [(family_a(2), 0), (family_b(2), 1)], classes)


def test_stacking_with_mllib_estimator_needs_no_python_task_per_round(
    spark, python_tasks
):
    stack = build_stacking_classifier(
        {"tree": DecisionTreeClassifier(maxDepth=1), "boosted": family_a(3)}
    )
    families = stack.fit_families(DATA.frame(spark))
    assert [len(models) for models in families.values()] == [3, 3] and len(
        python_tasks
    ) == 1


def test_checkpoint_stores_margins_without_features(spark, monkeypatch):
    wide_data = DATA._replace(values=np.tile(DATA.values, 20))
    run_pass = BoostingRows.run_pass
    checkpoint_sizes = []

    def run_pass_and_record_size(rows, steps):
        if rows._folder:
            files = Path(rows._folder.path.removeprefix("file:")).rglob("part-*")
            checkpoint_sizes.append(sum(file.stat().st_size for file in files))
        return run_pass(rows, steps)

    monkeypatch.setattr(BoostingRows, "run_pass", run_pass_and_record_size)
    BoostedTreesClassifier.fit_together(
        wide_data.frame(spark),
        [(family_a(3), None)],
        3,
        Layout(passes_per_checkpoint=6),
    )
    assert 24 <= checkpoint_sizes[-1] / len(wide_data.targets) < 30


def test_sums_stay_exact_when_full_blocks_fall_in_one_bin(spark, compare):
    columns = {
        "features": F.array(F.lit(1.0)),
        "target": (F.col("id") < 5).cast("int"),
        "row_hash": F.xxhash64("id"),
    }
    estimator = BoostedTreesClassifier(maxIter=2, maxDepth=1)
    compare(
        spark.range(200_000).withColumns(columns),
        [(estimator, None)],
        fewest_rows_per_shard=200_000,
    )
