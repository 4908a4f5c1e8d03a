"""Test ranks, splits, early stopping and correlations against brute-force implementations."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quartercast.operators.correlation import pairwise_correlations
from quartercast.operators.evaluation import rank_candidates, score_groups
from quartercast.operators.order_statistics import SORT_LIMIT, quantile_boundaries
from quartercast.operators.profiling import (
    approximate_percentiles,
    describe_columns,
    population_stability_index,
)
from quartercast.operators.records import nan_to_null, create_small_dataframe
from quartercast.operators.sketches import frequent_items, trailing_distinct_counts
from quartercast.operators.splits import (
    SplitRule,
    with_balanced_weights,
    with_stratified_split,
)
from quartercast.operators.stopping import find_early_stopping_points
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("sort_limit", [SORT_LIMIT, 5])
def test_quantiles_are_exact_regardless_of_distribution(spark, sort_limit):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 1e6) for _ in range(500)],
        "clustered": [1e6 + rng.random() / 1e3 for _ in range(500)],
        "mostly zero": [0.0] * 400
        + [-0.0, math.inf, -math.inf]
        + [rng.random() for _ in range(100)],
        "single": [4.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    boundaries = quantile_boundaries(
        create_small_dataframe(spark, rows, "g string, x double"),
        "g",
        "x",
        10,
        sort_limit,
    )
    assert boundaries == {
        name: sorted(
            {sorted(values)[-(-k * len(values) // 10) - 1] for k in range(1, 10)}
        )
        for name, values in groups.items()
    }


@pytest.mark.parametrize(
    "rule", [SplitRule(), SplitRule(seed=7, train=0.6, validation=0.1, folds=3)]
)
def test_splits_and_folds_match_a_full_sort(spark, rule):
    keys_by_label = {
        label: [f"c{label}-{i}" for i in range(size)]
        for label, size in enumerate([100, 701, 1, 2, 7])
    }
    df = create_small_dataframe(
        spark,
        [(key, label) for label, keys in keys_by_label.items() for key in keys],
        "key string, y int",
    )
    train_end_pct = round(100 * rule.train)
    validation_end_pct = round(100 * (rule.train + rule.validation))
    expected = []
    for label, keys in keys_by_label.items():
        sorted_keys = sorted(
            keys, key=lambda key: hashlib.md5(f"{rule.seed}:{key}".encode()).hexdigest()
        )
        train_end, validation_end = (
            train_end_pct * len(keys) // 100,
            validation_end_pct * len(keys) // 100,
        )
        expected += [
            (key, label, i * rule.folds // train_end, "train")
            for i, key in enumerate(sorted_keys[:train_end])
        ]
        expected += [
            (key, label, None, "validation")
            for key in sorted_keys[train_end:validation_end]
        ]
        expected += [(key, label, None, "test") for key in sorted_keys[validation_end:]]
    actual = with_stratified_split(df.repartition(3), "key", "y", rule).collect()
    assert_same_rows(actual, expected)
    assert Counter(row.split for row in actual if row.y == 0)["train"] == train_end_pct


def test_rejects_invalid_split_rules():
    with pytest.raises(ValueError, match="add up"):
        SplitRule(train=0.9, validation=0.2)
    with pytest.raises(ValueError, match="two folds"):
        SplitRule(folds=1)


def test_balanced_weights_match_known_values(spark):
    df = create_small_dataframe(
        spark, [(label,) for label in [0] * 2 + [1] * 3 + [2] * 5], "label int"
    )
    weights = dict(
        with_balanced_weights(df, "label").select("label", "weight").collect()
    )
    assert weights == pytest.approx({0: 5 / 3, 1: 10 / 9, 2: 2 / 3})


def simulate_early_stopping(scores: dict[int, float], patience: int) -> tuple:
    steps, best_step = sorted(scores), min(scores)
    for position, step in enumerate(steps, start=1):
        best_step = step if scores[step] > scores[best_step] else best_step
        if step - best_step >= patience or step == steps[-1]:
            return (
                step - best_step >= patience,
                step,
                best_step,
                scores[best_step],
                len(steps) - position,
            )


@pytest.mark.parametrize(("patience", "block_steps"), [(2, 1000), (15, 4)])
def test_early_stopping_points_match_sequential_reference(spark, patience, block_steps):
    rng = random.Random(5)
    runs = {0: dict(enumerate([0.1, 0.3, 0.3, 0.2, 0.5]))}
    for run in range(1, 40):
        runs[run] = {
            step: float(rng.randrange(4) + step // run)
            for step in rng.sample(range(90), 2 * run)
        }
    rows = [
        (run, step, score)
        for run, scores in runs.items()
        for step, score in scores.items()
    ] + [(99, 0, None)]
    df = create_small_dataframe(spark, rows, "r int, i int, k double")
    assert_same_rows(
        find_early_stopping_points(df, "r", "i", "k", patience, block_steps).collect(),
        [
            (run, *simulate_early_stopping(scores, patience))
            for run, scores in runs.items()
        ],
    )


def test_correlations_exclude_nulls_pairwise(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=45_000)
    pdf = pd.DataFrame(
        {
            "big": 1e7 + base,
            "noisy": rng.normal(size=len(base)) - base,
            "flag": (base > 0) * 0.1,
        }
    )
    pdf["positive"] = np.where(base > 0, base**2, np.nan)
    pdf.loc[rng.random(len(base)) < 0.2, "noisy"] = np.nan
    pdf["constant"], pdf["absent"] = 0.1, np.nan
    df = nan_to_null(spark.createDataFrame(pdf)).repartition(2)
    pairs = [
        ("big", "flag"),
        ("big", "noisy"),
        ("big", "positive"),
        ("flag", "noisy"),
        ("noisy", "positive"),
    ]
    assert_same_rows(
        pairwise_correlations(df, list(pdf)).collect(),
        [
            (a, b, len(pdf[[a, b]].dropna()), float(pdf[a].corr(pdf[b])))
            for a, b in pairs
        ],
    )


def test_profiles_of_empty_and_all_null_columns(spark):
    df = create_small_dataframe(spark, [(1.0, None), (2.0, None)], "x double, gone int")
    assert_same_rows(
        describe_columns(df.limit(0), ["x"]).collect(),
        [("x", 0, 0, None, None, None, None)],
    )
    assert_same_rows(
        approximate_percentiles(df, ["gone"], [50]).collect(), [("gone", 50, 0, None)]
    )
    assert_same_rows(
        population_stability_index(df, df, ["x", "gone"]).collect(),
        [("x", 2, 0.0), ("gone", 1, 0.0)],
    )
    assert_same_rows(
        population_stability_index(df.limit(0), df, ["x"]).collect(), [("x", 1, None)]
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") < 1800, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(0, 240_000, 1, 6).where("id < 120000").select(item.alias("key"))
    actual = sorted(frequent_items(df, "key", 0.01).collect())
    assert actual == [
        (-2, pytest.approx(1200, abs=240), 120_000),
        (-1, pytest.approx(40_000, abs=240), 120_000),
    ]
    assert frequent_items(df.where("key < -5"), "key", 0.01).isEmpty()


def test_trailing_counts_handle_gaps_and_empty_periods(spark):
    df = create_small_dataframe(
        spark,
        [(1, 10), (1, 10), (1, 11), (2, None), (3, 10), (9, None)],
        "period int, item bigint",
    )
    counts_df = trailing_distinct_counts(df, "item", "period", {"one": 1, "three": 3})
    assert sorted(counts_df.collect()) == [(1, 2, 2), (2, 0, 2), (3, 1, 2), (9, 0, 0)]


def test_ranking_supports_custom_scorers_and_selects_first_candidate_on_ties(spark):
    rows = [("b", 0, 1, 0), ("a", 0, 0, 1), ("c", 0, -1, 1)]
    df = create_small_dataframe(
        spark, rows, "model string, fold int, label int, pred int"
    )
    scorers = {
        "closeness": lambda label, pred, classes: -F.avg(F.abs(label - pred)),
        "undefined": lambda label, pred, classes: F.max(F.lit(None)),
    }
    ranked_df = rank_candidates(
        score_groups(df, ["model", "fold"], (-1, 0, 1), scorers), "model"
    )
    assert ranked_df.where("is_best").collect() == [("closeness", "a", 1, -1.0, True)]
