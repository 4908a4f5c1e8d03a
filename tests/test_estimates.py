"""Approximate reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from quartercast.plans import fold_scores, fold_scores_sql, monitoring, sampling
from quartercast.plans.feature_table import MODEL_FEATURES
from quartercast.plans.feature_table_sql import TRAINING_TABLE
from quartercast.sources.feeds_sql import KNOWN_LABELS, MONTH, labels_for_quarter
from tests.helpers import assert_same_rows, rows_by_key, reference_kappa, run_sql


def test_active_customers(spark, tables):
    active_by_month = defaultdict(set)
    logins_sql = f"SELECT {MONTH}, cust_no FROM behaviour_months WHERE b1 > 0 AND cust_no IS NOT NULL"
    for month, customer in run_sql(logins_sql, tables).fetchall():
        active_by_month[month].add(customer)
    estimates = rows_by_key(monitoring.approx_active_customers(spark, tables), "month")
    assert sorted(estimates) == list(range(7, 16))
    for month, row in estimates.items():
        for span in (1, 3, 6):
            exact_count = len(
                set().union(*(active_by_month[month - lag] for lag in range(span)))
            )
            assert row[f"active_{span}m"] == pytest.approx(exact_count, rel=0.03)


def test_hot_customers(spark, tables):
    counts_sql = "SELECT cust_no, count(*) FROM behaviour_months WHERE cust_no IS NOT NULL GROUP BY 1"
    exact_counts = dict(run_sql(counts_sql, tables).fetchall())
    total = sum(exact_counts.values())
    estimates = rows_by_key(monitoring.approx_hot_customers(spark, tables))
    assert {
        customer for customer, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for customer, row in estimates.items():
        assert row.total_rows == total and exact_counts[customer] >= 0.005 * total
        assert abs(row.estimated_rows - exact_counts[customer]) <= 0.002 * total


def test_feature_percentiles(spark, tables):
    labelled_sql = f"SELECT * REPLACE (label_pre_q + 1 AS label_pre_q) FROM ({TRAINING_TABLE}) WHERE label IS NOT NULL"
    labelled_pdf = run_sql(labelled_sql, tables).df()
    rows = monitoring.approx_feature_quantiles(spark, tables).collect()
    assert len(rows) == len(MODEL_FEATURES) * len(monitoring.PERCENTILES)
    for feature, percentile, n_values, estimate in rows:
        values = labelled_pdf[feature].dropna().to_numpy(float)
        tolerance = 1e-9 * (1 + abs(estimate))
        assert n_values == len(values) and np.abs(values - estimate).min() <= tolerance
        assert (values <= estimate + tolerance).sum() >= (
            percentile / 100 - 0.005
        ) * n_values - 1
        assert (values < estimate - tolerance).sum() <= (
            percentile / 100 + 0.005
        ) * n_values + 1


def test_approx_split_has_expected_fractions_and_one_split_per_customer(spark, tables):
    rows = sampling.approx_stratified_split(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in rows], run_sql(f"FROM {KNOWN_LABELS}", tables).fetchall()
    )
    assert len({(row.cust_no, row.split) for row in rows}) == len(
        {row.cust_no for row in rows}
    )
    sizes = Counter((row.file_quarter, row.label, row.split) for row in rows)
    for stratum, n in Counter((row.file_quarter, row.label) for row in rows).items():
        for split, fraction in {"train": 0.49, "validation": 0.21, "test": 0.3}.items():
            assert abs(sizes[*stratum, split] - fraction * n) <= 1 + 4.5 * math.sqrt(
                n * fraction * (1 - fraction)
            )


def test_kappa_interval_matches_customer_level_bootstrap(spark, tables):
    holdout_sql = f"({fold_scores_sql.AVERAGE_FOLD_PROBABILITIES}) JOIN {labels_for_quarter(3)} USING (cust_no)"
    pairs_by_family = dict(
        run_sql(
            f"SELECT family, list([label, pred]) FROM {holdout_sql} GROUP BY 1", tables
        ).fetchall()
    )
    intervals = rows_by_key(fold_scores.kappa_interval(spark, tables), "family")
    rng = np.random.default_rng(1)
    assert intervals.keys() == pairs_by_family.keys()
    for family, row in intervals.items():
        pairs = np.array(sorted(pairs_by_family[family]))
        kappas = [
            reference_kappa(rng.choice(pairs, len(pairs)).tolist()) for _ in range(3000)
        ]
        low, high = np.quantile(
            [kappa for kappa in kappas if kappa is not None], [0.025, 0.975]
        )
        assert (row.n, row.kappa) == (
            len(pairs),
            pytest.approx(reference_kappa(pairs.tolist())),
        )
        assert (row.kappa_low, row.kappa_high) == pytest.approx(
            (low, high), abs=0.06 * (high - low)
        )
    assert rows_by_key(fold_scores.kappa_interval(spark, tables), "family") == intervals
