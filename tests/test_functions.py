"""Test column expressions against hand-computed values and pure Python references."""

import math
import statistics
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quartercast.functions import banking, metrics, rowwise
from quartercast.functions.dates import midnight, parse_date_text, whole_days_before
from quartercast.functions.periods import calendar_month, ordered_month
from quartercast.operators.records import create_small_dataframe
from quartercast.quarters import (
    OPENING,
    SCORING,
    TRAINING,
    QuarterWindow,
    quarters_between,
)
from tests.helpers import assert_same_rows


def evaluate(spark, expression, data_type, values):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_month_order_is_preserved_across_year_boundary(spark):
    assert evaluate(spark, ordered_month, "int", [7, 12, 1, 3, 6]) == [
        7,
        12,
        13,
        15,
        18,
    ]
    assert [calendar_month(month) for month in (7, 12, 13, 15)] == [7, 12, 1, 3]


def test_windows_resolve_file_months_and_quarters():
    assert (OPENING.file_months, OPENING.file_quarter, OPENING.prior_quarter) == (
        (9, 8, 7),
        3,
        None,
    )
    assert (TRAINING.file_months, TRAINING.file_quarter, TRAINING.prior_quarter) == (
        (12, 11, 10, 9, 8, 7),
        4,
        3,
    )
    assert (SCORING.file_months, SCORING.file_quarter, SCORING.prior_quarter) == (
        (3, 2, 1, 12, 11, 10),
        1,
        4,
    )
    assert SCORING.previous() == TRAINING and TRAINING.labelled and not SCORING.labelled


def test_rejects_invalid_windows():
    with pytest.raises(ValueError, match="first day of a quarter"):
        QuarterWindow(date(2020, 2, 1))
    with pytest.raises(ValueError, match="twelve months"):
        quarters_between(date(2019, 1, 1), date(2020, 4, 1))


def test_parses_valid_dates_and_returns_null_for_invalid_ones(spark):
    valid = {
        "2019-12-31": datetime(2019, 12, 31),
        "2019/1/5 07:08:09": datetime(2019, 1, 5, 7, 8, 9),
        "2020-2-29": datetime(2020, 2, 29),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    # These values are deliberately malformed for this test.
    invalid = [
        None,
        "",
        "N/A",
        "2019-02-30",
        "0000-01-01",
        "2019-1/5",
        " 2019-1-5",
        "2019-1-5\n",
        "2019-1-5 24:00:00",
    ]
    assert evaluate(spark, parse_date_text, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_strict_parsing_reports_invalid_value_but_allows_blanks(spark):
    def parse_strict(text):
        return parse_date_text(text, strict=True)

    assert evaluate(spark, parse_strict, "string", ["", None, "2020-1-1"]) == [
        None,
        None,
        datetime(2020, 1, 1),
    ]
    with pytest.raises(PySparkException, match="unreadable date text: 'N/A'"):
        evaluate(spark, parse_strict, "string", ["N/A"])


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1970, 1, 1), datetime(2100, 1, 1)), min_size=20))
def test_day_counts_round_down(spark, moments):
    as_of = datetime(2020, 1, 1)
    moments = [
        *moments,
        *(as_of + timedelta(hours=hours) for hours in (-24, -6, 0, 6, 24)),
    ]
    days = evaluate(
        spark,
        lambda x: whole_days_before(x, midnight(as_of.date())),
        "timestamp_ntz",
        moments,
    )
    assert days == [(as_of - timestamp).days for timestamp in moments]


def test_age_bands_are_closed_on_the_right(spark):
    expected_bands = {
        -1: None,
        0: None,
        1: 1,
        17: 1,
        18: 2,
        29: 2,
        30: 3,
        59: 5,
        60: 6,
        100: 6,
        101: None,
        None: None,
    }
    ages_df = create_small_dataframe(
        spark, [(age,) for age in expected_bands], "i2 int"
    )
    assert (
        dict(ages_df.select("i2", banking.profile_codes()["i2"]).collect())
        == expected_bands
    )


def test_debt_ratio_is_null_when_undefined(spark):
    df = create_small_dataframe(
        spark,
        [(75.0, 25.0), (0.0, 0.0), (-5.0, 5.0), (None, 5.0)],
        "assets double, debt double",
    )
    ratios = df.select(banking.debt_ratio(F.col("debt"), F.col("assets"))).collect()
    assert [row[0] for row in ratios] == [0.25, None, None, None]


def test_row_statistics_skip_nulls(spark):
    cases = [
        (1.0, 2.0, 4.0),
        (None, 5.0, None),
        (None, None, None),
        (0.1, 0.1, 0.1),
        (1e12, None, 1e12 + 1),
    ]
    df = create_small_dataframe(
        spark,
        [(i, *case) for i, case in enumerate(cases)],
        "i int, a double, b double, c double",
    )
    actual = df.select(
        "i", *(statistic(["a", "b", "c"]) for statistic in rowwise.STATISTICS.values())
    ).collect()
    expected = []
    for i, case in enumerate(cases):
        non_null = [value for value in case if value is not None]
        mean_max_min = (
            [statistics.fmean(non_null), max(non_null), min(non_null)]
            if non_null
            else [None] * 3
        )
        expected.append(
            (
                i,
                float(sum(non_null)),
                *mean_max_min,
                statistics.stdev(non_null) if len(non_null) > 1 else None,
            )
        )
    assert_same_rows(actual, expected)
    assert actual[3][-1] == 0


def test_kappa_for_known_confusion_matrix(spark):
    matrix = [[2, 1, 0], [0, 2, 1], [1, 0, 3]]
    confusion_df = create_small_dataframe(
        spark,
        [(t, p, matrix[t][p]) for t in range(3) for p in range(3)],
        "t int, p int, n int",
    )
    t, p, n = map(F.col, "tpn")
    metric_cols = [
        metric(t, p, range(3), n)
        for metric in (metrics.accuracy, metrics.chance_agreement)
    ]
    result_df = confusion_df.agg(
        *metric_cols,
        metrics.cohen_kappa(t, p, range(3), n),
        metrics.cohen_kappa(p, t, range(3), n),
    )
    assert tuple(result_df.first()) == pytest.approx((0.7, 0.34, 6 / 11, 6 / 11))


def test_degenerate_metrics(spark):
    df = create_small_dataframe(
        spark, [(1, 1, 0.0), (1, 1, 1.0)], "t int, p int, given double"
    )
    t, p = F.col("t"), F.col("p")
    kappa, recall, loss = df.agg(
        metrics.cohen_kappa(t, p, range(3)),
        metrics.macro_recall(t, p, range(3)),
        metrics.log_loss(F.col("given")),
    ).first()
    assert (kappa, recall, loss) == (None, 1.0, pytest.approx(-math.log(1e-15) / 2))


def test_most_probable_class_returns_first_class_on_ties(spark):
    df = create_small_dataframe(
        spark,
        [(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (None, None, None)],
        "a double, b double, c double",
    )
    predictions = df.select(
        metrics.most_probable_class([F.col(name) for name in "abc"], banking.LABELS)
    ).collect()
    assert [row[0] for row in predictions] == [-1, 0, None]
