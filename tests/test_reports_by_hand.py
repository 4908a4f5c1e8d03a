"""Check reports against hand-calculated results on a small synthetic bank dataset."""

import pyarrow.parquet as pq
import pytest

from quartercast.plans import audits, fold_scores, monitoring
from quartercast.sources import feeds
from tests.awkward_tables import arrow_table
from tests.helpers import assert_same_rows

LOW, HIGH = [0.75, 0.25, 0.0], [0.0, 0.0, 1.0]
BALANCES = [
    (1, 1, 12, 30.0, 10.0),
    (2, 1, 9, 10.0, 0.0),
    (3, 2, 12, 10.0, 10.0),
    (4, 3, 11, 5.0, 0.0),
]
ROWS_BY_FEED = {
    feeds.COHORTS: (
        "cust_no file_quarter",
        [(1, 4), (1, 4), (2, 4), (3, 4), (4, 4), (None, 4)],
    ),
    feeds.ASSETS: (
        "row_id cust_no file_month x1 x7 x2 x3 x4 x5 x6 x8",
        [(*row, *[0.0] * 6) for row in BALANCES],
    ),
    feeds.DEPOSITS: (
        "row_id cust_no file_month",
        [(1, 1, 12), (1, 1, 12), (2, 1, 12), (3, 9, 12), (4, None, 12)],
    ),
    feeds.BEHAVIOUR: ("row_id", []),
    feeds.MILESTONES: (
        "row_id cust_no file_quarter e1",
        [
            (1, 1, 4, "N/A"),
            (2, 1, 4, "2020-01-01"),
            (3, 2, 4, "2020/1/1 00:00:01"),
            (4, 3, 4, "2015-03-27"),
            (5, 4, 4, "2019-02-30"),
            (6, 5, 4, ""),
            (7, 6, 4, "2015/3/28"),
        ],
    ),
    feeds.PROFILES: (
        "row_id cust_no file_quarter i1 i2 i3",
        [(key, key, 4, None, 30 + key, "黄金") for key in (1, 2, 3)]
        + [
            (4, 4, 4, None, 0, "gold"),
            (5, 1, 3, "男性", 1, None),
            (6, 2, 3, "男性", 1, None),
        ],
    ),
    feeds.QUARTER_LABELS: (
        "row_id cust_no file_quarter label",
        [
            (1, 1, 4, 1),
            (2, 2, 4, 1),
            (3, 3, 4, 0),
            (4, 4, 4, -1),
            (5, 1, 3, -1),
            (6, 2, 3, 1),
            (7, 3, 3, 1),
        ],
    ),
    feeds.FOLD_SCORES: (
        "row_id cust_no probs stage family fold",
        [
            (row_id, *row, "test", "a", 0)
            for row_id, row in enumerate(
                [
                    (1, None),
                    (1, LOW),
                    (2, HIGH),
                    (3, LOW),
                    (4, None),
                    (5, [1.0]),
                    (6, [0.5, None, 0.5]),
                    (7, [9.0] * 3),
                ]
            )
        ],
    ),
}
EXPECTED_BY_REPORT = {
    audits.key_audit: (
        "table_name = 'deposit_months'",
        [("deposit_months", 12, 5, 1, 1, 2, 1, 3)],
    ),
    audits.date_audit: (
        "column_name IN ('e1', 'e2')",
        [(4, "e1", 1, 1, 1, 1, 2), (4, "e2", 6, 0, 0, 0, 0)],
    ),
    audits.cohort_coverage: (
        "file_quarter = 4 AND table_name LIKE '%months'",
        [
            (4, "asset_months", 4, 2, 2, 0),
            (4, "deposit_months", 4, 1, 3, 1),
            (4, "behaviour_months", 4, 0, 4, 0),
        ],
    ),
    monitoring.segment_outcomes: (
        "true",
        [
            (1, 3, 1, 2, 2 / 3, 40.0, 0.375, 20.0),
            (1, 3, 0, 1, 1 / 3, 0.0, None, None),
            (-1, -1, -1, 1, 1.0, 0.0, None, None),
        ],
    ),
    fold_scores.kappa_by_segment: (
        "dimension = 'gender'",
        [("a", "gender", 1, 2, 1.0, 1.0), ("a", "gender", -1, 1, 0.0, 0.0)],
    ),
    fold_scores.fold_score_audit: (
        "true",
        [("test", "a", 0, "usable", 3)]
        + [
            ("test", "a", 0, status, 1)
            for status in ("no_list", "wrong_length", "missing_value", "out_of_range")
        ],
    ),
    fold_scores.probability_calibration: (
        "label = 1 OR band = 7",
        [
            ("test", "a", 1, 0, 2, 0.0, 0.5),
            ("test", "a", 1, 9, 1, 1.0, 1.0),
            ("test", "a", -1, 7, 2, 0.75, 0.5),
        ],
    ),
}


@pytest.fixture(scope="module")
def bank(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("bank")
    for feed, (columns, rows) in ROWS_BY_FEED.items():
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(arrow_table(feed, records), data_dir / f"{feed.name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("report", EXPECTED_BY_REPORT)
def test_report_matches_hand_calculated_results(spark, bank, report):
    filter_expr, expected_rows = EXPECTED_BY_REPORT[report]
    assert_same_rows(report(spark, bank).filter(filter_expr).collect(), expected_rows)
