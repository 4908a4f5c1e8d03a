"""Tests for batch merges, incremental feature refreshes, quarterly backfills and feed validation."""

from datetime import date
from unittest.mock import patch

import pytest

from quartercast.cli import main
from quartercast.errors import ReportingYearMismatchError
from quartercast.operators.records import create_small_dataframe
from quartercast.plans import maintenance
from quartercast.plans.dated_panels import DatedPanel
from quartercast.plans.maintenance import StoredDepositFeatures, StoredPanel
from quartercast.plans.quarantine import validate_activity
from quartercast.quarters import OPENING, TRAINING
from quartercast.sources import feeds
from quartercast.sources.extracts import ParquetExtracts
from quartercast.sources.feeds_sql import (
    BEHAVIOUR_PANEL,
    DEPOSIT_PANEL,
    parse_timestamp,
)
from quartercast.sources.tables import StoredTable
from quartercast.sources.versions import VersionedFolder
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_feed_df,
    physical_plan,
)


def make_deposits(spark, *rows):
    columns = ("row_id", "cust_no", "file_month", "c1")
    return make_feed_df(
        spark, feeds.DEPOSITS, [dict(zip(columns, row, strict=True)) for row in rows]
    )


def test_merge_is_order_independent_and_recovers_from_failed_commit(spark, tmp_path):
    first_batch = make_deposits(
        spark, (1, 1, 7, 1.0), (2, 1, 8, 2.0), (3, None, 8, 3.0), (3, None, 8, 3.0)
    )
    second_batch = make_deposits(spark, (4, 1, 8, float("nan")), (5, 2, 1, 5.0))
    panel = StoredPanel(spark, tmp_path, feeds.DEPOSITS)
    panel.merge(first_batch, 2019)
    with patch.object(
        VersionedFolder, "complete", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        panel.merge(second_batch, 2019)
    assert panel.current.read().count() == 2

    panel.merge(second_batch, 2019)
    assert "version=1/month=7" in panel.current.folders()
    panel.merge(first_batch, 2019)
    with pytest.raises(ReportingYearMismatchError, match="2019, not 2020"):
        panel.merge(make_deposits(spark, (9, 1, 7, 9.0)), 2020)
    assert_same_rows(
        panel.current.read().drop("c2").collect(),
        [(1, 7, 1, 1.0), (1, 8, 4, None), (2, 13, 5, 5.0)],
    )
    assert [row.row_id for row in panel.set_aside.read().collect()] == [3]


def test_cli_merges_batch(spark, awkward_tables, tmp_path):
    assert (
        main(
            [
                "merge",
                "deposit_months",
                "--year",
                "2019",
                "--parquet",
                awkward_tables,
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    merged_df = StoredPanel(spark, tmp_path, feeds.DEPOSITS).current.read()
    assert_matches_sql(
        merged_df,
        f"SELECT cust_no, month, row_id, c1, c2 FROM {DEPOSIT_PANEL}",
        awkward_tables,
    )


def test_incremental_refresh_upserts_only_changed_rows(spark, tmp_path):
    initial_rows = [(customer, customer, 12, 10.0) for customer in (1, 2, 3, 4)]
    late_rows = [
        (11, 1, 11, 4.0),
        (12, 2, 12, 10.0),
        (13, 3, 2, 99.0),
        (14, 5, 12, 7.0),
        (15, 6, 12, 7.0),
    ]
    members_df = create_small_dataframe(
        spark, [(customer,) for customer in range(1, 6)], "cust_no bigint"
    )
    features = StoredDepositFeatures(spark, tmp_path, TRAINING, members_df)
    features.build(make_deposits(spark, *initial_rows))
    expected = [
        (1, 10.0, 6.0),
        (2, 10.0, None),
        (3, 10.0, None),
        (4, 10.0, None),
        (5, 7.0, None),
    ]
    for expected_statuses in ({1: "updated", 5: "inserted"}, {}):
        features.refresh(
            make_deposits(spark, *initial_rows, *late_rows),
            make_deposits(spark, *late_rows),
        )
        assert_same_rows(
            features.read()
            .select("cust_no", "c1", "c1_last_two_diff", "status")
            .collect(),
            [(*row, expected_statuses.get(row[0], "unchanged")) for row in expected],
        )
    upserted_df = (
        features.table.stored.read(with_version=True)
        .filter("version > 1")
        .select("version", "cust_no")
    )
    assert sorted(upserted_df.collect()) == [(2, 1), (2, 5)]


def test_filters_unaffected_customers_before_shuffle_within_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    initial_df = make_deposits(spark, (1, 1, 12, 1.0), (2, 2, 12, 1.0))
    late_df = make_deposits(spark, (3, 2, 12, 5.0))
    features = StoredDepositFeatures(
        spark, tmp_path / "features", TRAINING, initial_df.select("cust_no")
    )
    features.build(initial_df)
    initial_df.union(late_df).write.parquet(f"{tmp_path}/lines")
    for broadcast_limit in (1, 0):
        monkeypatch.setattr(maintenance, "MOST_BROADCAST_CUSTOMERS", broadcast_limit)
        changes_df = features.changes(spark.read.parquet(f"{tmp_path}/lines"), late_df)
        pre_shuffle_plan = (
            physical_plan(changes_df)
            .partition("FileScan")[0]
            .rpartition("Exchange hashpartitioning")[2]
        )
        assert (
            "LeftSemi" in pre_shuffle_plan.partition("partial_max_by")[2]
        ) or not broadcast_limit
        assert changes_df.select("cust_no", "c1", "status").collect() == [
            (2, 5.0, "updated")
        ]


def test_dated_panel_retains_all_years_and_computes_features_across_year_boundary(
    spark, tmp_path
):
    old_rows = [
        (1, date(2019, 1, 9), 1.0),
        (1, date(2019, 12, 1), 2.0),
        (1, date(2019, 12, 31), 3.0),
        (1, None, 9.0),
    ]
    new_rows = [
        (1, date(2020, 1, 1), 7.0),
        (1, date(2020, 3, 1), float("nan")),
        (None, date(2020, 1, 1), 9.0),
    ]
    panel = DatedPanel(spark, tmp_path, "who", "day", ["paid"])
    for batch in (old_rows, new_rows, old_rows):
        panel.merge(
            create_small_dataframe(spark, batch, "who int, day date, paid double")
        )
    assert sorted(panel.features().collect()) == [
        (1, 2019 * 12 + 1, 1.0, None, None, None, 1.0, 1.0),
        (1, 2019 * 12 + 12, 5.0, None, None, None, 5.0, 5.0),
        (1, 2020 * 12 + 1, 7.0, 2.0, None, None, 12.0, 6.0),
        (1, 2020 * 12 + 3, 0.0, None, -7.0, -5.0, 12.0, 4.0),
    ]


def test_backfilling_one_quarter_preserves_other_quarters(
    spark, awkward_tables, tiny_tables, tmp_path
):
    command = [
        "backfill",
        "--first-day",
        "2019-07-01",
        "--as-of",
        "2020-01-01",
        "--out",
        str(tmp_path),
    ]
    table = StoredTable(spark, tmp_path)
    assert main([*command, "--parquet", awkward_tables]) == 0
    before = set(table.read().select("as_of", "cust_no").collect())
    assert main([*command, "--parquet", tiny_tables, "--only", "2020-01-01"]) == 0
    after = set(table.read().select("as_of", "cust_no").collect())
    assert before & after == {row for row in before if row.as_of == OPENING.as_of}
    assert {row.as_of for row in after - before} == {TRAINING.as_of}


def test_validation_accounts_for_every_input_row(spark, awkward_tables, tmp_path):
    tables = validate_activity(
        ParquetExtracts(spark, awkward_tables).raw(feeds.BEHAVIOUR), tmp_path
    )
    clean_df = tables.clean.read()
    quarantine_df = tables.quarantine.read()
    clean_b6_sql = f"if(b6 <> '' AND {parse_timestamp('b6')} IS NULL, NULL, b6) AS b6"
    assert_matches_sql(
        clean_df.select("row_id", "cust_no", "file_month", "b3", "b5", "b6"),
        f"SELECT row_id, cust_no, file_month, b3, b5, {clean_b6_sql} FROM {BEHAVIOUR_PANEL}",
        awkward_tables,
    )
    dropped_df = quarantine_df.filter("reason IN ('null_key', 'superseded')")
    row_ids_df = clean_df.select("row_id").union(dropped_df.select("row_id"))
    assert_matches_sql(
        row_ids_df, "SELECT DISTINCT row_id FROM behaviour_months", awkward_tables
    )
    assert quarantine_df.filter(
        "reason = 'nan_amount' AND NOT isnan(b3) AND NOT isnan(b5)"
    ).isEmpty()
