"""Tests for how streaming jobs handle corrections, late-arriving records, restarts and crashes."""

from contextlib import contextmanager
from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quartercast.cli import main
from quartercast.operators.records import create_small_dataframe
from quartercast.plans import families_sql
from quartercast.sources import feeds
from quartercast.sources.files import FileSystem
from quartercast.sources.keyed_tables import KeyedTable
from quartercast.sources.tables import StoredTable
from quartercast.sources.versions import VersionedFolder
from quartercast.streaming import model_watch, monthly_feeds
from quartercast.streaming.job import read_landing_stream
from quartercast.streaming.revisions import (
    FEWEST_BUCKETS,
    RetractableTotals,
    state_buckets,
)
from tests.awkward_tables import arrow_table
from tests.helpers import assert_matches_sql, assert_same_rows


class LandingZone:
    """A test landing zone with one input directory per feed."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def deliver(self, feed, columns: str, *rows) -> None:
        feed_dir = self.folder / feed.name
        feed_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(arrow_table(feed, records), feed_dir / "_arriving")
        (feed_dir / "_arriving").rename(
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
        )

    def feed_into(self, job, *inputs):
        job.catch_up(
            *(
                read_landing_stream(
                    self.spark, self.folder / feed.name, feed.landed_schema, 1
                )
                for feed in inputs
            )
        )
        return job.result()

    def crash(self, job, *inputs, after_storing: bool) -> None:
        original_complete = VersionedFolder.complete

        def fail_commit(*args):
            if after_storing:
                original_complete(*args)
            raise OSError("stopped for the test")

        with patch.object(VersionedFolder, "complete", fail_commit), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            self.feed_into(job, *inputs)


@contextmanager
def results_of(owner, method: str):
    """Spy on a method and yield a list that collects its return values while the context is active."""
    original, results = getattr(owner, method), []

    def record_result(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    with patch.object(owner, method, record_result):
        yield results


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def test_stale_record_does_not_overwrite_correction(spark, landing, tmp_path):
    job = monthly_feeds.DepositUpsert(spark, tmp_path / "job")
    columns = "row_id cust_no file_month c1"
    landing.deliver(
        feeds.DEPOSITS,
        columns,
        (5, 1, 1, float("nan")),
        (6, None, 1, 2.0),
        (7, 2, 1, 3.0),
    )
    landing.crash(job, feeds.DEPOSITS, after_storing=True)
    landing.deliver(feeds.DEPOSITS, columns, (4, 1, 1, 9.0), (8, 2, 1, 4.0))
    assert (
        main(
            [
                "follow",
                "deposits",
                "--landing",
                str(landing.folder),
                "--out",
                job.folder,
            ]
        )
        == 0
    )
    result_df = job.result().select("cust_no", "month", "row_id", "c1")
    assert_same_rows(result_df.collect(), [(1, 13, 5, None), (2, 13, 8, 4.0)])
    assert [
        row.row_id for row in spark.read.parquet(f"{job.folder}/null_keys").collect()
    ] == [6]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_asset_features_exclude_superseded_balances(spark, landing, tmp_path):
    cohort_df = create_small_dataframe(spark, [(1,), (2,)], "cust_no bigint")
    job = monthly_feeds.AssetFeatureUpdates(spark, tmp_path / "job", cohort_df)
    columns = "row_id cust_no file_month x7"
    output_cols = ["cust_no", "x7_max", "x7_quarter_diff"]
    landing.deliver(
        feeds.ASSETS,
        columns,
        (1, 1, 3, 5.0),
        (2, 1, 2, 900.0),
        (3, 2, 12, 1.0),
        (4, 3, 3, 1.0),
    )
    assert landing.feed_into(job, feeds.ASSETS).select(output_cols).collect() == [
        (1, 900.0, None)
    ]
    landing.deliver(
        feeds.ASSETS, columns, (5, 1, 2, 4.0), (6, 2, 3, 3.0), (2, 1, 2, 900.0)
    )
    assert_same_rows(
        landing.feed_into(job, feeds.ASSETS).select(output_cols).collect(),
        [(1, 5.0, None), (2, 3.0, 2.0)],
    )


def test_streaming_asset_features_match_batch(spark, awkward_tables, tmp_path):
    assets_df = spark.read.parquet(f"{awkward_tables}/asset_months.parquet")
    assets_df.repartition(2).write.parquet(f"{tmp_path}/asset_months")
    path_args = [
        "--parquet",
        awkward_tables,
        "--landing",
        str(tmp_path),
        "--out",
        f"{tmp_path}/job",
    ]
    assert (
        main(
            [
                "follow-assets",
                "--as-of",
                "2020-01-01",
                "--files-per-batch",
                "1",
                *path_args,
            ]
        )
        == 0
    )
    result_df = KeyedTable(spark, f"{tmp_path}/job/result", ["cust_no"]).read()
    assert_matches_sql(result_df, families_sql.ASSET_FEATURES, awkward_tables)


@pytest.mark.parametrize("after_storing", [False, True])
def test_totals_retract_superseded_records_exactly_once(
    spark, landing, tmp_path, after_storing
):
    job = monthly_feeds.BehaviourTotals(spark, tmp_path / "job")
    columns = "row_id cust_no file_month b1 b3 b5"
    landing.deliver(
        feeds.BEHAVIOUR, columns, (1, 1, 7, 5, 1e18, 0.0), (3, 2, 7, 1, 0.3, 0.1)
    )
    landing.feed_into(job, feeds.BEHAVIOUR)
    corrected_row = (4, 1, 7, 0, None, 1.0)
    stale_row = (2, 2, 7, 9, 9.0, 9.0)
    new_row = (5, 1, 8, None, 1.0, 2.0)
    landing.deliver(feeds.BEHAVIOUR, columns, corrected_row, stale_row, new_row)
    landing.crash(job, feeds.BEHAVIOUR, after_storing=after_storing)
    totals = landing.feed_into(job, feeds.BEHAVIOUR).collect()
    assert_same_rows(totals, [(7, 2, 1, 1, 0.4, 0.2), (8, 1, 0, 0, 3.0, -1.0)])


def test_totals_add_and_retract_extreme_values(spark, landing, tmp_path):
    job = monthly_feeds.BehaviourTotals(spark, tmp_path / "job")
    columns = "row_id cust_no file_month b3 b5"
    amounts = {7: float("inf"), 8: 1e29, 9: 1e-12, 10: -1.5e308, 11: 5e-324}
    landing.deliver(
        feeds.BEHAVIOUR,
        columns,
        *((month, 1, month, amount, 0.0) for month, amount in amounts.items()),
    )
    totals = dict(
        landing.feed_into(job, feeds.BEHAVIOUR).select("month", "gross_flow").collect()
    )
    assert totals == pytest.approx(amounts, rel=1e-15, abs=0)
    landing.deliver(
        feeds.BEHAVIOUR,
        columns,
        *((20 + month, 1, month, 1e-9, 0.0) for month in amounts),
    )
    assert {
        row.gross_flow for row in landing.feed_into(job, feeds.BEHAVIOUR).collect()
    } == {1e-9}


@pytest.mark.parametrize(
    "make_job, feed, columns",
    [
        (
            monthly_feeds.BehaviourTotals,
            feeds.BEHAVIOUR,
            "row_id cust_no file_month b3",
        ),
        (
            model_watch.EarlyStoppingMonitor,
            feeds.ROUND_LOGS,
            "row_id run_id iter valid_kappa",
        ),
    ],
)
def test_micro_batch_cost_is_independent_of_history_size(
    spark, tmp_path, make_job, feed, columns
):
    def measure_batch_cost(num_rows: int) -> tuple:
        landing = LandingZone(spark, tmp_path / f"in{num_rows}")
        job = make_job(spark, tmp_path / f"job{num_rows}")
        landing.deliver(feed, columns, *((key, key, 7, 0.5) for key in range(num_rows)))
        (query,) = job.start(
            read_landing_stream(spark, landing.folder / feed.name, feed.landed_schema)
        )
        try:
            query.processAllAvailable()
            with results_of(StoredTable, "read") as read_dfs, results_of(
                FileSystem, "names"
            ) as listings:
                landing.deliver(feed, columns, (num_rows, 1, 7, 0.75))
                query.processAllAvailable()
        finally:
            query.stop()
        [state] = [
            progress for progress in query.recentProgress if progress.numInputRows
        ][-1].stateOperators
        return (
            state.numRowsUpdated,
            sum(df.count() for df in read_dfs),
            sum(map(len, listings)),
        )

    small_history_cost = measure_batch_cost(5)
    large_history_cost = measure_batch_cost(500)
    assert small_history_cost == large_history_cost and large_history_cost[0] == 1


def test_counts_duplicates_within_and_across_batches(spark, landing, tmp_path):
    job = monthly_feeds.DeliveryCounts(spark, tmp_path / "job")
    columns = "row_id cust_no file_month received_at"
    null_key_row = (1, None, 7, datetime(2019, 8, 1, 23, 59, 59))
    midnight_row = (2, 5, 7, datetime(2019, 8, 2))
    landing.deliver(feeds.BEHAVIOUR, columns, null_key_row, null_key_row, midnight_row)
    landing.feed_into(job, feeds.BEHAVIOUR)
    landing.deliver(feeds.BEHAVIOUR, columns, null_key_row, (3, *midnight_row[1:]))
    counts = landing.feed_into(job, feeds.BEHAVIOUR).collect()
    assert_same_rows(
        counts, [(date(2019, 8, 1), 7, 1, 2, 1), (date(2019, 8, 2), 7, 2, 0, 0)]
    )


def test_customer_month_is_complete_once_present_in_all_feeds(spark, landing, tmp_path):
    job = monthly_feeds.MonthCompletion(spark, tmp_path / "job")
    columns = "row_id cust_no file_month received_at"
    days = [datetime(2020, 2, day) for day in range(1, 6)]
    landing.deliver(feeds.ASSETS, columns, (1, 1, 1, days[1]))
    landing.deliver(feeds.DEPOSITS, columns, (2, 2, 1, days[1]))
    landing.deliver(feeds.BEHAVIOUR, columns, (3, 1, 1, days[4]), (4, 1, 1, days[3]))
    assert landing.feed_into(job, *feeds.MONTHLY_FEEDS).isEmpty()
    landing.deliver(feeds.DEPOSITS, columns, (5, 1, 1, days[2]))
    landing.deliver(feeds.BEHAVIOUR, columns, (6, 1, 1, days[0]))
    assert landing.feed_into(job, *feeds.MONTHLY_FEEDS).collect() == [
        (1, 13, days[0], days[2])
    ]


def test_kappa_updates_on_late_and_corrected_labels(spark, landing, tmp_path):
    job = model_watch.RunningKappa(spark, tmp_path / "job")
    inputs = (feeds.FOLD_SCORES, feeds.QUARTER_LABELS)
    score_cols = "row_id cust_no stage family fold probs"
    label_cols = "row_id cust_no file_quarter label"
    low, high = [0.8, 0.1, 0.1], [0.1, 0.1, 0.8]
    landing.deliver(
        feeds.FOLD_SCORES,
        score_cols,
        (1, 1, "oof", "a", 0, low),
        (2, 3, "oof", "b", 0, low),
    )
    landing.deliver(
        feeds.QUARTER_LABELS, label_cols, (1, 1, 3, 0), (2, 2, 3, 1), (3, 3, 3, -1)
    )
    assert_same_rows(
        landing.feed_into(job, *inputs).collect(),
        [("oof", "a", 1, 0.0, 0.0), ("oof", "b", 1, 1.0, None)],
    )
    landing.deliver(
        feeds.FOLD_SCORES,
        score_cols,
        (3, 2, "oof", "a", 1, high),
        (4, 3, "oof", "b", 0, [50.0, 25.0, 25.0]),
    )
    landing.deliver(feeds.QUARTER_LABELS, label_cols, (4, 1, 3, -1), (5, 2, 4, 0))
    assert_same_rows(
        landing.feed_into(job, *inputs).collect(), [("oof", "a", 2, 1.0, 1.0)]
    )


def test_late_or_corrected_round_retracts_early_stopping_result(
    spark, landing, tmp_path
):
    job = model_watch.EarlyStoppingMonitor(spark, tmp_path / "job", patience=3)
    columns = "row_id run_id iter valid_kappa"
    plateau_rows = [
        (10 * run + step, run, step, 0.5) for run in (1, 2, 3) for step in (0, 3, 4)
    ]
    landing.deliver(feeds.ROUND_LOGS, columns, *plateau_rows)
    assert_same_rows(
        landing.feed_into(job, feeds.ROUND_LOGS).collect(),
        [(run, 3, 0, 0.5, 1) for run in (1, 2, 3)],
    )
    landing.deliver(
        feeds.ROUND_LOGS,
        columns,
        (50, 1, 2, 0.6),
        *((60 + step, 2, step, None) for step in (0, 3, 4)),
    )
    assert landing.feed_into(job, feeds.ROUND_LOGS).collect() == [(3, 3, 0, 0.5, 1)]


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_compaction_merges_small_segments_and_skips_large_ones(
    spark, tmp_path, partition_by
):
    table = KeyedTable(
        spark, tmp_path, ["month", "key"], partition_by=partition_by, growth=2.5
    )
    large_batch = [
        (month, key, str(key * 7919)) for month in (7, 8) for key in range(1, 2000)
    ]
    for batch in (
        large_batch,
        [(8, 1, "b")],
        [(8, 2, "b")],
        [(8, 1, None), (8, 0, "c")],
    ):
        table.upsert(
            create_small_dataframe(
                spark, batch, "month int, key int, value string"
            ).coalesce(1)
        )
    expected = [(7, 1, "7919"), (7, 2, "15838"), (8, 0, "c"), (8, 1, None), (8, 2, "b")]
    assert_same_rows(table.read().filter("key <= 2").collect(), expected)
    partition_dirs = ["version=1/month=7", "version=1/month=8", "version=5/month=8"]
    assert table.stored.folders() == (
        partition_dirs if partition_by else ["version=1", "version=5"]
    )


def get_max_state_rows_updated(job, landing, *inputs) -> int:
    with results_of(type(job), "start") as queries:
        landing.feed_into(job, *inputs)
    return max(
        state.numRowsUpdated
        for progress in queries[0][0].recentProgress
        for state in progress.stateOperators
    )


def test_totals_bound_state_keys_without_losing_precision(spark, landing, tmp_path):
    job = monthly_feeds.BehaviourTotals(spark, tmp_path / "job")
    columns = "row_id cust_no file_month b1 b3 b5"
    count, big_int = 3 * FEWEST_BUCKETS, 2**60 + 1
    landing.deliver(
        feeds.BEHAVIOUR,
        columns,
        *((n, big_int + n, 7, None if n else big_int, 2.0, 1.0) for n in range(count)),
    )
    assert get_max_state_rows_updated(job, landing, feeds.BEHAVIOUR) <= FEWEST_BUCKETS
    assert job.result().collect() == [(7, count, 1, big_int, 3.0 * count, 1.0 * count)]


def test_state_bucket_count_is_fixed_at_first_start(spark, tmp_path):
    initial = state_buckets(spark, f"{tmp_path}/job")
    with patch("quartercast.streaming.revisions.FEWEST_BUCKETS", 2 * initial):
        assert (
            state_buckets(spark, f"{tmp_path}/job"),
            state_buckets(spark, f"{tmp_path}/new"),
        ) == (initial, 2 * initial)


def test_kappa_bounds_state_keys_without_mixing_customer_labels(
    spark, landing, tmp_path
):
    job = model_watch.RunningKappa(spark, tmp_path / "job")
    keys = range(3 * FEWEST_BUCKETS)
    scores = (
        (key, key, "oof", "a", 0, [float(key % 3 == target) for target in range(3)])
        for key in keys
    )
    labels = ((key, key, 3, key % 3 - 1) for key in keys)
    landing.deliver(
        feeds.FOLD_SCORES, "row_id cust_no stage family fold probs", *scores
    )
    landing.deliver(feeds.QUARTER_LABELS, "row_id cust_no file_quarter label", *labels)
    assert (
        get_max_state_rows_updated(
            job, landing, feeds.FOLD_SCORES, feeds.QUARTER_LABELS
        )
        <= FEWEST_BUCKETS
    )
    assert_same_rows(job.result().collect(), [("oof", "a", len(keys), 1.0, 1.0)])


def test_kappa_state_operator_emits_only_aggregated_counts(spark, landing, tmp_path):
    job = model_watch.RunningKappa(spark, tmp_path / "job")
    keys = range(600)
    inputs = (feeds.FOLD_SCORES, feeds.QUARTER_LABELS)
    original_revised = RetractableTotals._revised
    row_counts = []

    def spy(totals, changes_df):
        row_counts.append(changes_df.count())
        return original_revised(totals, changes_df)

    scores = (
        (key, key, "oof", "a", 0, [float(key % 3 == target) for target in range(3)])
        for key in keys
    )
    landing.deliver(
        feeds.FOLD_SCORES, "row_id cust_no stage family fold probs", *scores
    )
    columns = "row_id cust_no file_quarter label"
    landing.deliver(
        feeds.QUARTER_LABELS, columns, *((key, key, 3, key % 3 - 1) for key in keys)
    )
    with patch.object(model_watch, "state_buckets", lambda *_: 2), patch.object(
        RetractableTotals, "_revised", spy
    ):
        assert_same_rows(
            landing.feed_into(job, *inputs).collect(), [("oof", "a", 600, 1.0, 1.0)]
        )
        landing.deliver(
            feeds.QUARTER_LABELS,
            columns,
            *((600 + key, key, 3, 0 if key < 300 else None) for key in keys),
        )
        assert_same_rows(
            landing.feed_into(job, *inputs).collect(), [("oof", "a", 300, 1 / 3, 0.0)]
        )
    assert row_counts == [2 * 3, 2 * (3 + 3)]
