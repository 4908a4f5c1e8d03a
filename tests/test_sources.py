"""Tests for CSV ingestion, stored tables and scratch directories."""

import gzip
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quartercast.errors import MissingInputError, QuartercastError, SchemaError
from quartercast.operators.records import create_small_dataframe
from quartercast.plans.families import deposit_family
from quartercast.plans.loading import load_activity_panel, load_profile_snapshots
from quartercast.sources import feeds
from quartercast.sources.extracts import CsvExtracts
from quartercast.sources.files import FileSystem
from quartercast.sources.scratch import create_scratch_folder, get_checkpoint_dir
from quartercast.sources.tables import StoredTable
from quartercast.sources.versions import VersionedFolder
from tests.helpers import assert_same_rows


def test_matches_columns_by_name_and_skips_missing_files(spark, tmp_path, caplog):
    (tmp_path / "act11.csv").write_text("b3,b1,cust_no,row_id\nNaN,2,1,10\n")
    (tmp_path / "act3.csv").write_bytes(
        "\ufeffrow_id,CUST_NO,B1,extra,B6\r\n11,,4,x,2020/3/5\r\n".encode()
    )
    panel_df = load_activity_panel(spark, tmp_path, [11, 12, 3], prefix="act")
    assert_same_rows(
        panel_df.select("row_id", "cust_no", "month", "b1", "b3", "b6").collect(),
        [(10, 1, 11, 2, None, None), (11, None, 15, 4, None, datetime(2020, 3, 5))],
    )
    assert (
        "act12.csv" in caplog.text and "has the columns b2, b4, b5, b7;" in caplog.text
    )
    assert "dropping the undeclared columns extra" in caplog.text


def test_raises_on_no_input_files_malformed_values_or_missing_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="behavior_m7.csv"):
        load_activity_panel(spark, tmp_path, [7, 8])
    (tmp_path / "behavior_m7.csv").write_text("cust_no,b1\n1,many\n")
    with pytest.raises(Exception, match="behavior_m7.csv"):
        load_activity_panel(spark, tmp_path, [7, 8]).collect()
    (tmp_path / "cust_info_q4.csv").write_text("cust_no,i1\n")
    with pytest.raises(SchemaError, match="cust_info_q4.csv lacks the columns i2, i3"):
        load_profile_snapshots(spark, tmp_path)


def test_reads_csv_with_string_keys_and_no_row_ids(spark, tmp_path):
    (tmp_path / "deposits" / "cunkuan_m11.csv").mkdir(parents=True)
    (tmp_path / "deposits" / "cunkuan_m11.csv" / "part-0.csv.gz").write_bytes(
        gzip.compress(b"cust_no,C1\n0xab,2\n")
    )
    (tmp_path / "deposits" / "cunkuan_m12.csv").write_text(
        "cust_no,C1,C2\n0xab,1,1\n0xab,7,2\n"
    )
    extracts = CsvExtracts(
        spark, tmp_path, {feeds.DEPOSITS.name: "deposits"}, key_type="string"
    )
    assert deposit_family(extracts.keyed(feeds.DEPOSITS), (12, 11)).first()[:5] == (
        "0xab",
        7.0,
        2.0,
        5.0,
        None,
    )


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_row_ids_follow_part_name_and_position_regardless_of_file_size(
    spark, tmp_path, small_blocks
):
    (csv_dir := tmp_path / "cunkuan_m12.csv").mkdir()
    for part, amounts in {
        "part 0": range(3),
        "part 1%": range(3, 2000),
        "part 2": range(2000, 2100),
    }.items():
        (csv_dir / f"{part}.csv").write_text(
            "cust_no,c1\n" + "".join(f"1,{amount}\n" for amount in amounts)
        )
    rows = sorted(
        CsvExtracts(spark, tmp_path)
        .raw(feeds.DEPOSITS)
        .select("row_id", "c1")
        .collect()
    )
    assert [row.c1 for row in rows] == list(range(2100)) and len(dict(rows)) == 2100


def test_splits_large_activity_files_and_preserves_multiline_profile_fields(
    spark, tmp_path, small_blocks
):
    (tmp_path / "behavior_m12.csv").write_text("cust_no,b6\n" + "1,2019/12/1\n" * 1000)
    (tmp_path / "cust_info_q4.csv").write_text(
        "cust_no,i1,i2,i3,i14\n" + '1,,,,"a\nb"\n' * 1000
    )
    activity, profiles = (
        CsvExtracts(spark, tmp_path).raw(feed)
        for feed in (feeds.BEHAVIOUR, feeds.PROFILES)
    )
    assert activity.rdd.getNumPartitions() > 4 and activity.groupBy(
        "b6"
    ).count().collect() == [("2019/12/1", 1000)]
    assert profiles.groupBy("i14").count().collect() == [("a\nb", 1000)]


def test_infers_types_of_undeclared_profile_columns(spark, tmp_path):
    header = "cust_no,i1,i2,i3,Whole,a.b,code,padded,empty"
    (tmp_path / "cust_info_q4.csv").write_text(
        f"{header}\n1,,,,-3,1.5E7,007, 1,\n2,,,,,NaN,8,2,\n"
    )
    profiles_df = CsvExtracts(spark, tmp_path).raw(feeds.PROFILES)
    assert [dtype for _, dtype in profiles_df.dtypes[-6:-1]] == [
        "bigint",
        "double",
        "string",
        "string",
        "double",
    ]
    first, second = (row[-6:-1] for row in sorted(profiles_df.collect()))
    assert first == (-3, 1.5e7, "007", " 1", None) and second == (
        None,
        None,
        "8",
        "2",
        None,
    )


def months(spark, *rows):
    return create_small_dataframe(spark, rows, "month int, value string")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    failing_df = spark.range(1).select(
        F.lit(1).alias("month"), F.raise_error("stopped").cast("string").alias("value")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(months(spark, (7, "kept")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert table.read().collect() == [(7, "kept")]


def test_overwrites_partitions_independently_without_deleting_files(spark, tmp_path):
    (tmp_path / "someone-elses.txt").write_text("keep")
    table = StoredTable(spark, tmp_path, partition_by="month")
    table.replace(months(spark, (7, "old"), (8, "old"), (9, "old")))
    original_files = set(tmp_path.rglob("*"))
    table.replace_partitions(months(spark, (8, "new")))
    table.put_partitions({9: months(spark)})
    assert_same_rows(table.read().collect(), [(7, "old"), (8, "new")])
    assert table.superseded() == []
    table.replace(months(spark))
    assert (
        table.read().dtypes == [("month", "int"), ("value", "string")]
        and table.read().isEmpty()
    )
    assert table.superseded() == [
        f"{tmp_path}/version={version}" for version in (1, 2, 3)
    ]
    assert original_files <= set(tmp_path.rglob("*"))


def test_latest_version_lookup_avoids_listing_and_tolerates_stale_or_truncated_hint(
    spark, tmp_path
):
    versions = VersionedFolder(spark, tmp_path)
    versions.complete(versions.next_folder(), {"write": 1})
    with patch.object(FileSystem, "names", side_effect=AssertionError("listed")):
        for version in range(2, 13):
            versions.complete(versions.next_folder(), {"write": version})
        versions.files.write_hint(f"{tmp_path}/_latest", "3;")
        assert versions.notes()["write"] == 12
    (tmp_path / "_latest").write_text("1")
    assert versions.notes()["write"] == 12 and versions.next_folder().endswith(
        "version=13"
    )


def test_scratch_folders_are_isolated_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first.path != second.path and first.path.startswith(
        get_checkpoint_dir(spark)
    )
    first.remove()
    assert [
        Path(folder.path.removeprefix("file:")).exists() for folder in (first, second)
    ] == [False, True]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(QuartercastError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
