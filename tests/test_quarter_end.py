"""End-to-end tests from raw CSV files to stored predictions, including restarts and the CLI."""

import csv
import json
import shutil

import pytest

from quartercast.cli import main
from quartercast.plans import sampling_sql
from quartercast.plans.models import build_default_ensemble
from quartercast.sources.tables import StoredTable
from tests.helpers import assert_matches_sql

TRIAL_ENSEMBLE = build_default_ensemble(rounds=2)


def test_cli_report_output_matches_sql(spark, awkward_tables, tmp_path):
    assert (
        main(
            [
                "report",
                "stratified_kfold",
                "--parquet",
                awkward_tables,
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_matches_sql(
        StoredTable(spark, tmp_path).read(),
        sampling_sql.STRATIFIED_KFOLD,
        awkward_tables,
    )
