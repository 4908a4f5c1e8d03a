"""Tests that audits return the expected counts without any task holding an unbounded number of rows."""

import re

from quartercast.plans import audits
from quartercast.quarters import SCORING
from tests.helpers import assert_matches_sql, physical_plan


def test_report_counts_duplicate_keys_across_year_boundary_without_reading_row_ids(
    spark, awkward_tables
):
    report_df = audits.feature_input_report(spark, awkward_tables, SCORING)
    assert "row_id" not in physical_plan(report_df)
    expected_sql = """
        SELECT file_month AS file_no, count(cust_no) - count(DISTINCT cust_no) AS repeated_keys
        FROM asset_months WHERE file_month IN (10, 11, 12, 1, 2, 3) GROUP BY file_month"""
    duplicate_counts_df = report_df.filter("table_name = 'asset_months'").select(
        "file_no", "repeated_keys"
    )
    assert_matches_sql(duplicate_counts_df, expected_sql, awkward_tables)
