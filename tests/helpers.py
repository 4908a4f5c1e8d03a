"""Helpers for building small DataFrames and comparing results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from quartercast.sources.feeds import Feed
from tests.awkward_tables import arrow_table

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def make_feed_df(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """Build a feed DataFrame, defaulting each ``row_id`` to the row's index."""
    return spark.createDataFrame(
        arrow_table(feed, [{"row_id": i} | row for i, row in enumerate(rows)])
    )


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection.sql(sql)


def _values_equal(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sorted(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            "" if value is None or isinstance(value, float | list) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, and NaN never matches."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types, strict=True)
    ]
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} instead of {expected_dtypes}"
    assert_same_rows(result.collect(), expected.fetchall())


def rows_by_key(df: DataFrame, key: str = "cust_no") -> dict:
    """Collect the rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    keyed_rows = {row[key]: row for row in rows}
    assert len(keyed_rows) == len(rows), f"{key} is not unique"
    return keyed_rows


def reference_kappa(pairs) -> float | None:
    """Compute Cohen's kappa for (label, prediction) pairs using the textbook formula."""
    y_true, y_pred = zip(*pairs, strict=True)
    p_observed = sum(
        actual == predicted for actual, predicted in zip(y_true, y_pred, strict=True)
    ) / len(y_true)
    p_expected = (
        sum(y_true.count(label) * y_pred.count(label) for label in set(y_true))
        / len(y_true) ** 2
    )
    return None if p_expected == 1 else (p_observed - p_expected) / (1 - p_expected)


def physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
