"""Deduplicate raw rows to the latest record per key, plus related DataFrame helpers."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartercast.errors import SchemaError
from quartercast.functions.rowwise import quoted


def require_columns(
    actual_cols: Collection[str], required_cols: Iterable[str], source_name: str
) -> None:
    """Raise a ``SchemaError`` listing all missing columns if any required column is missing."""
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(f"{source_name} lacks the columns {', '.join(missing_cols)}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model metrics. Uses Arrow, so no Python worker is needed."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column so that it cannot propagate through statistics."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    if not float_cols:
        return df
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Return ``value_cols`` from the row with the highest ``order`` for each key, including null values.

    Tied rows must be exact duplicates. This uses an aggregation rather than a ranking window, so even a hot key
    is reduced to one row per task before the shuffle. It also works on streaming DataFrames.
    """
    latest_exprs = [
        F.expr(f"max_by({quoted(name)}, {quoted(order)}) AS {quoted(name)}")
        for name in value_cols
    ]
    return df.groupBy(*keys).agg(*latest_exprs)


def join_aggregates(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames that were each grouped by ``key``.

    They are already co-partitioned, so a sort-merge join needs no shuffle, while a broadcast would only add a stage.
    """
    return left.join(right.hint("merge"), key, how)


def outer_join_latest_records(
    sources: Mapping[str, DataFrame], keys: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Combine the latest records of several tables by key, with a ``has_<name>`` flag for each table.

    Equivalent to a full outer join of their :func:`get_latest_records` results, but uses a single shuffle. Apart
    from the key and order columns, column names must be unique across the tables.
    """
    flag_exprs, value_exprs = [], []
    for name, df in sources.items():
        flag_exprs.append(F.max(f"_{name}_order").isNotNull().alias(f"has_{name}"))
        value_cols = [column for column in df.columns if column not in (*keys, order)]
        value_exprs += [
            F.max_by(column, f"_{name}_order").alias(column) for column in value_cols
        ]
    union_df = union_by_name(
        df.withColumnRenamed(order, f"_{name}_order") for name, df in sources.items()
    )
    return union_df.groupBy(*keys).agg(*flag_exprs, *value_exprs)
