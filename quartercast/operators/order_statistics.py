"""Compute exact quantiles and ranks for a few very large groups without a full sort.

A ranking window over three classes, or over each of a hundred features, would send a whole group to one task.
Instead, rows are counted per value bucket. The histogram shows which bucket contains each target rank, and
only those buckets are refined. Only counts are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SORT_LIMIT = 2_000_000


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide non-negative integers, rounding down. The result is exact at any magnitude."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide non-negative integers, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def values_at_ranks(
    df: DataFrame,
    group_col: str,
    value_col: str,
    bucket_exprs: Sequence[Column],
    ranks_fn: Callable[[Column], Sequence[Column]],
    sort_limit: int = SORT_LIMIT,
) -> dict[Any, dict[int, Any]]:
    """Return ``{group: {i: value at the i-th target rank}}``, ignoring null values.

    ``ranks_fn`` maps a group's size to its 1-based target ranks; out-of-range ranks are omitted.
    ``bucket_exprs`` are order-preserving bucketings of the value, each subdividing the previous one. The next is
    used only while a target bucket may contain more than ``sort_limit`` distinct values, so two passes usually
    suffice. The result and every broadcast table have one entry per group and target rank.
    """
    df = df.filter(F.col(value_col).isNotNull() & F.col(group_col).isNotNull())
    bucket_expr, *finer_exprs = bucket_exprs
    group_size = F.sum("rows").over(Window.partitionBy(group_col))
    histogram_df = _count_buckets(df, [group_col], value_col, bucket_expr).withColumn(
        "size", group_size
    )
    target_ranks = F.posexplode(F.array(*ranks_fn(F.col("size")))).alias("slot", "rank")
    targets = _locate_rank_buckets(histogram_df.select("*", target_ranks), group_col)

    is_exact = False
    while not is_exact and targets.num_rows:
        is_exact = not finer_exprs or max(targets["variety"].to_pylist()) <= sort_limit
        next_bucket_expr = F.col(value_col) if is_exact else finer_exprs.pop(0)
        targets_df = df.sparkSession.createDataFrame(targets)
        targets_df = F.broadcast(
            targets_df.select(
                group_col, F.col("bucket").alias("parent"), "slot", "rank"
            )
        )
        candidates_df = df.withColumn("parent", bucket_expr).join(
            targets_df, [group_col, "parent"], "left_semi"
        )
        histogram_df = _count_buckets(
            candidates_df, [group_col, "parent"], value_col, next_bucket_expr
        )
        targets = _locate_rank_buckets(
            histogram_df.join(targets_df, [group_col, "parent"]), group_col
        )
        bucket_expr = next_bucket_expr

    values_by_group = defaultdict(dict)
    for target in targets.to_pylist():
        values_by_group[target[group_col]][target["slot"]] = target["bucket"]
    return dict(values_by_group)


def _count_buckets(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_expr: Column
) -> DataFrame:
    has_single_value = F.min(F.xxhash64(value_col)) == F.max(F.xxhash64(value_col))
    counts_df = df.groupBy(*group_cols, bucket_expr.alias("bucket")).agg(
        F.count("*").alias("rows"),
        F.when(has_single_value, 1).otherwise(F.count("*")).alias("variety"),
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("bucket")
    )
    return counts_df.withColumn("rows_before", cumulative_count - F.col("rows"))


def _locate_rank_buckets(candidates_df: DataFrame, group_col: str) -> pa.Table:
    relative_ranks_df = candidates_df.withColumn(
        "rank", F.col("rank") - F.col("rows_before")
    )
    matched_df = relative_ranks_df.filter(F.col("rank").between(1, F.col("rows")))
    return matched_df.select(group_col, "bucket", "slot", "rank", "variety").toArrow()


def quantile_boundaries(
    df: DataFrame,
    group_col: str,
    value_col: str,
    num_bins: int,
    sort_limit: int = SORT_LIMIT,
) -> dict[Any, list[float]]:
    """Return each group's distinct values at ranks ``ceil(k * n / num_bins)``, in ascending order."""
    signed_log = F.signum(value_col) * F.least(F.log1p(F.abs(value_col)), F.lit(710.0))
    bucket_exprs = [F.floor(signed_log * float(2**bits)) for bits in (5, 20, 35, 50)]
    values_by_group = values_at_ranks(
        df,
        group_col,
        value_col,
        bucket_exprs,
        lambda n: [ceil_div(n * k, num_bins) for k in range(1, num_bins)],
        sort_limit,
    )
    return {
        group: sorted(set(values.values())) for group, values in values_by_group.items()
    }
