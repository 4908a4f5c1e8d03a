"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.rowwise import quoted

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Sketches are merged in this many groups, so that no task receives one from every input partition.
MERGE_GROUPS = 256


def trailing_distinct_counts(
    df: DataFrame, item_col: str, period: str, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Estimate the number of distinct non-null items in trailing windows ending at each observed period.

    ``window_sizes`` maps output column names to window sizes in periods. Each period is sketched once and the
    sketches are merged, so longer windows need no extra pass.
    """
    sketches_df = df.groupBy(period).agg(
        F.hll_sketch_agg(item_col, DISTINCT_SKETCH_BITS).alias("sketch")
    )
    age = F.col("age")
    exploded_df = sketches_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes.values()) - 1)))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < window_size, F.col("sketch")))
        ).alias(name)
        for name, window_size in window_sizes.items()
    ]
    estimates_df = exploded_df.groupBy((F.col(period) + age).alias(period)).agg(
        F.min(age).alias("age"), *estimates
    )
    return estimates_df.filter(age == 0).drop("age")


def frequent_items(df: DataFrame, item_col: str, min_support: float) -> DataFrame:
    """Find items in at least a ``min_support`` fraction of non-null rows, with ``estimated_rows`` and ``total_rows``.

    The frequency error is below a fifth of ``min_support``. Every item that meets the threshold is reported, and
    no item below half of it is.
    """
    # Per item, a group's top-k list can miss 1 / top_k of its rows, and its sketch can be off by 3.5 / max_tracked.
    top_k = round(10 / min_support)
    max_tracked = round(40 / min_support)
    top_k_df = (
        df.filter(F.col(item_col).isNotNull())
        .withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.expr(f"approx_top_k({quoted(item_col)}, {top_k}, {max_tracked}) AS top"),
            F.count("*").alias("rows"),
        )
    )
    # The unpartitioned window holds only one row per group.
    return (
        top_k_df.withColumn("total_rows", F.sum("rows").over(Window.partitionBy()))
        .select(F.inline("top"), "total_rows")
        .groupBy(F.col("item").alias(item_col))
        .agg(
            F.sum("count").alias("estimated_rows"),
            F.max("total_rows").alias("total_rows"),
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows"))
    )
