"""Profile and compare the numeric columns of wide tables.

Columns are unpivoted to (column index, value) pairs and aggregated by index. The pairs exist only inside a
task's generated code, and the final aggregation is partitioned by column instead of running in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.rowwise import quoted
from quartercast.operators.order_statistics import quantile_boundaries
from quartercast.operators.records import create_small_dataframe

POSITION, VALUE = "position", "value"

# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
SKETCH_SIZE = 2048

DRIFT_BINS = 10
DRIFT_DECIMALS = 6
MIN_BIN_SHARE = 0.0001


def to_double_array(columns: Sequence[str]) -> Column:
    """The columns as one ``array<double>``, nulls kept."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def melt(df: DataFrame, values: Column, id_cols: Sequence[str] = ()) -> DataFrame:
    """Explode the array ``values`` to one row per element, with ``position`` and ``value`` columns."""
    return df.select(*id_cols, F.posexplode(values).alias(POSITION, VALUE))


def column_name_at(columns: Sequence[str], position_col: str = POSITION) -> Column:
    """Look up a column name by its index."""
    return F.get(F.lit(list(columns)), F.col(position_col))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the counts, range, mean and sample standard deviation of each column, even for empty input."""
    # Pad with one all-null row so that empty input still reports every column. It is subtracted from the null count.
    null_row_df = df.sparkSession.range(1).select(
        F.array_repeat(F.lit(None).cast("double"), len(columns))
    )
    padded_df = df.select(to_double_array(columns).alias("values")).union(null_row_df)
    stats_df = (
        melt(padded_df, F.col("values"))
        .groupBy(POSITION)
        .agg(
            F.count(VALUE).alias("n_values"),
            (F.count("*") - F.count(VALUE) - 1).alias("n_nulls"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
            F.avg(VALUE).alias("mean_value"),
            F.stddev_samp(VALUE).alias("std_value"),
        )
    )
    return stats_df.select(
        column_name_at(columns).alias("feature"), *stats_df.columns[1:]
    )


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles with one KLL sketch per column. Every estimate is a value from the input."""
    sketches_df = (
        melt(df, to_double_array(columns))
        .groupBy(POSITION)
        .agg(
            F.count(VALUE).alias("n_values"),
            F.kll_sketch_agg_double(VALUE, SKETCH_SIZE).alias("sketch"),
        )
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.when(
        F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)
    )
    exploded_df = sketches_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("slot", "percentile")
    )
    estimate = F.get(estimates, F.col("slot"))
    return exploded_df.select(
        column_name_at(columns).alias("feature"),
        "percentile",
        "n_values",
        estimate.alias("estimate"),
    )


def population_stability_index(
    expected_df: DataFrame, actual_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI) between two tables; null if either is empty.

    Bin edges are the exact deciles of ``expected_df``, which is read three times and should be materialized. Nulls
    get their own bin. Values are rounded first so that floating-point noise cannot move them across a bin edge.
    """

    def melt_and_round(df: DataFrame) -> DataFrame:
        value = F.col(VALUE)
        # Rounding goes through BigDecimal. Most values are integers or simple fractions and can skip it.
        is_rounded = F.rint(value * 2**DRIFT_DECIMALS) == value * 2**DRIFT_DECIMALS
        rounded = F.when(is_rounded, value).otherwise(F.round(value, DRIFT_DECIMALS))
        return melt(df, to_double_array(columns)).withColumn(VALUE, rounded)

    expected_long_df = melt_and_round(expected_df)
    actual_long_df = melt_and_round(actual_df)
    bin_edges = quantile_boundaries(expected_long_df, POSITION, VALUE, DRIFT_BINS)
    bin_edges_df = create_small_dataframe(
        expected_df.sparkSession,
        bin_edges.items(),
        f"{POSITION} int, cuts array<double>",
    )
    bin_index = sum(
        F.when(F.get("cuts", k) < F.col(VALUE), 1).otherwise(0)
        for k in range(DRIFT_BINS - 1)
    )
    counts_df = (
        expected_long_df.withColumn("is_expected", F.lit(True))
        .union(actual_long_df.withColumn("is_expected", F.lit(False)))
        .join(F.broadcast(bin_edges_df), POSITION, "left")
        .groupBy(
            POSITION,
            F.when(F.col(VALUE).isNotNull(), bin_index).otherwise(-1).alias("bin"),
        )
        .agg(
            F.count_if("is_expected").alias("expected"),
            F.count_if(~F.col("is_expected")).alias("actual"),
        )
    )

    def bin_fraction(count_col: str) -> Column:
        fraction = F.try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy(POSITION))
        )
        return (
            F.when(fraction < MIN_BIN_SHARE, MIN_BIN_SHARE)
            .otherwise(fraction)
            .alias(count_col)
        )

    psi_term = (F.col("actual") - F.col("expected")) * F.log(
        F.col("actual") / F.col("expected")
    )
    return (
        counts_df.select(POSITION, bin_fraction("expected"), bin_fraction("actual"))
        .groupBy(POSITION)
        .agg(F.count("*").cast("int").alias("bins"), F.sum(psi_term).alias("psi"))
        .select(column_name_at(columns).alias("feature"), "bins", "psi")
    )
