"""Data quality and drift reports on the feature tables and activity feed, for use in model validation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartercast.concurrency import run_concurrently
from quartercast.functions.banking import UNKNOWN_SEGMENT
from quartercast.operators.correlation import pairwise_correlations
from quartercast.operators.profiling import (
    approximate_percentiles,
    describe_columns,
    population_stability_index,
)
from quartercast.operators.records import union_by_name
from quartercast.operators.sketches import frequent_items, trailing_distinct_counts
from quartercast.plans.feature_table import (
    FEATURES,
    MODEL_FEATURES,
    customer_feature_table,
    prepare_model_inputs,
)
from quartercast.plans.labels import LABEL
from quartercast.plans.panels import MONTH, with_month
from quartercast.quarters import (
    MONTHS_PER_HALF_YEAR,
    MONTHS_PER_QUARTER,
    SCORING,
    TRAINING,
    QuarterWindow,
)
from quartercast.sources.extracts import ParquetExtracts
from quartercast.sources.feeds import BEHAVIOUR, KEY
from quartercast.sources.scratch import materialize

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
REDUNDANT_CORRELATION = 0.9
MIN_CORRELATION_ROWS = 3
POOLED_SHARE = 0.01


def feature_profile(
    spark: SparkSession,
    data_dir: str,
    training: QuarterWindow = TRAINING,
    scoring: QuarterWindow = SCORING,
) -> DataFrame:
    """Return each feature's null count, range, mean and standard deviation in the training and scoring tables."""

    def profile_dataset(dataset: str, window: QuarterWindow) -> DataFrame:
        stats_df = describe_columns(
            customer_feature_table(spark, data_dir, window), FEATURES
        )
        return stats_df.select(F.lit(dataset).alias("dataset"), "*")

    datasets = {"training": training, "scoring": scoring}
    return union_by_name(
        run_concurrently(
            spark, [partial(profile_dataset, *dataset) for dataset in datasets.items()]
        )
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    training: QuarterWindow = TRAINING,
    scoring: QuarterWindow = SCORING,
) -> DataFrame:
    """Return each feature's population stability index (PSI) between the training and scoring tables."""
    expected_df, actual_df = run_concurrently(
        spark,
        [
            lambda: materialize(customer_feature_table(spark, data_dir, training)),
            lambda: customer_feature_table(spark, data_dir, scoring),
        ],
    )
    return population_stability_index(expected_df, actual_df, FEATURES)


def redundant_features(
    spark: SparkSession,
    data_dir: str,
    window: QuarterWindow = TRAINING,
    threshold: float = REDUNDANT_CORRELATION,
) -> DataFrame:
    """Return highly correlated feature pairs as candidates for removal from the model."""
    correlations_df = pairwise_correlations(
        customer_feature_table(spark, data_dir, window), FEATURES
    )
    return correlations_df.filter(
        (F.col("n") >= MIN_CORRELATION_ROWS) & (F.abs("correlation") >= threshold)
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    window: QuarterWindow = TRAINING,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return approximate percentiles of each model feature, for choosing bin edges and detecting outliers."""
    inputs_df = prepare_model_inputs(customer_feature_table(spark, data_dir, window))
    return approximate_percentiles(inputs_df, MODEL_FEATURES, percentiles)


def segment_outcomes(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Aggregate class distribution, assets and quarterly asset change by tier and age band; -1 means "unknown"."""
    segment_cols = ["tier", "age_band"]
    outcomes_df = (
        customer_feature_table(spark, data_dir, window)
        .filter(F.col(LABEL).isNotNull())
        .withColumnsRenamed({"i3": "tier", "i2": "age_band"})
        .fillna(UNKNOWN_SEGMENT, segment_cols)
        .groupBy(*segment_cols, LABEL)
        .agg(
            F.count("*").alias("customers"),
            F.zeroifnull(F.sum("assets")).alias("total_assets"),
            F.avg("debt_ratio").alias("mean_debt_ratio"),
            F.avg("assets_quarter_diff").alias("mean_assets_quarter_diff"),
        )
    )
    share = F.col("customers") / F.sum("customers").over(
        Window.partitionBy(*segment_cols)
    )
    measures = ["total_assets", "mean_debt_ratio", "mean_assets_quarter_diff"]
    return outcomes_df.select(
        *segment_cols, LABEL, "customers", share.alias("share"), *measures
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of customers who logged in, over trailing 1-, 3- and 6-month windows."""
    activity_df = with_month(ParquetExtracts(spark, data_dir).raw(BEHAVIOUR))
    logins_df = activity_df.select(
        MONTH, F.when(F.col("b1") > 0, F.col(KEY)).alias(KEY)
    )
    window_sizes = {
        f"active_{months}m": months
        for months in (1, MONTHS_PER_QUARTER, MONTHS_PER_HALF_YEAR)
    }
    return trailing_distinct_counts(logins_df, KEY, MONTH, window_sizes)


def approx_hot_customers(
    spark: SparkSession, data_dir: str, share: float = POOLED_SHARE
) -> DataFrame:
    """Find hot customer keys with at least ``share`` of the activity feed's rows, which indicates pooled accounts."""
    return frequent_items(ParquetExtracts(spark, data_dir).raw(BEHAVIOUR), KEY, share)
