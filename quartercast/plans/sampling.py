"""Train/validation/test splits, cross-validation folds, class weights and the prior-label baseline."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.functions.banking import LABELS
from quartercast.ml.columns import FOLD
from quartercast.operators.evaluation import PRED, agreement
from quartercast.operators.records import join_aggregates
from quartercast.operators.splits import (
    DEFAULT_SPLIT,
    SPLIT,
    SplitRule,
    hash_split,
    with_balanced_weights,
    with_stratified_split,
)
from quartercast.plans.labels import LABEL, all_labels, quarter_labels
from quartercast.quarters import TRAINING, QuarterWindow
from quartercast.sources.extracts import Extracts, ParquetExtracts
from quartercast.sources.feeds import COHORTS, FILE_QUARTER, KEY, MILESTONES, PROFILES
from quartercast.sources.scratch import materialize


def labelled_customers(extracts: Extracts, window: QuarterWindow) -> DataFrame:
    """Return the key and label of each labelled row in the feature table, without computing any features."""
    customers_df = quarter_labels(extracts, window.file_quarter)
    for feed in (COHORTS, MILESTONES, PROFILES):
        feed_keys_df = (
            extracts.keyed(feed, [window.file_quarter]).select(KEY).distinct()
        )
        customers_df = join_aggregates(customers_df, feed_keys_df, KEY)
    return customers_df


def _split_customers(
    extracts: Extracts, window: QuarterWindow, rule: SplitRule
) -> DataFrame:
    return with_stratified_split(
        materialize(labelled_customers(extracts, window)), KEY, LABEL, rule, FOLD
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    window: QuarterWindow = TRAINING,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Assign labelled customers to an exact stratified train/validation/test split, 49/21/30 by default."""
    return _split_customers(ParquetExtracts(spark, data_dir), window, rule).select(
        KEY, LABEL, SPLIT
    )


def stratified_kfold(
    spark: SparkSession,
    data_dir: str,
    window: QuarterWindow = TRAINING,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Assign each training customer to a fold. Within a class, fold sizes differ by at most one."""
    customers_df = _split_customers(ParquetExtracts(spark, data_dir), window, rule)
    return customers_df.select(KEY, LABEL, FOLD).dropna(subset=[FOLD])


def approx_stratified_split(
    spark: SparkSession, data_dir: str, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Assign hash-based splits that are stable across quarters, so holdout customers never leak into training."""
    return all_labels(ParquetExtracts(spark, data_dir)).withColumn(
        SPLIT, hash_split(KEY, rule)
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample weight per labelled customer so that classes have equal total weight within each quarter."""
    weighted_df = with_balanced_weights(
        all_labels(ParquetExtracts(spark, data_dir)), LABEL, (FILE_QUARTER,)
    )
    return weighted_df.select(
        FILE_QUARTER, KEY, LABEL, "classes", "class_size", "weight"
    )


def prior_label_baseline(
    spark: SparkSession,
    data_dir: str,
    window: QuarterWindow = TRAINING,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Return kappa per split for a baseline that predicts each customer's label from the previous quarter."""
    if window.prior_quarter is None:
        raise ValueError(f"there is no earlier quarter within {window}")
    extracts = ParquetExtracts(spark, data_dir)
    prior_labels_df = quarter_labels(extracts, window.prior_quarter).withColumnRenamed(
        LABEL, PRED
    )
    return agreement(
        _split_customers(extracts, window, rule).join(prior_labels_df, KEY),
        [SPLIT],
        LABELS,
    )
