"""Quarterly customer labels and label transitions between quarters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartercast.functions.banking import UNKNOWN_LABEL, valid_label_or_null
from quartercast.operators.records import join_aggregates, get_latest_records
from quartercast.quarters import TRAINING, QuarterWindow
from quartercast.sources.extracts import Extracts, ParquetExtracts
from quartercast.sources.feeds import FILE_QUARTER, KEY, QUARTER_LABELS

LABEL = "label"
PRIOR_LABEL = "label_pre_q"


def get_latest_labels(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest label for each key if valid, with no fallback to an earlier label."""
    latest_labels = get_latest_records(df, keys, [LABEL])
    return latest_labels.filter(valid_label_or_null(F.col(LABEL)).isNotNull())


def quarter_labels(extracts: Extracts, quarter: int) -> DataFrame:
    """Return ``cust_no`` and ``label`` for customers with a valid label in the given quarter."""
    return get_latest_labels(extracts.keyed(QUARTER_LABELS, [quarter]), [KEY])


def all_labels(extracts: Extracts) -> DataFrame:
    """Return ``file_quarter``, ``cust_no`` and ``label`` for all quarters."""
    return get_latest_labels(extracts.keyed(QUARTER_LABELS), [FILE_QUARTER, KEY])


def with_prior_label(
    customers: DataFrame, extracts: Extracts, window: QuarterWindow
) -> DataFrame:
    """Add ``label_pre_q``: the label from the window's prior quarter, or 2 if unknown."""
    if window.prior_quarter is None:
        return customers.withColumn(PRIOR_LABEL, F.lit(UNKNOWN_LABEL))
    prior_labels = quarter_labels(extracts, window.prior_quarter).withColumnRenamed(
        LABEL, PRIOR_LABEL
    )
    return join_aggregates(customers, prior_labels, KEY, "left").fillna(
        {PRIOR_LABEL: UNKNOWN_LABEL}
    )


def label_transitions(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Count customers by prior and current label, with each transition's share of its prior label's total."""
    extracts = ParquetExtracts(spark, data_dir)
    transitions = with_prior_label(
        quarter_labels(extracts, window.file_quarter), extracts, window
    )
    counts = transitions.groupBy(PRIOR_LABEL, LABEL).agg(
        F.count("*").alias("customers")
    )
    prior_label_total = F.sum("customers").over(Window.partitionBy(PRIOR_LABEL))
    return counts.withColumn("share", F.col("customers") / prior_label_total)
