"""Analyse the per-iteration metrics logged by boosting runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.operators.records import nan_to_null, get_latest_records
from quartercast.operators.stopping import PATIENCE, find_early_stopping_points
from quartercast.sources.extracts import ParquetExtracts
from quartercast.sources.feeds import ROUND_LOGS

RUN, ITERATION = "run_id", "iter"
STOPPING_METRIC = "valid_kappa"
LOGGED_METRICS = ("learn_kappa", "learn_loss", "valid_kappa", "valid_loss")


def _load_latest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    logs_df = nan_to_null(ParquetExtracts(spark, data_dir).raw(ROUND_LOGS))
    return get_latest_records(logs_df, [RUN, ITERATION], ["family", *LOGGED_METRICS])


def find_run_stopping_points(logs_df: DataFrame, patience: int) -> DataFrame:
    """Return each run's early stopping iteration and best iteration. Expects one row per run and iteration."""
    return find_early_stopping_points(
        logs_df, RUN, ITERATION, STOPPING_METRIC, patience
    ).withColumnsRenamed(
        {
            "stop_step": "stop_iter",
            "best_step": "best_iter",
            "best_score": "best_kappa",
            "steps_after": "rounds_after",
        }
    )


def early_stopping_round(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """Return each run's early stopping iteration and its best result up to that point.

    A run stops after ``patience`` iterations without an improvement in validation kappa.
    """
    return find_run_stopping_points(_load_latest_logs(spark, data_dir), patience).drop(
        "rounds_after"
    )


def mean_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation curves per model family, averaged over the runs that reached each iteration."""
    grouped_logs = _load_latest_logs(spark, data_dir).groupBy("family", ITERATION)
    return grouped_logs.agg(
        F.count("*").alias("runs"),
        *(F.avg(metric).alias(f"mean_{metric}") for metric in LOGGED_METRICS),
        F.stddev_samp(STOPPING_METRIC).alias(f"std_{STOPPING_METRIC}"),
    )
