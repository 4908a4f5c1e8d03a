"""Validate the activity feed, writing a clean panel and quarantining dropped or repaired records with a reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.concurrency import run_concurrently
from quartercast.functions.dates import is_unparseable_date
from quartercast.operators.records import nan_to_null
from quartercast.sources.extracts import ParquetExtracts
from quartercast.sources.feeds import BEHAVIOUR, FILE_MONTH, KEY, ROW_ID
from quartercast.sources.scratch import cached, create_scratch_folder
from quartercast.sources.tables import StoredTable

REASON = "reason"


class ValidatedFeed(NamedTuple):
    """The clean and quarantine tables written by validation."""

    clean: StoredTable
    quarantine: StoredTable


def diagnose_rows(df: DataFrame) -> DataFrame:
    """Deduplicate records by ``row_id`` and add validation columns.

    ``copies`` counts a record's occurrences, ``stands`` flags the latest record per customer and month, and
    ``reason`` is the first failed check. The join key is ``row_id`` rather than the customer key, to avoid skew
    from pooled accounts.
    """
    agg_exprs = [F.first(name).alias(name) for name in df.columns if name != ROW_ID]
    deduplicated_df = df.groupBy(ROW_ID).agg(*agg_exprs, F.count("*").alias("copies"))
    latest_ids_df = (
        df.filter(F.col(KEY).isNotNull())
        .groupBy(KEY, FILE_MONTH)
        .agg(F.max(ROW_ID).alias(ROW_ID))
        .select(ROW_ID, F.lit(True).alias("stands"))
    )
    reason = (
        F.when(F.col(KEY).isNull(), "null_key")
        .when(~F.col("stands"), "superseded")
        .when(is_unparseable_date(F.col("b6")), "bad_date")
        .when(F.isnan("b3") | F.isnan("b5"), "nan_amount")
    )
    return (
        deduplicated_df.join(latest_ids_df, ROW_ID, "left")
        .fillna({"stands": False})
        .withColumn(REASON, reason)
    )


def validate_activity(df: DataFrame, folder: str) -> ValidatedFeed:
    """Validate activity records and write the ``clean`` and ``quarantine`` tables under ``folder``.

    The clean table is unique by customer and month, with invalid values set to null. The quarantine table
    preserves the original values of every dropped or repaired record.
    """
    spark = df.sparkSession
    tables = ValidatedFeed(
        StoredTable(spark, f"{folder}/clean", partition_by=FILE_MONTH),
        StoredTable(spark, f"{folder}/quarantine"),
    )
    with cached(diagnose_rows(df)) as checked_df:
        valid_date = F.when(~F.col(REASON).eqNullSafe("bad_date"), F.col("b6"))
        clean_df = nan_to_null(
            checked_df.filter("stands").withColumn("b6", valid_date).select(df.columns)
        )
        invalid_df = checked_df.filter(F.col(REASON).isNotNull()).drop("stands")
        run_concurrently(
            spark,
            [
                lambda: tables.clean.replace(clean_df),
                lambda: tables.quarantine.replace(invalid_df),
            ],
        )
    return tables


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate the raw activity feed, write to ``folder`` or a scratch directory, and return the quarantined rows."""
    raw_df = ParquetExtracts(spark, data_dir).raw(BEHAVIOUR)
    tables = validate_activity(
        raw_df, folder or create_scratch_folder(spark, "validation").path
    )
    return tables.quarantine.read().select(ROW_ID, KEY, FILE_MONTH, REASON, "copies")
