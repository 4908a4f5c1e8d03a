"""Load raw CSV files as typed DataFrames, keeping every row, including duplicates, corrections and null keys."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.dates import parse_date_text
from quartercast.plans.panels import MONTH, with_month
from quartercast.sources.csv_files import STANDARD_CSV, CsvDialect
from quartercast.sources.extracts import CsvExtracts
from quartercast.sources.feeds import (
    BEHAVIOUR,
    FILE_QUARTER,
    KEY,
    PROFILES,
    ROW_ID,
    Feed,
)


def load_monthly_panel(
    spark: SparkSession,
    csv_dir: str,
    feed: Feed,
    months: Sequence[int],
    dialect: CsvDialect = STANDARD_CSV,
) -> DataFrame:
    """Union a monthly feed's files for ``months``, skipping missing files, and add a chronological ``month`` index."""
    raw_df = CsvExtracts(spark, csv_dir, dialect=dialect).raw(feed, months)
    return with_month(raw_df).select(ROW_ID, KEY, MONTH, *feed.measures)


def load_activity_panel(
    spark: SparkSession,
    csv_dir: str,
    months: Sequence[int],
    prefix: str = BEHAVIOUR.file_prefix,
    dialect: CsvDialect = STANDARD_CSV,
) -> DataFrame:
    """Load the activity files ``<prefix><month>.csv`` into one panel and parse the last transaction timestamp."""
    panel = load_monthly_panel(
        spark, csv_dir, replace(BEHAVIOUR, file_prefix=prefix), months, dialect
    )
    return panel.withColumn("b6", parse_date_text(F.col("b6")))


def load_profile_snapshots(
    spark: SparkSession, csv_dir: str, quarters: Sequence[int] | None = None
) -> DataFrame:
    """Load the profile files for ``quarters`` (all available by default), leaving free-text columns unchanged."""
    return (
        CsvExtracts(spark, csv_dir)
        .raw(PROFILES, quarters)
        .select(ROW_ID, KEY, FILE_QUARTER, *PROFILES.measures)
    )
