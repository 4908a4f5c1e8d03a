"""Data quality checks on the extracts: what the feature build would drop, repair or silently convert to null."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quartercast.functions import banking
from quartercast.functions.dates import (
    is_blank,
    is_unparseable_date,
    midnight,
    parse_date_text,
)
from quartercast.functions.encodings import lookup
from quartercast.operators.history import drop_empty_latest_periods
from quartercast.operators.records import (
    join_aggregates,
    union_by_name,
    get_latest_records,
)
from quartercast.plans.families import cohort_members
from quartercast.quarters import ALL_QUARTERS, TRAINING, QuarterWindow
from quartercast.sources.extracts import Extracts, ParquetExtracts, window_files
from quartercast.sources.feeds import (
    BEHAVIOUR,
    COHORTS,
    CUSTOMER_FEEDS,
    FILE_QUARTER,
    KEY,
    MILESTONES,
    MONTHLY_FEEDS,
    PROFILES,
    ROW_ID,
    Feed,
)

DATE_COLUMNS = {BEHAVIOUR: ("b6",), MILESTONES: banking.MILESTONE_DATES}
DATE_STATUSES = ("missing", "unreadable", "too_early", "too_late", "valid")
CODE_TABLES = {"i1": banking.GENDER_CODES, "i3": banking.TIER_CODES}

ROWS_PER_TASK = 500_000

_FILE_KEY = ("feed_no", "file_no")


def _row_identifiers(df: DataFrame, feed: Feed) -> DataFrame:
    # Rows with the same row_id are exact duplicates, so no other column has to be read to distinguish rows.
    row_id = F.col(ROW_ID) if ROW_ID in feed.columns else F.lit(0)
    file_cols = F.lit(CUSTOMER_FEEDS.index(feed)).alias("feed_no"), F.col(
        feed.period
    ).alias("file_no")
    return df.select(*file_cols, KEY, row_id.alias("line"))


def _count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "rows"}).to_batches()


def _audit_files(row_ids_df: DataFrame, lines_per_task: int) -> DataFrame:
    """Aggregate counts by row ID, then customer, then file, scaling the partition count to the input size.

    Nearly all rows are distinct, so duplicates are pre-aggregated only within an Arrow batch, not a whole task.
    The key is salted so that no stage sends all rows of a pooled customer (a hot key) to one task.
    """
    parallelism = row_ids_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(row_ids_df.count() / lines_per_task))
    total_rows = F.sum("rows").alias("rows")
    customer_counts_df = (
        row_ids_df.mapInArrow(
            _count_duplicates,
            StructType([*row_ids_df.schema, StructField("rows", LongType())]),
        )
        .withColumn("share", F.pmod(F.hash("line"), F.lit(num_partitions)))
        .repartition(num_partitions, KEY, "share")
        .groupBy(*_FILE_KEY, KEY, "share", "line")
        .agg(total_rows)
        .groupBy(*_FILE_KEY, KEY, "share")
        .agg(total_rows, F.count("*").alias("lines"))
        .drop("share")
        .repartition(num_partitions, *_FILE_KEY, KEY)
        .groupBy(*_FILE_KEY, KEY)
        .agg(total_rows, F.sum("lines").alias("lines"))
    )
    has_key = F.col(KEY).isNotNull()
    row_count = F.col("rows")
    return customer_counts_df.groupBy(*_FILE_KEY).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(has_key, 0).otherwise(row_count)).alias("null_keys"),
        F.sum(row_count - F.col("lines")).alias("repeated_rows"),
        F.count(KEY).alias("customers"),
        F.count_if(has_key & (F.col("lines") > 1)).alias("conflicting_customers"),
        F.max(F.when(has_key, row_count).otherwise(0)).alias("max_rows_per_customer"),
    )


def key_audit(
    spark: SparkSession, data_dir: str, lines_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Count null keys, duplicate rows and customers with conflicting rows in every file of every feed."""
    extracts = ParquetExtracts(spark, data_dir)
    audit_df = _audit_files(
        union_by_name(
            _row_identifiers(extracts.raw(feed), feed) for feed in CUSTOMER_FEEDS
        ),
        lines_per_task,
    )
    table_name = F.get(F.lit([feed.name for feed in CUSTOMER_FEEDS]), F.col("feed_no"))
    return audit_df.select(table_name.alias("table_name"), *audit_df.columns[1:])


def build_input_report(extracts: Extracts, window: QuarterWindow) -> DataFrame:
    """Count null keys, duplicate keys and unparseable dates in each input file of a quarter's feature table.

    ``repeated_keys`` counts the rows after each customer's first, whether duplicates or corrections. The files
    containing a customer are tracked in a bitmask, so tasks hold and shuffle one row per customer, not every row.
    """
    extracts = extracts.in_bounded_tasks(window)
    files = [
        (feed, file_no)
        for feed, file_numbers in window_files(window).items()
        for file_no in file_numbers
    ]

    def read_with_file_index(feed: Feed, file_numbers: Sequence[int]) -> DataFrame:
        file_index = lookup(
            F.col(feed.period),
            {file_no: files.index((feed, file_no)) for file_no in file_numbers},
        )
        parse_errors = [
            is_unparseable_date(F.col(name)).cast("int")
            for name in DATE_COLUMNS.get(feed, ())
        ]
        return extracts.raw(feed, file_numbers).select(
            file_index.alias("place"), KEY, sum(parse_errors, F.lit(0)).alias("faults")
        )

    input_df = union_by_name(
        read_with_file_index(*feed_files) for feed_files in window_files(window).items()
    )
    counts_df = input_df.groupBy("place").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(KEY).isNull()).alias("null_keys"),
        F.sum("faults").alias("unreadable_dates"),
    )
    bitmasks_df = (
        input_df.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.expr("bit_or(shiftleft(1L, place)) AS files"))
    )
    customers_per_file = F.array(
        *(
            F.count_if(F.getbit("files", F.lit(file_index)) == 1)
            for file_index in range(len(files))
        )
    )
    customer_counts_df = bitmasks_df.agg(customers_per_file.alias("customers")).select(
        F.posexplode("customers").alias("place", "customers")
    )
    return counts_df.join(customer_counts_df, "place").select(
        F.get(F.lit([feed.name for feed, _ in files]), F.col("place")).alias(
            "table_name"
        ),
        F.get(F.lit([file_no for _, file_no in files]), F.col("place")).alias(
            "file_no"
        ),
        "row_count",
        "null_keys",
        F.expr("row_count - null_keys - customers AS repeated_keys"),
        "unreadable_dates",
    )


def find_unparseable_dates(extracts: Extracts, window: QuarterWindow) -> DataFrame:
    """Return ``table_name, file, column_name, cust_no, text`` for each unparseable date that a feature would use.

    Only cohort members' latest records are checked. For the activity feed, only the latest month is checked.
    """
    members_df = cohort_members(extracts, window)
    activity_df = extracts.keyed(BEHAVIOUR, window.file_months)
    latest_month = drop_empty_latest_periods(
        activity_df, KEY, BEHAVIOUR.period, window.file_months, members_df
    )[0]

    def check_file(feed: Feed, file_no: int) -> DataFrame:
        date_cols = list(DATE_COLUMNS[feed])
        unparseable_exprs = {
            name: F.when(is_unparseable_date(F.col(name)), F.col(name))
            for name in date_cols
        }
        latest_df = get_latest_records(
            extracts.keyed(feed, [file_no]).withColumns(unparseable_exprs),
            [KEY],
            date_cols,
        )
        errors_df = (
            join_aggregates(latest_df, members_df, KEY)
            .unpivot(KEY, date_cols, "column_name", "text")
            .dropna()
        )
        file_cols = F.lit(feed.name).alias("table_name"), F.lit(
            feed.file_name(file_no)
        ).alias("file")
        return errors_df.select(*file_cols, "column_name", KEY, "text")

    return union_by_name(
        [
            check_file(MILESTONES, window.file_quarter),
            check_file(BEHAVIOUR, latest_month),
        ]
    )


def feature_input_report(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Report data quality issues in the landed tables, for review before running a feature build."""
    return build_input_report(ParquetExtracts(spark, data_dir), window)


def date_audit(
    spark: SparkSession, data_dir: str, quarters: Sequence[QuarterWindow] = ALL_QUARTERS
) -> DataFrame:
    """Count milestone dates that are missing, unparseable, too early, too late or valid, by quarter and column."""
    as_of_by_quarter = {
        quarter.file_quarter: midnight(quarter.as_of) for quarter in quarters
    }
    milestones_df = ParquetExtracts(spark, data_dir).keyed(
        MILESTONES, list(as_of_by_quarter)
    )
    date_cols = banking.MILESTONE_DATES
    parsed_df = milestones_df.withColumns(
        {f"{name}_at": parse_date_text(F.col(name)) for name in date_cols}
        | {"as_of": lookup(F.col(FILE_QUARTER), as_of_by_quarter)}
    )

    def classify_date(name: str) -> Column:
        timestamp = F.col(f"{name}_at")
        return (
            F.when(is_blank(F.col(name)), DATE_STATUSES.index("missing"))
            .when(timestamp.isNull(), DATE_STATUSES.index("unreadable"))
            .when(
                timestamp < midnight(banking.EARLIEST_MILESTONE),
                DATE_STATUSES.index("too_early"),
            )
            .when(timestamp > F.col("as_of"), DATE_STATUSES.index("too_late"))
            .otherwise(DATE_STATUSES.index("valid"))
        )

    statuses_df = get_latest_records(
        parsed_df.withColumns({name: classify_date(name) for name in date_cols}),
        [KEY, FILE_QUARTER],
        date_cols,
    )
    count_exprs = [
        F.count_if(F.col("verdict") == code).alias(f"n_{name}")
        for code, name in enumerate(DATE_STATUSES)
    ]
    unpivoted_df = statuses_df.unpivot(
        FILE_QUARTER, list(date_cols), "column_name", "verdict"
    )
    return unpivoted_df.groupBy(FILE_QUARTER, "column_name").agg(*count_exprs)


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw gender and tier value per quarter, with its code (if mapped) and its share of customers."""
    profiles_df = ParquetExtracts(spark, data_dir).keyed(PROFILES)
    counts_df = (
        get_latest_records(profiles_df, [KEY, FILE_QUARTER], list(CODE_TABLES))
        .unpivot(FILE_QUARTER, list(CODE_TABLES), "column_name", "raw_value")
        .groupBy(FILE_QUARTER, "column_name", "raw_value")
        .agg(F.count("*").alias("customers"))
    )
    totals_df = counts_df.groupBy(FILE_QUARTER, "column_name").agg(
        F.sum("customers").alias("everyone")
    )
    code_exprs = {
        name: lookup(F.col("raw_value"), table) for name, table in CODE_TABLES.items()
    }
    return (
        counts_df.filter(F.col("raw_value").isNotNull())
        .join(totals_df, [FILE_QUARTER, "column_name"])
        .select(
            FILE_QUARTER,
            "column_name",
            "raw_value",
            lookup(F.col("column_name"), code_exprs).alias("code"),
            "customers",
            (F.col("customers") / F.col("everyone")).alias("share"),
        )
    )


def cohort_coverage(
    spark: SparkSession, data_dir: str, quarters: Sequence[QuarterWindow] = ALL_QUARTERS
) -> DataFrame:
    """Count covered cohort members, uncovered members and customers outside the cohort, by quarter and feed.

    A monthly feed covers a customer who appears in the quarter's last month. Each customer's feeds are aggregated
    into a bitmask, which takes one shuffle where a join per feed would take six.
    """
    extracts = ParquetExtracts(spark, data_dir)

    def read_feed_keys(feed: Feed) -> DataFrame:
        period_to_quarter = {
            (
                quarter.file_months[0]
                if feed in MONTHLY_FEEDS
                else quarter.file_quarter
            ): quarter.file_quarter
            for quarter in quarters
        }
        return extracts.keyed(feed, list(period_to_quarter)).select(
            lookup(F.col(feed.period), period_to_quarter).alias(FILE_QUARTER),
            KEY,
            F.lit(1 << CUSTOMER_FEEDS.index(feed)).alias("feeds"),
        )

    def is_in_feed(feed: Feed) -> Column:
        return F.getbit("feeds", F.lit(CUSTOMER_FEEDS.index(feed))) == 1

    def aggregate_coverage(feed: Feed) -> Column:
        is_member = is_in_feed(COHORTS)
        is_covered = is_in_feed(feed)
        return F.struct(
            F.lit(feed.name).alias("table_name"),
            F.count_if(is_member).alias("members"),
            F.count_if(is_member & is_covered).alias("covered"),
            F.count_if(is_member & ~is_covered).alias("uncovered"),
            F.count_if(~is_member & is_covered).alias("outside_cohort"),
        )

    quarter_numbers = F.lit([quarter.file_quarter for quarter in quarters])
    all_quarters_df = spark.range(1).select(
        F.explode(quarter_numbers).alias(FILE_QUARTER), F.lit(0).alias("feeds")
    )
    return (
        union_by_name([*map(read_feed_keys, CUSTOMER_FEEDS), all_quarters_df])
        .groupBy(FILE_QUARTER, KEY)
        .agg(F.bit_or("feeds").alias("feeds"))
        .groupBy(FILE_QUARTER)
        .agg(
            F.array(
                *(
                    aggregate_coverage(feed)
                    for feed in CUSTOMER_FEEDS
                    if feed is not COHORTS
                )
            ).alias("coverage")
        )
        .select(FILE_QUARTER, F.inline("coverage"))
    )
