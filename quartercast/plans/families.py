"""The five feature families. Each aggregates one feed to one row per customer.

The ``*_family`` and ``build_*_features`` functions take a feed's keyed rows, including duplicates and corrections.
The other ``*_features`` functions run one of them on a directory of landed tables, for a quarter's cohort.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions import banking
from quartercast.functions.dates import (
    midnight,
    null_outside,
    parse_date_text,
    whole_days_before,
)
from quartercast.operators.history import (
    CHANGE_DEPTH,
    CHANGE_OFFSETS,
    drop_empty_latest_periods,
    pivot_recent_periods,
)
from quartercast.operators.records import (
    join_aggregates,
    require_columns,
    get_latest_records,
)
from quartercast.quarters import (
    MONTHS_PER_HALF_YEAR,
    MONTHS_PER_QUARTER,
    TRAINING,
    QuarterWindow,
)
from quartercast.sources.extracts import Extracts, ParquetExtracts
from quartercast.sources.feeds import (
    ASSETS,
    BEHAVIOUR,
    COHORTS,
    DEPOSITS,
    FILE_MONTH,
    KEY,
    MILESTONES,
    PROFILES,
    Feed,
)

MonthlyFamily = Callable[[DataFrame, Sequence[int]], DataFrame]

BALANCES = ("assets", "x7", "liquid")
DEPOSIT_MEASURES = ("c1", "c2")
ACTIVITY = ("gross_flow", "b1", "b2", "b4", "net_inflow")
ACTIVITY_SNAPSHOT = ("b1", "b2", "b3", "b4", "b5", "b7", "gross_flow", "net_inflow")

LEVEL_STATISTICS = ("max", "min", "mean", "std")
STEP_STATISTICS = ("mean", "max", "min", "std")
QUARTER_STATISTICS = ("sum", "mean")
HALF_YEAR_STATISTICS = ("sum", "mean", "max", "min", "std")

ASSET_FEATURES = (
    *BALANCES,
    "debt_ratio",
    *(
        f"{measure}_{suffix}"
        for suffix in (
            "last_two_diff",
            "start_end_diff",
            *LEVEL_STATISTICS,
            "quarter_diff",
        )
        for measure in BALANCES
    ),
    *(
        f"{measure}_consist_diff_{statistic}"
        for measure in BALANCES
        for statistic in STEP_STATISTICS
    ),
)
DEPOSIT_FEATURES = (
    *DEPOSIT_MEASURES,
    *(
        f"{measure}_{suffix}"
        for suffix in CHANGE_OFFSETS
        for measure in DEPOSIT_MEASURES
    ),
)
BEHAVIOUR_FEATURES = (
    "b6",
    "b7_q_diff",
    *ACTIVITY_SNAPSHOT,
    *(
        f"{measure}_{statistic}"
        for measure in ACTIVITY
        for statistic in QUARTER_STATISTICS
    ),
    *(
        f"{measure}_6m_{statistic}"
        for measure in ACTIVITY
        for statistic in HALF_YEAR_STATISTICS
    ),
    "ctr",
)
MILESTONE_AMOUNTS = ("e15", "e17")
MILESTONE_FEATURES = (
    *MILESTONE_AMOUNTS,
    *(f"{name}_diff" for name in banking.MILESTONE_DATES),
)
PROFILE_FEATURES = ("i1", "i2", "i3", "i6", "i16", "i18", "i20")


def asset_family(
    lines: DataFrame, months: Sequence[int], members: DataFrame | None = None
) -> DataFrame:
    """Build 37 balance features for customers present in the first of ``months`` (ordered newest first).

    Month-over-month changes are included only where the change in liquid assets is non-null, so the statistics
    for all three balances cover the same months. If ``members`` is given, only those customers are returned.
    """
    balances = lines.withColumns(banking.balance_measures())
    history = pivot_recent_periods(
        balances, KEY, FILE_MONTH, months, BALANCES, CHANGE_DEPTH, members=members
    )
    return history.select(
        history.latest(BALANCES)
        | {"debt_ratio": banking.debt_ratio(history.at("x7"), history.at("assets"))}
        | history.changes(BALANCES)
        | history.statistics(BALANCES, LEVEL_STATISTICS, MONTHS_PER_QUARTER)
        | history.step_statistics(
            BALANCES,
            STEP_STATISTICS,
            MONTHS_PER_QUARTER,
            "_consist_diff",
            gate="liquid",
        ),
        order=ASSET_FEATURES,
    )


def deposit_family(lines: DataFrame, months: Sequence[int]) -> DataFrame:
    """Build 8 deposit features for customers present in the first of ``months`` (ordered newest first)."""
    history = pivot_recent_periods(
        lines, KEY, FILE_MONTH, months, DEPOSIT_MEASURES, CHANGE_DEPTH
    )
    return history.select(
        history.latest(DEPOSIT_MEASURES) | history.changes(DEPOSIT_MEASURES)
    )


def deposit_statistics_family(lines: DataFrame, months: Sequence[int]) -> DataFrame:
    """Compute three- and six-month deposit statistics. They are not part of the feature table."""
    history = pivot_recent_periods(
        lines, KEY, FILE_MONTH, months, DEPOSIT_MEASURES, MONTHS_PER_HALF_YEAR
    )
    return history.select(
        history.statistics(DEPOSIT_MEASURES, LEVEL_STATISTICS, MONTHS_PER_QUARTER)
        | history.statistics(
            DEPOSIT_MEASURES, LEVEL_STATISTICS, MONTHS_PER_HALF_YEAR, "_6m"
        )
    )


def behaviour_family(lines: DataFrame, months: Sequence[int], as_of: date) -> DataFrame:
    """Build 46 activity features for customers present in the first of ``months`` (ordered newest first)."""
    activity = lines.withColumns(
        banking.flow_measures() | {"b6": parse_date_text(F.col("b6"))}
    )
    history = pivot_recent_periods(
        activity,
        KEY,
        FILE_MONTH,
        months,
        ("b6", *ACTIVITY_SNAPSHOT),
        MONTHS_PER_HALF_YEAR,
    )
    logins = history.statistic("b1", "sum", MONTHS_PER_QUARTER)
    return history.select(
        history.latest(ACTIVITY_SNAPSHOT)
        | history.statistics(ACTIVITY, QUARTER_STATISTICS, MONTHS_PER_QUARTER)
        | history.statistics(
            ACTIVITY, HALF_YEAR_STATISTICS, MONTHS_PER_HALF_YEAR, "_6m"
        )
        | {
            "b6": whole_days_before(history.at("b6"), midnight(as_of)),
            "b7_q_diff": history.change("b7", MONTHS_PER_QUARTER),
            "ctr": banking.actions_per_login(history.at("b7"), logins),
        },
        order=BEHAVIOUR_FEATURES,
    )


def build_milestone_features(
    lines: DataFrame, as_of: date, strict: bool = False
) -> DataFrame:
    """Return two amounts and the days since each of nine milestones, from one quarter's rows.

    Dates outside the valid range become null. So do unparseable date strings, unless ``strict`` is set, which
    fails the job if a customer's latest record has one. Superseded records never cause a failure.
    """
    require_columns(lines.columns, MILESTONES.required, MILESTONES.name)
    date_cols = banking.MILESTONE_DATES
    parsed_dates = {name: parse_date_text(F.col(name), strict) for name in date_cols}
    if strict:
        milestones = get_latest_records(
            lines, [KEY], [*MILESTONE_AMOUNTS, *date_cols]
        ).withColumns(parsed_dates)
    else:
        # Timestamps are fixed-width, so parsing first allows a hash aggregate; strings need a sort aggregate.
        milestones = get_latest_records(
            lines.withColumns(parsed_dates), [KEY], [*MILESTONE_AMOUNTS, *date_cols]
        )
    earliest = midnight(banking.EARLIEST_MILESTONE)
    latest = midnight(as_of)
    recency_cols = {
        f"{name}_diff": whole_days_before(
            null_outside(F.col(name), earliest, latest), latest
        )
        for name in date_cols
    }
    return milestones.withColumns(recency_cols).select(KEY, *MILESTONE_FEATURES)


def build_profile_features(
    lines: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode gender, age band and tier from one quarter's rows, passing through four flags and ``extra_cols``."""
    require_columns(lines.columns, PROFILE_FEATURES, PROFILES.name)
    return get_latest_records(
        lines.withColumns(banking.profile_codes()),
        [KEY],
        [*PROFILE_FEATURES, *extra_cols],
    )


def cohort_members(extracts: Extracts, window: QuarterWindow) -> DataFrame:
    """Return the distinct customers in the quarter's cohort."""
    return extracts.keyed(COHORTS, [window.file_quarter]).select(KEY).distinct()


def at_latest_month(
    extracts: Extracts,
    feed: Feed,
    family: MonthlyFamily,
    window: QuarterWindow,
    members: DataFrame,
) -> DataFrame:
    """Compute a monthly family as of the window's latest month in which the feed has rows for any of ``members``."""
    feed_df = extracts.keyed(feed, window.file_months)
    return family(
        feed_df,
        drop_empty_latest_periods(
            feed_df, KEY, FILE_MONTH, window.file_months, members
        ),
    )


def _build_cohort_features(
    extracts: Extracts, feed: Feed, family: MonthlyFamily, window: QuarterWindow
) -> DataFrame:
    members = cohort_members(extracts, window)
    # Aggregate before joining to avoid skew from pooled customer numbers, which have many rows.
    return join_aggregates(
        at_latest_month(extracts, feed, family, window, members), members, KEY
    )


def asset_features(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Return each cohort member's assets, debt and debt ratio, with balance changes and quarterly statistics."""
    return _build_cohort_features(
        ParquetExtracts(spark, data_dir), ASSETS, asset_family, window
    )


def deposit_features(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Return each cohort member's latest deposits and their changes over one, two and three months."""
    return _build_cohort_features(
        ParquetExtracts(spark, data_dir), DEPOSITS, deposit_family, window
    )


def deposit_window_stats(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Return each cohort member's three- and six-month deposit statistics."""
    return _build_cohort_features(
        ParquetExtracts(spark, data_dir), DEPOSITS, deposit_statistics_family, window
    )


def behaviour_features(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Return each cohort member's cash flows, logins, transaction recency and actions per login."""
    family = partial(behaviour_family, as_of=window.as_of)
    return _build_cohort_features(
        ParquetExtracts(spark, data_dir), BEHAVIOUR, family, window
    )


def milestone_features(
    spark: SparkSession,
    data_dir: str,
    window: QuarterWindow = TRAINING,
    strict: bool = False,
) -> DataFrame:
    """Return each cohort member's largest transfers and days since each milestone.

    If ``strict`` is set, unparseable date strings fail the job instead of becoming null.
    """
    extracts = ParquetExtracts(spark, data_dir)
    features = build_milestone_features(
        extracts.keyed(MILESTONES, [window.file_quarter]), window.as_of, strict
    )
    return join_aggregates(features, cohort_members(extracts, window), KEY)


def profile_features(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Return each cohort member's encoded gender, age band and tier, plus four flags."""
    extracts = ParquetExtracts(spark, data_dir)
    features = build_profile_features(extracts.keyed(PROFILES, [window.file_quarter]))
    return join_aggregates(features, cohort_members(extracts, window), KEY)
