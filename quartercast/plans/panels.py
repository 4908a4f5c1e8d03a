"""Panel views of the monthly feeds across all customers and months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions import banking
from quartercast.functions.dates import midnight, parse_date_text, whole_days_before
from quartercast.functions.encodings import lookup
from quartercast.functions.periods import calendar_month, ordered_month
from quartercast.operators.history import latest_period, transaction_features
from quartercast.operators.records import (
    nan_to_null,
    outer_join_latest_records,
    get_latest_records,
)
from quartercast.operators.timeline import PanelWindows
from quartercast.plans.families import (
    BALANCES,
    DEPOSIT_MEASURES,
    HALF_YEAR_STATISTICS,
    QUARTER_STATISTICS,
)
from quartercast.quarters import (
    ALL_QUARTERS,
    MONTHS_PER_HALF_YEAR,
    MONTHS_PER_QUARTER,
    QuarterWindow,
)
from quartercast.sources.extracts import Extracts, ParquetExtracts
from quartercast.sources.feeds import (
    ASSETS,
    BEHAVIOUR,
    DEPOSITS,
    FILE_MONTH,
    KEY,
    ROW_ID,
)
from quartercast.sources.scratch import create_scratch_folder
from quartercast.sources.tables import StoredTable

MONTH = "month"
PANEL_KEY = [KEY, MONTH]


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month``, a sequential index derived from the file month that keeps increasing across the year boundary."""
    return df.withColumn(MONTH, ordered_month(F.col(FILE_MONTH)))


def _load_balances(extracts: Extracts) -> DataFrame:
    return with_month(extracts.keyed(ASSETS)).withColumns(banking.balance_measures())


def _load_activity(extracts: Extracts) -> DataFrame:
    return with_month(extracts.keyed(BEHAVIOUR)).withColumns(banking.flow_measures())


def latest_snapshot(
    spark: SparkSession, data_dir: str, month: int | None = None
) -> DataFrame:
    """Return balances and debt ratio for each customer present in ``month``, which defaults to the latest month."""
    balances_df = _load_balances(ParquetExtracts(spark, data_dir))
    month = latest_period(balances_df, MONTH) if month is None else month
    if month is not None:
        balances_df = balances_df.filter(F.col(FILE_MONTH) == calendar_month(month))
    snapshot_df = get_latest_records(balances_df, PANEL_KEY, ["assets", "liquid", "x7"])
    return snapshot_df.withColumn(
        "debt_ratio", banking.debt_ratio(F.col("x7"), F.col("assets"))
    )


def last_row_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest activity record, nulls included, and its lag behind the panel's latest month."""
    df = with_month(ParquetExtracts(spark, data_dir).keyed(BEHAVIOUR))
    measures = BEHAVIOUR.measures
    latest_df = (
        df.groupBy(KEY)
        .agg(F.max(F.struct(MONTH, ROW_ID, *measures)).alias("last"))
        .select(KEY, "last.*")
    )
    months_behind = df.agg(F.max(MONTH)).scalar() - F.col(MONTH)
    return latest_df.select(
        KEY, MONTH, months_behind.alias("months_behind"), ROW_ID, *measures
    )


def monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits and their one-, two- and three-month changes for each customer and month."""
    deposits_df = with_month(ParquetExtracts(spark, data_dir).keyed(DEPOSITS))
    panel_df = get_latest_records(deposits_df, PANEL_KEY, DEPOSIT_MEASURES)
    return panel_df.withColumns(PanelWindows(KEY, MONTH).changes(DEPOSIT_MEASURES))


def step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each balance since the customer's previous observed month, regardless of gaps."""
    panel_df = get_latest_records(
        _load_balances(ParquetExtracts(spark, data_dir)), PANEL_KEY, BALANCES
    )
    windows = PanelWindows(KEY, MONTH)
    change_cols = [
        windows.step(measure).alias(f"{measure}_change") for measure in BALANCES
    ]
    return panel_df.select(
        *PANEL_KEY, windows.previous(MONTH).alias("prev_month"), *change_cols
    )


def rolling_behaviour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling three- and six-month statistics of gross flow and logins for each customer and month."""
    measures = ("gross_flow", "b1")
    panel_df = get_latest_records(
        _load_activity(ParquetExtracts(spark, data_dir)), PANEL_KEY, measures
    )
    windows = PanelWindows(KEY, MONTH)
    return panel_df.withColumns(
        {"months_present": windows.periods_present(MONTHS_PER_HALF_YEAR)}
        | windows.statistics(measures, QUARTER_STATISTICS, MONTHS_PER_QUARTER)
        | windows.statistics(
            measures, HALF_YEAR_STATISTICS, MONTHS_PER_HALF_YEAR, "_6m"
        )
    ).drop(*measures)


def quarter_activity(
    spark: SparkSession,
    data_dir: str,
    quarters: tuple[QuarterWindow, ...] = ALL_QUARTERS,
) -> DataFrame:
    """Return transaction recency, quarterly change in actions and actions per login as of each quarter end."""
    activity_df = _load_activity(ParquetExtracts(spark, data_dir))
    activity_df = activity_df.withColumn(
        "last_transaction", parse_date_text(F.col("b6"))
    )
    panel_df = get_latest_records(
        activity_df, [*PANEL_KEY, FILE_MONTH], ["last_transaction", "b1", "b7"]
    )
    windows = PanelWindows(KEY, MONTH)
    as_of = lookup(
        F.col(FILE_MONTH),
        {quarter.file_months[0]: midnight(quarter.as_of) for quarter in quarters},
    )
    monthly_df = panel_df.withColumns(
        {
            "b7_q_diff": windows.change("b7", MONTHS_PER_QUARTER),
            "b1_sum": windows.statistic("b1", "sum", MONTHS_PER_QUARTER),
        }
    )
    return monthly_df.filter(as_of.isNotNull()).select(
        *PANEL_KEY,
        "last_transaction",
        whole_days_before(F.col("last_transaction"), as_of).alias("recency_days"),
        "b7",
        "b7_q_diff",
        "b1_sum",
        banking.actions_per_login(F.col("b7"), F.col("b1_sum")).alias("ctr"),
    )


def store_monthly_view(extracts: Extracts, path: str) -> StoredTable:
    """Outer join balances, deposits and activity, and write one row per customer and month, partitioned by month."""
    id_cols = [*PANEL_KEY, ROW_ID]
    feeds = {
        "assets": _load_balances(extracts).select(*id_cols, "assets", "liquid", "x7"),
        "deposits": with_month(extracts.keyed(DEPOSITS)).select(
            *id_cols, *DEPOSIT_MEASURES
        ),
        "behaviour": _load_activity(extracts).select(
            *id_cols, "b1", "gross_flow", "net_inflow"
        ),
    }
    view = StoredTable(extracts.spark, path, partition_by=MONTH)
    view.replace(outer_join_latest_records(feeds, PANEL_KEY))
    return view


def monthly_customer_view(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Join the three monthly feeds, write the result to ``path`` or a scratch directory, and return it."""
    path = path or create_scratch_folder(spark, "monthly-view").path
    return store_monthly_view(ParquetExtracts(spark, data_dir), path).read()


def order_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute panel features for yearly customer spend in the orders table, using a string customer key."""
    orders_df = (
        ParquetExtracts(spark, data_dir)
        .table("orders")
        .dropna(subset=["o_custkey", "o_orderdate"])
    )
    spend_df = orders_df.select(
        F.col("o_custkey").cast("string").alias("customer_key"),
        F.year("o_orderdate").alias("period"),
        F.col("o_totalprice").alias("spend"),
    )
    return transaction_features(
        nan_to_null(spend_df), "customer_key", "period", ["spend"]
    )
