"""Streaming jobs for the three monthly feeds. Results are independent of batch boundaries and arrival order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quartercast.functions.banking import flow_measures
from quartercast.operators.records import union_by_name, get_latest_records
from quartercast.plans.families import DEPOSIT_MEASURES, asset_family
from quartercast.plans.panels import MONTH, PANEL_KEY, with_month
from quartercast.quarters import SCORING, QuarterWindow
from quartercast.sources.extracts import clean_keyed_rows
from quartercast.sources.feeds import FILE_MONTH, KEY, RECEIVED_AT, ROW_ID
from quartercast.sources.keyed_tables import KeyedTable
from quartercast.sources.tables import StoredTable
from quartercast.streaming.job import StreamJob, read_landing_stream
from quartercast.streaming.revisions import (
    RetractableTotals,
    decompose_double,
    revisions,
    state_buckets,
    sum_decomposed,
)


class DepositUpsert(StreamJob):
    """Upsert the latest deposit row per customer and month. Rows with a null customer key go to ``null_keys``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/result", PANEL_KEY, partition_by=MONTH
        )

    def sinks(self, deposits: DataFrame) -> Mapping[str, DataStreamWriter]:
        latest_deposits = get_latest_records(
            with_month(clean_keyed_rows(deposits)),
            PANEL_KEY,
            [ROW_ID, *DEPOSIT_MEASURES, RECEIVED_AT],
        )
        null_key_writer = deposits.filter(F.col(KEY).isNull()).writeStream.format(
            "parquet"
        )
        return {
            "result": self._table.sink(latest_deposits),
            "null_keys": null_key_writer.option("path", f"{self.folder}/null_keys"),
        }

    def result(self) -> DataFrame:
        return self._table.read()


class AssetFeatureUpdates(StreamJob):
    """Maintain the 37 balance features for a quarter's ``members``, as of the quarter's last month.

    Runs the batch feature code on a stream. The state holds each customer's latest balances for four months,
    and features are recomputed from it, so a superseded value affects no aggregate, not even a maximum.
    The cohort is persisted on the first run and loaded into state once, so later batches need not read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        members: DataFrame,
        window: QuarterWindow = SCORING,
    ):
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/result", [KEY])
        self._members = members
        self._months = window.file_months

    def sinks(self, balances: DataFrame) -> Mapping[str, DataStreamWriter]:
        cohort_table = StoredTable(self.spark, f"{self.folder}/members")
        if not cohort_table.exists():
            cohort_table.replace(self._members)
        members = read_landing_stream(
            self.spark,
            f"{cohort_table.path}/{cohort_table.folders()[0]}",
            self._members.schema,
        )
        return {
            "result": self._table.sink(
                asset_family(clean_keyed_rows(balances), self._months, members)
            )
        }

    def result(self) -> DataFrame:
        return self._table.read()


class BehaviourTotals(StreamJob):
    """Maintain bank-wide monthly totals of customers, logins and money flows, retracting superseded values."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        group_cols = [MONTH, *(f"{flow}_scale" for flow in flow_measures())]
        self._totals = RetractableTotals(
            spark, folder, group_cols, self._amounts, self._by_month
        )

    @staticmethod
    def _amounts(df: DataFrame) -> DataFrame:
        logins = F.zeroifnull("b1")
        amounts = {
            "customers": F.lit(1),
            "active_customers": (logins > 0).cast("int"),
            "logins": logins,
        }
        for flow in flow_measures():
            amounts[f"{flow}_scale"], amounts[flow] = decompose_double(F.col(flow))
        return df.withColumns(amounts).select(MONTH, *amounts)

    @staticmethod
    def _by_month(totals: DataFrame) -> DataFrame:
        counts = [
            F.sum(name).alias(name)
            for name in ("customers", "active_customers", "logins")
        ]
        flows = [
            sum_decomposed(f"{flow}_scale", flow).alias(flow)
            for flow in flow_measures()
        ]
        return totals.groupBy(MONTH).agg(*counts, *flows)

    def sinks(self, activity: DataFrame) -> Mapping[str, DataStreamWriter]:
        flows = flow_measures()
        records = (
            with_month(clean_keyed_rows(activity))
            .withColumns(flows)
            .select(*PANEL_KEY, ROW_ID, "b1", *flows)
        )
        return {
            "result": self._totals.sink(
                revisions(
                    records, PANEL_KEY, [], state_buckets(self.spark, self.folder)
                )
            )
        }

    def result(self) -> DataFrame:
        return self._totals.result.read()


class DeliveryCounts(StreamJob):
    """Count a monthly feed's distinct rows, duplicates and null keys by arrival date and file month."""

    _GROUP = ("received_day", FILE_MONTH)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/result", self._GROUP)

    def sinks(self, feed: DataFrame) -> Mapping[str, DataStreamWriter]:
        received_day = F.col(RECEIVED_AT).cast("date").alias("received_day")
        rows = feed.select(
            received_day, FILE_MONTH, ROW_ID, F.col(KEY).isNull().alias("has_null_key")
        )
        distinct_rows = rows.dropDuplicates([ROW_ID])
        # Union the deduplicated rows (with row_id) and all rows (without it) so one aggregation can count both.
        counts = (
            union_by_name([distinct_rows, rows.select(*self._GROUP)])
            .groupBy(*self._GROUP)
            .agg(
                F.count(ROW_ID).alias("line_count"),
                (F.count_if(F.col(ROW_ID).isNull()) - F.count(ROW_ID)).alias(
                    "repeated_rows"
                ),
                F.count_if("has_null_key").alias("null_keys"),
            )
        )
        return {"result": self._table.sink(counts)}

    def result(self) -> DataFrame:
        return self._table.read()


class MonthCompletion(StreamJob):
    """Track the customer-months present in every feed, with the arrival times of the first and last feed.

    The feeds are unioned and aggregated rather than joined: a stream-stream join would buffer every row of a
    pooled customer (a hot key) and fan them out, whereas the aggregation keeps one timestamp per feed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/result", PANEL_KEY, partition_by=MONTH
        )

    def sinks(self, *feeds: DataFrame) -> Mapping[str, DataStreamWriter]:
        arrival_cols = [f"arrival{i}" for i in range(len(feeds))]
        arrivals = union_by_name(
            with_month(clean_keyed_rows(feed)).select(
                *PANEL_KEY, F.col(RECEIVED_AT).alias(name)
            )
            for feed, name in zip(feeds, arrival_cols, strict=True)
        )
        complete_months = (
            arrivals.groupBy(*PANEL_KEY)
            .agg(*(F.min(name).alias(name) for name in arrival_cols))
            .dropna()
        )
        arrival_bounds = F.least(*arrival_cols).alias("first_at"), F.greatest(
            *arrival_cols
        ).alias("ready_at")
        return {
            "result": self._table.sink(
                complete_months.select(*PANEL_KEY, *arrival_bounds)
            )
        }

    def result(self) -> DataFrame:
        return self._table.read()
