"""Incrementally update stored tables with new months, late-arriving records and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.concurrency import run_concurrently
from quartercast.errors import ReportingYearMismatchError
from quartercast.operators.records import get_latest_records
from quartercast.plans.families import DEPOSIT_FEATURES, deposit_family
from quartercast.plans.panels import MONTH, PANEL_KEY, with_month
from quartercast.quarters import QuarterWindow
from quartercast.sources.extracts import clean_keyed_rows
from quartercast.sources.feeds import FILE_MONTH, KEY, ROW_ID, Feed
from quartercast.sources.keyed_tables import KeyedTable
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import StoredTable

STATUS = "status"
REVISION = "revision"
MOST_BROADCAST_CUSTOMERS = 2_000_000


class StoredPanel:
    """One reporting year of a monthly feed, with the latest record per customer and month, partitioned by month.

    Records with a null customer key are deduplicated and stored in a separate table.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        self.current = StoredTable(spark, f"{folder}/current", partition_by=MONTH)
        self.set_aside = StoredTable(spark, f"{folder}/null_keys", partition_by=MONTH)
        self._values = [ROW_ID, *feed.measures]

    def merge(self, batch_df: DataFrame, year: int) -> None:
        """Upsert a batch. An incoming record replaces the entire stored row only if its ``row_id`` is greater.

        Only the month partitions in the batch are read and rewritten. The merge is idempotent and independent of
        batch order, so an interrupted merge can safely be retried.

        Files are numbered by month only, so ``year`` identifies the reporting year, which starts in July of that year.
        A batch from a different reporting year is rejected because it would overwrite the same months in this panel.
        """
        if (stored_year := self.current.notes().get("year", year)) != year:
            raise ReportingYearMismatchError(
                f"the panel in {self.current.path} holds the year {stored_year}, not {year}"
            )
        records_df = with_month(batch_df).select(*PANEL_KEY, *self._values)

        def merge_latest_records(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return get_latest_records(
                existing_df.unionByName(incoming_df), PANEL_KEY, self._values
            )

        def union_and_deduplicate(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return existing_df.unionByName(incoming_df).dropDuplicates([ROW_ID])

        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self.current.merge(
                    clean_keyed_rows(records_df), merge_latest_records, year=year
                ),
                lambda: self.set_aside.merge(
                    records_df.filter(F.col(KEY).isNull()), union_and_deduplicate
                ),
            ],
        )


class StoredDepositFeatures:
    """Deposit features as of a quarter's last month, with incremental refresh by customer.

    A refresh upserts only the rows whose values changed. Each row records the revision that last modified it.
    """

    def __init__(
        self, spark: SparkSession, path: str, window: QuarterWindow, members: DataFrame
    ):
        self.table = KeyedTable(spark, path, [KEY])
        self._months = window.file_months
        self._members = members

    def _features(self, deposits_df: DataFrame, members: DataFrame) -> DataFrame:
        return deposit_family(clean_keyed_rows(deposits_df), self._months).join(
            members, KEY, "left_semi"
        )

    def build(self, deposits_df: DataFrame) -> None:
        """Compute features for all members from the deposit records and overwrite the table."""
        features_df = self._features(deposits_df, self._members)
        self.table.stored.replace(
            features_df.withColumns({STATUS: F.lit("inserted"), REVISION: F.lit(0)}),
            revision=0,
        )

    def changes(self, deposits_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return new or changed feature rows for the customers in ``batch_df``, recomputed from all of ``deposits_df``.

        Up to ``MOST_BROADCAST_CUSTOMERS`` affected keys are broadcast to filter the scans before any shuffle.
        Above that threshold, the join runs after the aggregation to avoid skew from pooled accounts.
        """
        in_window_df = clean_keyed_rows(batch_df).filter(
            F.col(FILE_MONTH).isin(*self._months)
        )
        affected_keys_df = materialize(in_window_df.select(KEY).distinct())
        if affected_keys_df.count() <= MOST_BROADCAST_CUSTOMERS:
            affected_keys_df = F.broadcast(affected_keys_df)
            deposits_df = deposits_df.join(affected_keys_df, KEY, "left_semi")
        features_df = self._features(
            deposits_df, self._members.join(affected_keys_df, KEY, "left_semi")
        )
        values = F.struct(*DEPOSIT_FEATURES)
        old_values = F.col("old")
        joined_df = features_df.join(
            self.table.read(affected_keys_df).select(KEY, values.alias("old")),
            KEY,
            "left",
        )
        status = F.when(old_values.isNull(), "inserted").otherwise("updated")
        return joined_df.filter(~old_values.eqNullSafe(values)).select(
            *features_df.columns, status.alias(STATUS)
        )

    def refresh(self, deposits_df: DataFrame, batch_df: DataFrame) -> None:
        """Upsert the rows returned by :meth:`changes`. No rows are written if nothing changed."""
        if not self.table.stored.exists():
            self.build(deposits_df)
            return
        changes_df = materialize(self.changes(deposits_df, batch_df))
        revision = self.table.stored.notes()[REVISION] + 1
        if changes_df.isEmpty():
            self.table.stored.annotate(revision=revision)
        else:
            self.table.upsert(
                changes_df.withColumn(REVISION, F.lit(revision)), revision=revision
            )

    def read(self) -> DataFrame:
        """Return the features with each row's ``status`` in the latest revision: inserted, updated or unchanged."""
        features_df = self.table.read()
        is_latest_revision = F.col(REVISION) == self.table.stored.notes()[REVISION]
        status = F.when(is_latest_revision, F.col(STATUS)).otherwise("unchanged")
        return features_df.select(KEY, *DEPOSIT_FEATURES, status.alias(STATUS))
