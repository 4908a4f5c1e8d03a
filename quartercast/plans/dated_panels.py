"""Monthly panels of dated transactions, which can span any number of years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.periods import absolute_month_index
from quartercast.operators.records import nan_to_null
from quartercast.operators.timeline import PanelWindows
from quartercast.quarters import MONTHS_PER_HALF_YEAR
from quartercast.sources.tables import StoredTable

PERIOD, YEAR = "period", "year"


class DatedPanel:
    """Monthly totals of ``measures`` per ``key``, partitioned by the calendar year of ``date_col``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        date_col: str,
        measures: Sequence[str],
    ):
        self.table = StoredTable(spark, path, partition_by=YEAR)
        self._key = key
        self._day = date_col
        self._measures = list(measures)

    def merge(self, transactions: DataFrame) -> None:
        """Upsert a batch's totals by key and month, reading only the affected year partitions.

        A batch must contain all transactions for each key and month it covers, so it can be replayed in any order.
        Rows with a null key or date are dropped. Null and NaN values are ignored, and a total without values is 0.
        """
        transaction_date = F.col(self._day)
        merge_keys = [self._key, PERIOD]
        valid_df = nan_to_null(transactions.dropna(subset=[self._key, self._day]))
        by_month = valid_df.groupBy(
            self._key,
            absolute_month_index(transaction_date).alias(PERIOD),
            F.year(transaction_date).alias(YEAR),
        )
        totals = by_month.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in self._measures)
        )
        self.table.merge(
            totals,
            lambda old, new: new.unionByName(old.join(new, merge_keys, "left_anti")),
        )

    def features(self) -> DataFrame:
        """Return every stored month with its one-, two- and three-month changes and rolling six-month sum and mean."""
        windows = PanelWindows(self._key, PERIOD)
        rolling_stats = windows.statistics(
            self._measures, ("sum", "mean"), MONTHS_PER_HALF_YEAR, "_6m"
        )
        return (
            self.table.read()
            .drop(YEAR)
            .withColumns(windows.changes(self._measures) | rolling_stats)
        )
