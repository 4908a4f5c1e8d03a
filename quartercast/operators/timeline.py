"""Compute lag and rolling-window features for every period of a panel."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from quartercast.operators.history import CHANGE_OFFSETS

_AGGREGATES = {
    "sum": F.sum,
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
    "std": F.stddev_samp,
}


class PanelWindows:
    """Window expressions over a panel that already has one row per key and integer period.

    A window partition therefore has at most one row per period. Frames are range-based rather than row-based, so
    they account for gaps. All expressions share the same partitioning and ordering, so Spark sorts only once.
    """

    def __init__(self, key: str, period: str):
        self._ordered = Window.partitionBy(key).orderBy(period)

    def previous(self, column: str) -> Column:
        """Return the value from the key's previous row, regardless of gaps between periods."""
        return F.lag(column).over(self._ordered)

    def step(self, measure: str) -> Column:
        """Return the change from the key's previous row."""
        return F.col(measure) - self.previous(measure)

    def change(self, measure: str, lag: int) -> Column:
        """Return the change from exactly ``lag`` periods earlier, or null if that period is missing."""
        return F.col(measure) - F.max(measure).over(
            self._ordered.rangeBetween(-lag, -lag)
        )

    def changes(self, measures: Sequence[str]) -> dict[str, Column]:
        """Return the one-, two- and three-period change of each measure."""
        return {
            f"{measure}_{suffix}": self.change(measure, lag)
            for suffix, lag in CHANGE_OFFSETS.items()
            for measure in measures
        }

    def periods_present(self, window_size: int) -> Column:
        """Count how many of the last ``window_size`` periods have a row."""
        return (
            F.count("*")
            .over(self._ordered.rangeBetween(1 - window_size, 0))
            .cast("int")
        )

    def statistic(self, measure: str, statistic: str, window_size: int) -> Column:
        """Compute a statistic over the last ``window_size`` periods. With no values, sum is 0 and others are null."""
        value = _AGGREGATES[statistic](measure).over(
            self._ordered.rangeBetween(1 - window_size, 0)
        )
        return F.coalesce(value, F.lit(0)) if statistic == "sum" else value

    def statistics(
        self,
        measures: Sequence[str],
        statistics: Sequence[str],
        window_size: int,
        infix: str = "",
    ) -> dict[str, Column]:
        """Compute each statistic for each measure, named ``<measure><infix>_<statistic>``."""
        return {
            f"{measure}{infix}_{statistic}": self.statistic(
                measure, statistic, window_size
            )
            for measure in measures
            for statistic in statistics
        }
