"""Compute panel features as of the latest period.

A panel holds rows by key and period. :func:`pivot_recent_periods` pivots it to one row per key, with a struct of
measures for each period, and resolves duplicates and corrections in the same aggregation. That is the only shuffle.
It uses map-side partial aggregation, so a hot key with a third of all rows costs no more than any other, and every
feature is then a row-wise expression. The result is partitioned by the key, ready for joins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.functions.rowwise import STATISTICS, quoted

# Maps each change feature's name suffix to its lag in periods.
CHANGE_OFFSETS = {"last_two_diff": 1, "start_end_diff": 2, "quarter_diff": 3}
CHANGE_DEPTH = max(CHANGE_OFFSETS.values()) + 1


def _lag_column(lag: int) -> str:
    return f"_back{lag}"


def _lag_field(measure: str, lag: int) -> str:
    return f"{_lag_column(lag)}.{quoted(measure)}"


@dataclass(frozen=True)
class PeriodHistory:
    """A pivoted panel with one row per key present in the latest period. Methods build feature expressions."""

    frame: DataFrame
    key: str

    def at(self, measure: str, lag: int = 0) -> Column:
        """Return the value exactly ``lag`` periods before the latest, or null if that period is missing."""
        return F.expr(_lag_field(measure, lag))

    def change(self, measure: str, lag: int) -> Column:
        """Return the latest value minus the value exactly ``lag`` periods earlier, or null if that is missing."""
        return F.expr(f"{_lag_field(measure, 0)} - {_lag_field(measure, lag)}")

    def statistic(self, measure: str, statistic: str, window_size: int) -> Column:
        """Compute a statistic over the last ``window_size`` periods. Missing periods are not treated as zero."""
        return STATISTICS[statistic](
            [_lag_field(measure, lag) for lag in reversed(range(window_size))]
        )

    def latest(self, measures: Sequence[str]) -> dict[str, Column]:
        """Return the latest value of each measure."""
        return {measure: self.at(measure) for measure in measures}

    def changes(self, measures: Sequence[str]) -> dict[str, Column]:
        """Return the one-, two- and three-period change of each measure."""
        return {
            f"{measure}_{suffix}": self.change(measure, lag)
            for suffix, lag in CHANGE_OFFSETS.items()
            for measure in measures
        }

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

    def step_statistics(
        self,
        measures: Sequence[str],
        statistics: Sequence[str],
        window_size: int,
        infix: str,
        gate: str | None = None,
    ) -> dict[str, Column]:
        """Compute statistics of the differences between successive *observed* periods in the last ``window_size``.

        Missing periods are skipped, but a null value yields a null difference. If ``gate`` names a measure, a
        difference is included only where that measure's difference is non-null.
        """

        def diff_sql(measure: str, lag: int) -> str:
            when_clauses = (
                f"WHEN {_lag_column(i)} IS NOT NULL THEN {_lag_field(measure, i)}"
                for i in range(lag + 1, window_size)
            )
            return f"({_lag_field(measure, lag)} - CASE {' '.join(when_clauses)} END)"

        def masked_diff_sql(measure: str, lag: int) -> str:
            if gate in (None, measure):
                return diff_sql(measure, lag)
            return f"IF({diff_sql(gate, lag)} IS NULL, NULL, {diff_sql(measure, lag)})"

        diffs = {
            measure: [
                masked_diff_sql(measure, lag)
                for lag in reversed(range(window_size - 1))
            ]
            for measure in measures
        }
        return {
            f"{measure}{infix}_{statistic}": STATISTICS[statistic](diffs[measure])
            for measure in measures
            for statistic in statistics
        }

    def select(
        self, features: Mapping[str, Column], order: Sequence[str] | None = None
    ) -> DataFrame:
        """Select the key and the given features, optionally in the column order given by ``order``."""
        # With this many expressions, whole-stage codegen produces a method too large for the JVM to compile. A
        # single no-op higher-order function makes Spark generate many small methods instead.
        first_name, first_expr = next(iter(features.items()))
        feature_exprs = {
            **features,
            first_name: F.transform(F.array(first_expr), lambda value: value)[0],
        }
        return self.frame.withColumns(feature_exprs).select(
            self.key, *(order or features)
        )


def pivot_recent_periods(
    df: DataFrame,
    key: str,
    period: str,
    periods: Sequence[int],
    measures: Sequence[str],
    num_periods: int,
    order: str | None = "row_id",
    members: DataFrame | None = None,
) -> PeriodHistory:
    """Pivot the last ``num_periods`` periods of a panel to one row per key.

    ``periods`` lists consecutive values of the period column, newest first. Rows from other periods are ignored.
    If fewer than ``num_periods`` are listed, the earlier ones are treated as missing. For each key and period, the
    row with the highest ``order`` is kept. If ``order`` is None, the measures are summed, giving 0 if all are null.
    If ``members`` is given, only its keys are kept. They go through the same aggregation, so a stream needs no join.
    """
    recent_periods = list(periods[:num_periods])
    predicates = [
        f"{quoted(period)} = {period_id:d}" for period_id in recent_periods
    ] + ["false"] * (num_periods - len(recent_periods))

    def period_agg_sql(predicate: str) -> str:
        if order is not None:
            return f"max_by(_line, IF({predicate}, {quoted(order)}, NULL))"
        totals = (
            f"coalesce(sum({name}) FILTER (WHERE {predicate}), 0) AS {name}"
            for name in map(quoted, measures)
        )
        return f"IF(bool_or({predicate}), struct({', '.join(totals)}), NULL)"

    recent_df = df.filter(F.col(period).isin(recent_periods)).withColumn(
        "_line", F.struct(*map(quoted, measures))
    )
    lag_exprs = [
        F.expr(f"{period_agg_sql(predicate)} AS {_lag_column(lag)}")
        for lag, predicate in enumerate(predicates)
    ]
    if members is None:
        pivoted_df = recent_df.groupBy(key).agg(*lag_exprs)
    else:
        recent_df = recent_df.unionByName(
            members.select(key, F.lit(True).alias("_member")), allowMissingColumns=True
        )
        pivoted_df = (
            recent_df.groupBy(key)
            .agg(*lag_exprs, F.bool_or("_member").alias("_member"))
            .filter("_member")
        )
    return PeriodHistory(pivoted_df.filter(f"{_lag_column(0)} IS NOT NULL"), key)


def drop_empty_latest_periods(
    df: DataFrame, key: str, period: str, periods: Sequence[int], members: DataFrame
) -> Sequence[int]:
    """Drop the newest ``periods`` until one has a row for a member. If none does, return them all.

    Periods are checked one at a time, so normally only the key column of the newest one is read.
    """
    for index, period_id in enumerate(periods):
        keys_df = df.filter(F.col(period) == period_id).select(key).distinct()
        if not keys_df.join(members, key, "left_semi").isEmpty():
            return periods[index:]
    return periods


def latest_period(df: DataFrame, period: str) -> int | None:
    """Return the latest period in the panel, or None if the panel is empty."""
    return df.agg(F.max(period)).first()[0]


def transaction_features(
    transactions_df: DataFrame,
    key: str,
    period: str,
    measures: Sequence[str],
    window_size: int = 3,
) -> DataFrame:
    """Sum the measures per key and integer period, and build features from the totals as of the latest period.

    Returns one row per key with a transaction in that period: the period, the totals, their one-, two- and
    three-period changes, and their maximum, minimum, mean and standard deviation over ``window_size`` periods.
    """
    max_period = latest_period(transactions_df, period) or 0
    num_periods = max(window_size, CHANGE_DEPTH)
    periods = range(max_period, max_period - num_periods, -1)
    history = pivot_recent_periods(
        transactions_df, key, period, periods, measures, num_periods, order=None
    )
    return history.select(
        {period: F.lit(max_period)}
        | history.latest(measures)
        | history.changes(measures)
        | history.statistics(measures, ("max", "min", "mean", "std"), window_size)
    )
