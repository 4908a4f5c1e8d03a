"""Row-wise statistics over a few values, each given as an SQL expression.

Nulls are ignored. If all values are null, the sum is 0 and the other statistics are null. Each statistic is built
as a single SQL expression, because a wide table needs a hundred of them and every ``Column`` operation is a call
into the JVM.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _sum_sql(values: Sequence[str]) -> str:
    return " + ".join(f"coalesce({value}, 0)" for value in values)


def _count_sql(values: Sequence[str]) -> str:
    return "(" + " + ".join(f"int({value} IS NOT NULL)" for value in values) + ")"


def total(values: Sequence[str]) -> Column:
    """Return the row-wise sum."""
    return F.expr(_sum_sql(values))


def mean(values: Sequence[str]) -> Column:
    """Return the row-wise mean."""
    return F.expr(f"try_divide({_sum_sql(values)}, {_count_sql(values)})")


def maximum(values: Sequence[str]) -> Column:
    """Return the row-wise maximum."""
    return F.expr(f"greatest({', '.join(values)}, NULL)")


def minimum(values: Sequence[str]) -> Column:
    """Return the row-wise minimum."""
    return F.expr(f"least({', '.join(values)}, NULL)")


def sample_std(values: Sequence[str]) -> Column:
    """Return the row-wise sample standard deviation, or null for fewer than two non-null values.

    The variance is computed from pairwise differences, so equal values give exactly 0 and large balances
    lose no precision.
    """
    squared_diffs = [
        f"coalesce(pow({a} - {b}, 2), 0D)" for a, b in combinations(values, 2)
    ]
    count = _count_sql(values)
    return F.expr(
        f"sqrt(try_divide({' + '.join(squared_diffs) or '0D'}, {count} * ({count} - 1)))"
    )


STATISTICS: dict[str, Callable[[Sequence[str]], Column]] = {
    "sum": total,
    "mean": mean,
    "max": maximum,
    "min": minimum,
    "std": sample_std,
}
