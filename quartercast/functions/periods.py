"""Month indices that sort correctly across year boundaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_MONTH = 7


def ordered_month(file_month: Column, first_month: int = FIRST_MONTH) -> Column:
    """Number months consecutively from ``first_month``: by default July to December stay 7-12 and January is 13."""
    return F.when(file_month < first_month, file_month + 12).otherwise(file_month)


def absolute_month_index(day: Column) -> Column:
    """Return ``year * 12 + month``, a month index that is consecutive across years."""
    return F.year(day) * 12 + F.month(day)


def calendar_month(month: int) -> int:
    """Convert an ordered month to the calendar month (1-12) used to number files."""
    return (month - 1) % 12 + 1
