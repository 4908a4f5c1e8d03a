"""Time windows that determine the input files for each quarter's feature table."""

from dataclasses import dataclass
from datetime import date

MONTHS_PER_QUARTER = 3
MONTHS_PER_HALF_YEAR = 6


@dataclass(frozen=True)
class QuarterWindow:
    """A quarter and its lookback window.

    ``as_of`` is the first day of the following quarter, ``months`` is the number of monthly files to read
    before that date, and ``labelled`` indicates whether the quarter's labels are available. ``opening`` marks
    the first quarter of the extracts, which has no prior-quarter labels.
    """

    as_of: date
    months: int = MONTHS_PER_HALF_YEAR
    labelled: bool = True
    opening: bool = False

    def __post_init__(self) -> None:
        if self.as_of.day != 1 or self.as_of.month % MONTHS_PER_QUARTER != 1:
            raise ValueError(
                f"as_of must be the first day of a quarter, not {self.as_of}"
            )
        if not 1 <= self.months <= MONTHS_PER_HALF_YEAR:
            raise ValueError(
                f"a window holds 1 to {MONTHS_PER_HALF_YEAR} months, not {self.months}"
            )

    def __str__(self) -> str:
        status = ("labelled" if self.labelled else "unlabelled") + (
            ", opening" if self.opening else ""
        )
        return f"{self.months} months before {self.as_of}, {status}"

    @property
    def file_months(self) -> tuple[int, ...]:
        """Month numbers of the monthly files, most recent first."""
        return tuple(
            (self.as_of.month - 2 - offset) % 12 + 1 for offset in range(self.months)
        )

    @property
    def file_quarter(self) -> int:
        """Quarter number of the quarterly files."""
        return self.file_months[0] // MONTHS_PER_QUARTER

    @property
    def prior_quarter(self) -> int | None:
        """Previous quarter number, regardless of the lookback length, or None for the opening quarter."""
        return None if self.opening else self.previous().file_quarter

    def previous(self) -> "QuarterWindow":
        """Return the window shifted back one quarter, marked as labelled since those labels are available."""
        return QuarterWindow(
            _first_of_month(_month_index(self.as_of) - MONTHS_PER_QUARTER), self.months
        )


def _month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _first_of_month(month_index: int) -> date:
    return date(month_index // 12, month_index % 12 + 1, 1)


def quarters_between(start_date: date, as_of: date) -> tuple[QuarterWindow, ...]:
    """Return one window per quarter from ``start_date`` to ``as_of``. The last quarter is unlabelled.

    Files are numbered by calendar month, so an extract directory can span at most one year.
    """
    start = _month_index(start_date)
    end = _month_index(as_of)
    if end - start > 12:
        raise ValueError("the extracts cannot span more than twelve months")
    return tuple(
        QuarterWindow(
            _first_of_month(month),
            min(month - start, MONTHS_PER_HALF_YEAR),
            labelled=month < end,
            opening=month - start <= MONTHS_PER_QUARTER,
        )
        for month in reversed(range(end, start, -MONTHS_PER_QUARTER))
    )


# Windows for the current year of extracts. The opening quarter has no prior history.
ALL_QUARTERS = quarters_between(date(2019, 7, 1), date(2020, 4, 1))
OPENING, TRAINING, SCORING = ALL_QUARTERS
