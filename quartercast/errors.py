"""Exceptions that callers can handle."""


class QuartercastError(Exception):
    """Base class for this package's exceptions."""


class MissingInputError(QuartercastError):
    """A file, stored table or stored ensemble is missing or incomplete."""


class SchemaError(QuartercastError):
    """An input is missing required columns."""


class SettingsMismatchError(QuartercastError):
    """The stored ensemble was trained with settings that differ from those requested."""


class ReportingYearMismatchError(QuartercastError):
    """A delivery's reporting year does not match the stored panel's."""


class UnparseableDatesError(QuartercastError):
    """A strict build found unparseable date strings. ``counts`` holds the number per feed."""

    def __init__(self, counts: dict[str, int], report_path: str):
        super().__init__(
            f"unreadable dates by feed: {counts}; the lines to repair are listed in {report_path}"
        )
        self.counts = counts
