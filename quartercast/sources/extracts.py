"""Common interface for reading the bank's extracts from raw CSV files or landed Parquet tables."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import replace
from functools import partial
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.concurrency import run_concurrently
from quartercast.functions.rowwise import quoted
from quartercast.operators.records import nan_to_null, require_columns, union_by_name
from quartercast.quarters import QuarterWindow
from quartercast.session import clone_session
from quartercast.sources.csv_files import (
    STANDARD_CSV,
    CsvDialect,
    read_period_files,
    with_inferred_types,
    write_period_files,
)
from quartercast.sources.feeds import (
    CUSTOMER_FEEDS,
    FILE_MONTH,
    KEY,
    MONTHLY_FEEDS,
    QUARTER_LABELS,
    Feed,
)
from quartercast.sources.files import FileSystem
from quartercast.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

ROWS_PER_TASK = 1_000_000
# During a sort, rows expand to roughly 30 times their Parquet size.
BYTES_PER_SPLIT = 8 * 2**20
SHUFFLED_BYTES_PER_TASK = 16 * 2**20

Reader = Callable[[SparkSession], DataFrame]


def window_files(window: QuarterWindow) -> dict[Feed, tuple[int, ...]]:
    """Map each feed to the periods (month or quarter numbers) needed for a quarter's feature table."""
    periods_by_feed = {
        feed: window.file_months if feed in MONTHLY_FEEDS else (window.file_quarter,)
        for feed in CUSTOMER_FEEDS
    }
    label_quarter = window.file_quarter if window.labelled else None
    periods_by_feed[QUARTER_LABELS] = tuple(
        quarter for quarter in (label_quarter, window.prior_quarter) if quarter
    )
    return {feed: periods for feed, periods in periods_by_feed.items() if periods}


def clean_keyed_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer key and replace NaN with null."""
    return nan_to_null(df.filter(F.col(KEY).isNotNull()))


class Extracts(ABC):
    """Base class for feed data sources."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def raw(self, feed: Feed, periods: Sequence[int] | None = None) -> DataFrame:
        """Read a feed's raw rows for the given periods, or for all periods by default."""

    def keyed(self, feed: Feed, periods: Sequence[int] | None = None) -> DataFrame:
        """Read rows with a non-null customer key, replacing NaN with null. Duplicates and corrections are kept."""
        return clean_keyed_rows(self.raw(feed, periods))

    @contextmanager
    def parsed(self, window: QuarterWindow) -> Iterator["Extracts"]:
        """Yield the window's extracts in a format that is cheap to reread, valid until the context exits."""
        yield self

    def in_bounded_tasks(self, *windows: QuarterWindow) -> "Extracts":
        """Return these extracts with scan and shuffle parallelism scaled to the windows' row count.

        By default Spark creates one input split per core and uses a fixed shuffle partition count, so the data
        sorted per task grows with the input. Repartitioning instead would cause skew by sending all rows of a
        pooled customer to one task.
        """
        inputs = (
            feed_periods
            for window in windows
            for feed_periods in window_files(window).items()
        )
        num_tasks = math.ceil(
            union_by_name(self.raw(*args).select() for args in inputs).count()
            / ROWS_PER_TASK
        )
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if num_tasks <= min(
            shuffle_partitions, self.spark.sparkContext.defaultParallelism
        ):
            return self
        settings = {
            "spark.sql.shuffle.partitions": max(num_tasks, shuffle_partitions),
            "spark.sql.files.maxPartitionBytes": BYTES_PER_SPLIT,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLED_BYTES_PER_TASK,
        }
        return self._read_by(
            clone_session(
                self.spark, {name: str(value) for name, value in settings.items()}
            )
        )

    def _read_by(self, spark: SparkSession) -> "Extracts":
        extracts = copy(self)
        extracts.spark = spark
        return extracts


class ParquetExtracts(Extracts):
    """Extracts stored as one ``<feed name>.parquet`` table per feed, with optional ``preloaded`` DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        preloaded: Mapping[str, DataFrame] | None = None,
    ):
        super().__init__(spark, folder)
        self._given = dict(preloaded or {})
        self._opened = dict(preloaded or {})

    def table(self, name: str) -> DataFrame:
        """Load a table by name. The DataFrame is memoized so its files are listed only once."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def _read_by(self, spark: SparkSession) -> Extracts:
        extracts = super()._read_by(spark)
        extracts._opened = dict(self._given)
        return extracts

    def raw(self, feed: Feed, periods: Sequence[int] | None = None) -> DataFrame:
        df = self.table(feed.name)
        require_columns(df.columns, feed.required, feed.name)
        return df if periods is None else df.filter(F.col(feed.period).isin(*periods))


class _ParsedExtracts(ParquetExtracts):
    """CSV extracts staged as Parquet, with a reader per feed that applies the correct column types."""

    def __init__(self, spark: SparkSession, folder: str, readers: Mapping[str, Reader]):
        super().__init__(spark, folder)
        self._readers = readers

    def _open(self, name: str) -> DataFrame:
        return (
            self._readers[name](self.spark)
            if name in self._readers
            else super()._open(name)
        )


class CsvExtracts(Extracts):
    """Extracts stored as CSV files with headers, one per feed and month or quarter.

    ``subfolders`` maps feed names to subdirectories for feeds not stored directly in ``folder``. Set ``key_type``
    to ``string`` if customer numbers are text.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subfolders: Mapping[str, str] | None = None,
        dialect: CsvDialect = STANDARD_CSV,
        key_type: str = "bigint",
    ):
        super().__init__(spark, folder)
        self._subfolders = dict(subfolders or {})
        self._dialect, self._key_type = dialect, key_type

    def raw(self, feed: Feed, periods: Sequence[int] | None = None) -> DataFrame:
        df = self._read(feed, periods)
        return with_inferred_types(df, feed.undeclared(df.columns))

    @contextmanager
    def parsed(self, window: QuarterWindow) -> Iterator[Extracts]:
        """Parse each CSV file once and stage it as Parquet in a scratch directory."""
        staging_dir = create_scratch_folder(self.spark, "parsed")
        jobs = [
            partial(self._parse, *feed_periods, staging_dir.path)
            for feed_periods in window_files(window).items()
        ]
        try:
            yield _ParsedExtracts(
                self.spark, staging_dir.path, dict(run_concurrently(self.spark, jobs))
            )
        finally:
            staging_dir.remove()

    def _parse(
        self, feed: Feed, periods: Sequence[int], folder: str
    ) -> tuple[str, Reader]:
        df = self._read(feed, periods)
        path = f"{folder}/{feed.name}.parquet"
        try:
            df.write.option("parquet.block.size", BYTES_PER_SPLIT).parquet(
                path, compression="zstd"
            )
        except Py4JJavaError as error:
            if feed.free_text or "MALFORMED_CSV_RECORD" not in str(error):
                raise
            log.warning(
                "a line of %s is incomplete; reading its files whole, in case a value spans lines",
                feed.name,
            )
            return self._parse(
                replace(feed, free_text=True), periods, f"{folder}/whole"
            )
        extra_columns = feed.undeclared(df.columns)
        return feed.name, lambda spark: with_inferred_types(
            spark.read.schema(df.schema).parquet(path), extra_columns
        )

    def _read(self, feed: Feed, periods: Sequence[int] | None) -> DataFrame:
        subfolder = self._subfolders.get(feed.name)
        folder = f"{self.folder}/{subfolder}" if subfolder else self.folder
        if periods is None:
            existing_files = FileSystem(self.spark).names(folder, feed.file_prefix)
            all_periods = range(1, 13) if feed.period == FILE_MONTH else range(1, 5)
            periods = [
                period
                for period in all_periods
                if feed.file_name(period) in existing_files
            ] or all_periods
        typed_feed = replace(feed, columns={**feed.columns, KEY: self._key_type})
        return read_period_files(self.spark, folder, typed_feed, periods, self._dialect)


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any string value contains a line break, which would make the CSV output non-splittable."""
    string_columns = [
        F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return (
        bool(string_columns)
        and not df.filter(F.concat_ws("", *string_columns).rlike("[\r\n]")).isEmpty()
    )


def export_files(
    extracts: Extracts,
    folder: str,
    feed: Feed,
    periods: Sequence[int],
    compression: str | None = None,
) -> DataFrame:
    """Export the given periods of a feed as CSV with headers, optionally compressed, and return the exported rows."""
    df = extracts.raw(feed, periods)
    df = df.select(
        *feed.columns, *map(quoted, feed.undeclared(df.columns)), feed.period
    )
    write_period_files(df, folder, feed, even_if_empty=periods, compression=compression)
    return df


def export_csv(
    extracts: Extracts,
    folder: str,
    windows: Sequence[QuarterWindow],
    compression: str | None = None,
) -> CsvExtracts:
    """Export all input files for the given windows as CSV with headers, so the raw data can be shared."""
    bounded_extracts = extracts.in_bounded_tasks(*windows)

    def export_feed(feed: Feed) -> bool:
        periods = sorted(
            {
                period
                for window in windows
                for period in window_files(window).get(feed, ())
            }
        )
        df = export_files(bounded_extracts, folder, feed, periods, compression)
        return not feed.free_text and has_line_breaks(df)

    multiline_flags = run_concurrently(
        extracts.spark, [partial(export_feed, feed) for feed in CUSTOMER_FEEDS]
    )
    dialect = CsvDialect(
        line_breaks=[feed.name for feed in compress(CUSTOMER_FEEDS, multiline_flags)]
    )
    return CsvExtracts(extracts.spark, folder, dialect=dialect)
