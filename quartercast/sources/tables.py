"""Versioned Parquet tables for storing, reusing and updating job output."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartercast.concurrency import run_concurrently
from quartercast.errors import MissingInputError
from quartercast.operators.records import create_small_dataframe
from quartercast.sources.versions import VERSION, VersionedFolder


class StoredTable:
    """A Parquet table with atomic writes.

    Each version's commit metadata (``notes``) lists the table's data directories, so a write can reuse unchanged
    ones. Extra keyword arguments to the write methods are also stored in the metadata.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self._versions = VersionedFolder(spark, path)
        self.path = self._versions.path

    def notes(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if nothing has been committed."""
        return self._versions.notes()

    def stamp(self) -> str | None:
        """Return the latest commit ID, which downstream jobs use to detect changes to the table."""
        return self.notes().get("stamp")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.notes())

    def folders(self) -> list[str]:
        """Return the current version's data directories, relative to the table path."""
        return self.notes().get("folders", [])

    def superseded(self) -> list[str]:
        """Return older version directories that hold no current data and can be deleted by a retention job."""
        latest = self._versions.latest()
        if latest is None:
            return []
        referenced = {
            f"{self.path}/{folder.partition('/')[0]}"
            for folder in latest.notes["folders"]
        }
        return [
            folder
            for folder in self._versions.before(latest.path)
            if folder not in referenced
        ]

    def pieces(self) -> list[dict[str, int]]:
        """Return one mapping per partition from segment directory to size in bytes, oldest segment first."""
        notes = self.notes()
        by_partition = defaultdict(dict)
        for folder in notes.get("folders", []):
            by_partition[folder.partition("/")[2]][folder] = notes.get("sizes", {}).get(
                folder, 0
            )
        return list(by_partition.values())

    def read(
        self, with_version: bool = False, only: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or ``only`` the given directories, optionally with each row's write version."""
        notes = self.notes()
        if not notes:
            raise MissingInputError(f"no complete table is stored in {self.path}")
        schema = StructType.fromJson(notes["schema"]).add(VERSION, "integer")
        folders = [f"{self.path}/{folder}" for folder in only or notes["folders"]]
        if folders:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        else:
            df = create_small_dataframe(self.spark, [], schema)
        if df.columns != schema.names:
            df = df.select(schema.names)
        return df if with_version else df.drop(VERSION)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``."""
        folder = self._write(rows)
        self._complete(folder, rows.schema, [], notes)

    def append(
        self, rows: DataFrame, replaced_dirs: Sequence[str] = (), **notes: Any
    ) -> None:
        """Append ``rows``, dropping any ``replaced_dirs`` from the table in the same commit."""
        folder = self._write(rows)
        self._complete(
            folder,
            rows.schema,
            [name for name in self.folders() if name not in replaced_dirs],
            notes,
        )

    def annotate(self, **notes: Any) -> None:
        """Commit a metadata-only update to an existing table."""
        self._versions.complete(self._versions.next_folder(), self.notes() | notes)

    def replace_partitions(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        folder = self._write(rows)
        self._complete(folder, rows.schema, self._untouched_by(folder), notes)

    def put_partitions(
        self, partitions: Mapping[int | date, DataFrame], **notes: Any
    ) -> None:
        """Overwrite each given partition in a separate Spark job, even if its DataFrame is empty."""
        folder = self._versions.next_folder()
        write_jobs = [
            partial(
                df.drop(self.partition_by).write.parquet,
                f"{folder}/{self.partition_by}={value}",
            )
            for value, df in partitions.items()
        ]
        run_concurrently(self.spark, write_jobs)
        self._complete(
            folder,
            next(iter(partitions.values())).schema,
            self._untouched_by(folder),
            notes,
        )

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: list | None = None,
        **notes: Any,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, rows)``. Other partitions are not read.

        Pass the affected partition values as ``partitions`` to avoid an extra scan of ``rows``.
        """
        partitions = partitions or distinct_values(rows, self.partition_by)
        existing_df = (
            self.read().filter(F.col(self.partition_by).isin(partitions))
            if self.exists()
            else rows.limit(0)
        )
        self.replace_partitions(merge_fn(existing_df, rows), **notes)

    def _write(self, rows: DataFrame) -> str:
        folder = self._versions.next_folder()
        rows.write.parquet(folder, partitionBy=self.partition_by)
        return folder

    def _written_in(self, folder: str) -> list[str]:
        version = folder.removeprefix(f"{self.path}/")
        if self.partition_by is None:
            return [version]
        return [
            f"{version}/{name}"
            for name in self._versions.files.names(folder, f"{self.partition_by}=")
        ]

    def _untouched_by(self, folder: str) -> list[str]:
        replaced_partitions = set(map(_partition_of, self._written_in(folder)))
        return [
            name
            for name in self.folders()
            if _partition_of(name) not in replaced_partitions
        ]

    def _complete(
        self, folder: str, schema: StructType, retained_dirs: Sequence[str], notes: dict
    ) -> None:
        folders = [*retained_dirs, *self._written_in(folder)]
        known_sizes = self.notes().get("sizes", {})
        sizes = {
            name: known_sizes.get(name)
            or self._versions.files.size(f"{self.path}/{name}")
            for name in folders
        }
        self._versions.complete(
            folder,
            notes | {"schema": schema.jsonValue(), "folders": folders, "sizes": sizes},
        )


def _partition_of(folder: str) -> str:
    return folder.rpartition("/")[2]


def distinct_values(rows: DataFrame, partition_column: str) -> list:
    """Collect the distinct values of a low-cardinality partition column, such as the month."""
    return [row[0] for row in rows.select(partition_column).distinct().collect()]
