"""Merge-on-read tables whose upsert cost scales with the number of changed rows."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quartercast.operators.records import get_latest_records
from quartercast.sources.tables import StoredTable
from quartercast.sources.versions import VERSION

COMPACTION_GROWTH_FACTOR = 4


class KeyedTable:
    """A table with one row per key. Upserts append changed rows, and reads return the latest version of each key.

    A segment is compacted with all newer segments in its partition once their combined size reaches ``growth``
    times its own. Small upserts therefore never rewrite a large segment, and both the segment count and write
    amplification stay logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        growth: float = COMPACTION_GROWTH_FACTOR,
    ):
        self.stored = StoredTable(spark, path, partition_by)
        self.keys, self._growth = list(keys), growth

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != VERSION]
        if any(len(segments) > 1 for segments in self.stored.pieces()):
            df = get_latest_records(
                df,
                self.keys,
                [name for name in columns if name not in self.keys],
                VERSION,
            )
        return df.select(columns)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtering to the keys in ``keys_df`` before deduplication."""
        df = self.stored.read(with_version=True)
        return self._newest(
            df if keys_df is None else df.join(keys_df, self.keys, "left_semi")
        )

    def upsert(self, updates_df: DataFrame, **notes: Any) -> None:
        """Insert or replace rows idempotently. Keys must be unique within ``updates_df``."""
        self.stored.append(updates_df, **notes)
        if to_compact := [
            folder
            for segments in self.stored.pieces()
            for folder in self._outgrown(segments)
        ]:
            self.stored.append(
                self._newest(self.stored.read(with_version=True, only=to_compact)),
                to_compact,
                **notes,
            )

    def _outgrown(self, segments: dict[str, int]) -> list[str]:
        sizes = list(segments.values())
        start = next(
            (
                i
                for i in range(len(sizes) - 1)
                if sum(sizes[i:]) >= self._growth * sizes[i]
            ),
            len(sizes),
        )
        return list(segments)[start:]

    def sink(self, agg_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts each micro-batch of a streaming aggregation grouped by the table's keys."""
        return agg_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.upsert(batch_df)
        )
