"""Shared source reader, directory layout and query lifecycle for streaming jobs.

Late data is always accepted, so no job uses a watermark. State is keyed by record and stored in RocksDB, and
each job directory is intended to cover one reporting year.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Allow small cached micro-batches to be coalesced, reducing the number of output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(folder))


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults to unset config keys. Queries copy the session config at startup."""
    settings = dict(_STREAM_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State store partitions are never coalesced, and the default of 200 would overload a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


class StreamJob(ABC):
    """Base class for streaming jobs that store checkpoints and output in one directory on shared storage.

    Restarting with the same directory resumes from the checkpoints without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, **trigger_options) -> list[StreamingQuery]:
        """Start the streaming queries. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        queries = []
        with _stream_defaults(self.spark):
            for name, sink in self.sinks(*streams).items():
                sink = sink.trigger(**trigger_options) if trigger_options else sink
                queries.append(
                    sink.option(
                        "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                    ).start()
                )
        return queries

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
