"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quartercast.errors import QuartercastError
from quartercast.sources.files import FileSystem, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise QuartercastError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quartercast-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return FileSystem(spark).temporary_folder(
        get_checkpoint_dir(spark), f"quartercast-{purpose}"
    )


def materialize(frame: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back for reuse across jobs.

    Unlike a checkpoint, the copy is columnar, so downstream reads benefit from column pruning.
    """
    spark = frame.sparkSession
    path = f"{(folder or create_scratch_folder(spark, 'rows')).path}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage. For feature arrays this is several times faster than Parquet."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor memory and disk until the context exits. Lineage is preserved."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
