"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.sources.scratch import materialize, create_scratch_folder

MAX_BROADCAST_ROWS = 1_000_000

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def working_tables() -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared scratch space. The data is deleted on exit."""
    folders = []

    def materialize_temp_table(df: DataFrame) -> DataFrame:
        folders.append(create_scratch_folder(df.sparkSession, "work"))
        return materialize(df, folders[-1])

    try:
        yield materialize_temp_table
    finally:
        for folder in folders:
            folder.remove()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a materialized table with a few numeric columns."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it in every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bounded_sample(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hash of ``keys``, independent of partitioning.

    Rows well above the expected hash cutoff are filtered first, so tasks emit little more than ``max_rows`` in total.
    """
    sample_hash = unit_hash(*keys)
    fraction = (1.2 * max_rows + 50) / max(df.count(), 1)
    return df.filter(sample_hash < fraction).orderBy(sample_hash).limit(max_rows)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_documents: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for a sample of at most ``max_documents`` ids whose ``label`` column is 0 or 1.

    Nulls and other label values are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(resolved_labels, ["doc_id"], max_documents)),
        "doc_id",
    )
