"""Run NumPy code on a column in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.arrays import run_start_mask

CHUNK_BYTES = 1 << 20
ROW_BYTES = 64
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit. Spark's default suits numeric data."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, "4m")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes``. Texts are never split, so a slice may exceed that size."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(row_sizes) - row_sizes) // chunk_bytes)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=False):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text_col`` in an Arrow UDF, returning a column of ``return_type``.

    Any model captured by the function is serialized with it; Spark broadcasts it if it exceeds 1 MB.
    """

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch, chunk_bytes))

    limit_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser does not duplicate the call in every filter on its result.
    return F.arrow_udf(map_chunks, return_type).asNondeterministic()(text_col)


def to_record_batch(**columns: Iterable) -> pa.RecordBatch:
    """Build an Arrow record batch from equal-length arrays."""
    return pa.record_batch(columns)
