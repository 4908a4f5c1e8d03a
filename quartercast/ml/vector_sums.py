"""Sum the fixed-size vectors that tasks compute for each fit, using a tree reduction with bounded fan-in."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

SUMS_SCHEMA = (
    StructType()
    .add("fit", LongType())
    .add("shard", LongType())
    .add("sums", BinaryType())
)
FAN_IN = 32
CODEC = "lz4"


def serialize_vector(vector: np.ndarray) -> bytes:
    """Compress a vector and prefix its uncompressed size. Quantized sums are mostly zero bytes and compress well."""
    return vector.nbytes.to_bytes(8) + pa.compress(vector, CODEC, asbytes=True)


def deserialize_vector(payload: bytes) -> np.ndarray:
    """Decode a vector produced by :func:`serialize_vector`."""
    return np.frombuffer(pa.decompress(payload[8:], int.from_bytes(payload[:8]), CODEC))


def to_sums_batch(fit: int, shard: int, vector: np.ndarray) -> pa.RecordBatch:
    """Build a single-row record batch holding the serialized vector for one fit and shard."""
    return pa.record_batch(
        {"fit": [fit], "shard": [shard], "sums": [serialize_vector(vector)]}
    )


def sum_vectors(partial_sums: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the element-wise sum of the serialized vectors in the ``sums`` column."""
    return sum(deserialize_vector(payload.as_py()) for payload in partial_sums["sums"])


def tree_reduce_sums(
    sums_df: DataFrame, num_shards: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Sum adjacent shards, ``fan_in`` at a time, until at most ``fan_in`` vectors remain per fit."""

    def sum_group(key: tuple, partial_sums: pa.Table) -> pa.Table:
        return pa.table(
            to_sums_batch(*(part.as_py() for part in key), sum_vectors(partial_sums))
        )

    while num_shards > fan_in:
        shard_groups = sums_df.withColumn(
            "shard", F.floor(F.col("shard") / fan_in)
        ).groupBy("fit", "shard")
        sums_df = shard_groups.applyInArrow(sum_group, SUMS_SCHEMA)
        num_shards = math.ceil(num_shards / fan_in)
    return sums_df
