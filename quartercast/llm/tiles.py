"""Split pairwise comparisons within hash buckets into bounded-size tiles, regardless of bucket skew.

Each bucket is hash-partitioned into *slices*. A *tile* compares one slice with itself or with one other slice.
Member DataFrames have the columns ``bucket``, ``node`` and ``weight``; other columns are passed through.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import from_lists
from quartercast.llm.frames import Materializer, broadcast_if_small

TILE_KEYS = ["bucket", "low_slice", "high_slice"]


def _hash_slice_id(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_slices)


def assign_within_slice_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign each member to the tile that compares its slice with itself. Requires a ``bucket_weight`` column."""
    slice_id = _hash_slice_id(F.ceil(F.col("bucket_weight") / capacity))
    return members.withColumns(
        {"slice": slice_id, "low_slice": slice_id, "high_slice": slice_id}
    )


def assign_cross_slice_tiles(
    members: DataFrame, capacity: int, materializer: Materializer
) -> DataFrame:
    """Replicate members across tiles so each pair in a bucket is compared once, except pairs within its *core*.

    The core is the bucket's highest-weight ``group``. A group holds members already known to be connected, and is
    null for ungrouped members. A bucket with only one group of duplicates therefore produces no tiles, and each
    non-core slice costs one tile per core slice.
    """
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    largest_group = F.max(
        F.when(F.col("group").isNotNull(), F.struct("weight", "group"))
    )
    core_weight = F.coalesce(largest_group["weight"], F.lit(0))
    bucket_layout = group_weights.groupBy("bucket").agg(
        largest_group["group"].alias("core"),
        F.ceil(core_weight / capacity).alias("core_slices"),
        F.ceil((F.sum("weight") - core_weight) / capacity).alias("other_slices"),
    )
    num_other_slices = F.col("other_slices")
    num_core_slices = F.col("core_slices")
    in_core = F.col("group") == F.col("core")
    slice_id = F.when(
        in_core, num_other_slices + _hash_slice_id(num_core_slices)
    ).otherwise(_hash_slice_id(num_other_slices))
    paired_slices = F.sequence(
        F.lit(0),
        F.when(in_core, num_other_slices).otherwise(num_other_slices + num_core_slices)
        - 1,
    )
    members_with_layout = members.join(
        broadcast_if_small(materializer(bucket_layout.filter(num_other_slices > 0))),
        "bucket",
    )
    replicated_members = members_with_layout.select(
        *members.columns,
        slice_id.alias("slice"),
        F.explode(paired_slices).alias("faced")
    )
    tile_cols = {
        "low_slice": F.least("slice", "faced"),
        "high_slice": F.greatest("slice", "faced"),
    }
    return replicated_members.withColumns(tile_cols).drop("faced")


def group_tile_members(tile_members: DataFrame, *columns: str) -> DataFrame:
    """Collect ``node``, ``slice`` and ``columns`` into a ``members`` array for each tile with two or more members."""
    members = F.collect_list(F.struct("node", "slice", *columns)).alias("members")
    return tile_members.groupBy(*TILE_KEYS).agg(members).filter(F.size("members") > 1)


def iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield each grouped tile's row index, its range in the flattened members, and a mask of the pairs to compare."""
    members, offsets = from_lists(batch["members"])
    slice_ids = members.field("slice").to_numpy()
    is_within_slice = batch["low_slice"].to_numpy() == batch["high_slice"].to_numpy()
    for tile_index, (start, end) in enumerate(pairwise(offsets.tolist())):
        order_keys = (
            np.arange(end - start)
            if is_within_slice[tile_index]
            else slice_ids[start:end]
        )
        yield tile_index, slice(start, end), order_keys[:, None] < order_keys
