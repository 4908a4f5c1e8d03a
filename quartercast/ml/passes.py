"""The Spark job that runs a boosting pass for many fits at once.

Map tasks sum the gradients of their rows per fit, tree leaf, feature and bin. The sums have a fixed size, about
two megabytes per fit, and are tree-reduced in shuffles of bounded fan-in. The final reducer for each fit selects
the splits, so the driver collects the grown trees rather than the histograms.

A fit runs this job a thousand times or more, on a few binary blocks per task. It uses RDDs because they need no
per-job query planning and their shuffle files can be released as soon as a pass ends. The tasks here use NumPy;
those in :mod:`quartercast.ml.compiled` replace them when a Java compiler is available.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.matrices import softmax
from quartercast.ml.binning import VALIDATION_FOLD, Block, pack_blocks, shared_codes
from quartercast.ml.columns import ROW_HASH
from quartercast.ml.gradients import Step, StepSums
from quartercast.ml.shared_work import SharedWork
from quartercast.ml.trees import Tree, add_scores
from quartercast.ml.vector_sums import FAN_IN, serialize_vector, deserialize_vector
from quartercast.sources.files import TemporaryFolder
from quartercast.sources.scratch import create_scratch_folder

Rows = Iterator[tuple]

# Blocks are large and unique, so dictionary encoding does not help, and their margins do not compress.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


class Layout(NamedTuple):
    """Execution settings that do not affect the fitted models. None uses the ``BoostingRows`` class's default."""

    fewest_rows_per_shard: int = 4_000
    most_rows_per_shard: int = 250_000
    fan_in: int = FAN_IN
    passes_per_checkpoint: int = 40
    ample_rows_per_shard: int = 50_000
    passes_per_update: int | None = None

    def divide(self, rows: int, fits: int, cores: int) -> tuple[int, int]:
        """Return the number of row shards and fit groups needed to keep all cores busy.

        Large inputs use one fit group and a shard count that is a multiple of the core count, so that no core
        goes idle as individual fits finish.
        """
        if rows >= cores * self.ample_rows_per_shard:
            return cores * math.ceil(rows / (cores * self.most_rows_per_shard)), 1
        target_shards = min(rows // self.fewest_rows_per_shard, math.ceil(cores / fits))
        num_shards = max(target_shards, math.ceil(rows / self.most_rows_per_shard))
        fits_per_group = math.ceil(fits / math.ceil(cores / num_shards))
        return num_shards, math.ceil(fits / fits_per_group)


DEFAULT_LAYOUT = Layout()


class StepResult(NamedTuple):
    """Metrics for the completed trees (training, then validation) and the trees grown by one level."""

    confusion: np.ndarray
    loss: Sequence[float]
    grown: list[Tree]


class BoostingRows:
    """Binned examples cached in evenly sized shards, with the current margins of each fit.

    Normally one task processes a shard for all fits. If there are fewer shards than cores, the fits are assigned
    round-robin to fit groups (the ``team`` column), each with its own copy of the shards. A row holds a block, its
    shard, its task and a ``margins`` map with an entry for each fit in its group. ``held_out_folds`` gives the fold
    that each fit excludes.
    """

    passes_per_update = 10

    def __init__(
        self,
        examples_df: DataFrame,
        row_count: int,
        edges: Sequence[np.ndarray],
        held_out_folds: Sequence[int | None],
        classes: int,
        layout: Layout,
    ):
        self._spark = examples_df.sparkSession
        self._shards, num_fit_groups = layout.divide(
            row_count, len(edges), self._spark.sparkContext.defaultParallelism
        )
        self._tasks = self._shards * num_fit_groups
        self._fan_in = layout.fan_in
        self._classes = classes
        shared_edges, code_to_bin = shared_codes(edges)
        self._work = SharedWork(
            self._spark, TaskWork(code_to_bin, held_out_folds, classes)
        )
        self._cached: list[RDD] = []
        self._folder = None

        group_fits = F.sequence(
            F.col("team"), F.lit(len(edges) - 1), F.lit(num_fit_groups)
        )
        null_margins = F.map_from_arrays(
            group_fits, F.array_repeat(F.lit(None).cast("binary"), F.size(group_fits))
        )
        blocks_df = (
            pack_blocks(examples_df.repartition(self._shards, ROW_HASH), shared_edges)
            .withColumn("shard", F.spark_partition_id())
            .withColumn(
                "team", F.explode(F.sequence(F.lit(0), F.lit(num_fit_groups - 1)))
            )
            .withColumns(
                {
                    "task": F.col("shard") * num_fit_groups + F.col("team"),
                    "margins": null_margins,
                }
            )
            .drop("team")
        )
        self._start(blocks_df)

    def _start(self, blocks_df: DataFrame) -> None:
        self._schema = blocks_df.schema
        self._store(blocks_df)

    def _store(self, blocks_df: DataFrame) -> None:
        folder = create_scratch_folder(self._spark, "margins")
        checkpoint_rdd = self._written(blocks_df, folder)
        self._release_margins()
        self._folder = folder
        self._cache(checkpoint_rdd)

    def _written(self, blocks_df: DataFrame, folder: TemporaryFolder) -> RDD:
        """Write the blocks to Parquet and read them back as an RDD with one partition per task."""
        blocks_df.write.options(**_UNCOMPRESSED_PARQUET_OPTIONS).parquet(
            f"{folder.path}/blocks"
        )
        checkpoint_df = self._spark.read.schema(blocks_df.schema).parquet(
            f"{folder.path}/blocks"
        )
        return checkpoint_df.repartitionById(self._tasks, "task").rdd.map(tuple)

    def _cache(self, blocks_rdd: RDD) -> None:
        self._blocks = blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(self._blocks)

    def run_pass(self, steps: Mapping[int, Step]) -> dict[int, StepResult]:
        """Run one step per fit in a single pass over all rows. A step holds about a dozen trees."""
        results = self._outcomes(steps)
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return results

    def _outcomes(self, steps: Mapping[int, Step]) -> dict[int, StepResult]:
        step_tuples = {fit: step.plain() for fit, step in steps.items()}
        sums_rdd = self._blocks.mapPartitions(
            self._work.task(TaskWork.sum_shard, step_tuples)
        )
        num_shards = self._shards
        while num_shards > self._fan_in:
            num_shards = math.ceil(num_shards / self._fan_in)
            sums_rdd = self._gathered(sums_rdd, steps, num_shards).mapPartitions(
                self._work.task(TaskWork.add_up, self._fan_in)
            )
        split_steps = {
            fit: step._replace(recent=()).plain() for fit, step in steps.items()
        }
        results_rdd = self._gathered(sums_rdd, steps, 1).mapPartitions(
            self._work.task(TaskWork.choose_splits, split_steps)
        )
        results = {
            fit: StepResult(*metrics, list(map(Tree._make, trees)))
            for fit, *metrics, trees in results_rdd.collect()
        }
        results_rdd.cleanShuffleDependencies()
        return results

    def _gathered(
        self, sums_rdd: RDD, steps: Mapping[int, Step], num_shard_groups: int
    ) -> RDD:
        """Partition the sums by fit and group of adjacent shards, with ``num_shard_groups`` groups per fit."""
        offsets = {fit: index * num_shard_groups for index, fit in enumerate(steps)}
        fan_in = self._fan_in
        num_reducers = min(len(steps) * num_shard_groups, self._tasks)
        return sums_rdd.partitionBy(
            num_reducers, lambda key: offsets[key[0]] + key[1] // fan_in
        )

    def update_margins(
        self, recent_trees: Mapping[int, Sequence[Tree]], checkpoint: bool
    ) -> None:
        """Add each active fit's recent trees to its margins, limiting the number of trees a pass must apply.

        If ``checkpoint`` is true, also write the margins to shared storage to limit recomputation after executor loss.
        """
        update_partition = self._work.task(
            TaskWork.advance,
            {fit: list(map(tuple, trees)) for fit, trees in recent_trees.items()},
        )
        updated_rdd = self._blocks.mapPartitions(update_partition)
        if checkpoint:
            self._store(
                self._spark.createDataFrame(
                    updated_rdd, self._schema, verifySchema=False
                )
            )
        else:
            self._cache(updated_rdd)

    def _release_margins(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()
        if self._folder:
            self._folder.remove()

    def close(self) -> None:
        """Release the cached rows, the checkpointed margins and the broadcast task code."""
        self._release_margins()
        self._work.close()


class TaskWork(NamedTuple):
    """Executor-side operations on blocks and gradient sums. Steps and trees are passed as plain tuples, keyed by fit.

    Partial sums are shuffled as ``((fit, shard), serialized_vector)`` pairs.
    """

    bin_of_code: Sequence[np.ndarray]
    held_out: Sequence[int | None]
    classes: int

    def _views(
        self, columns: Sequence[bytes], group_fits: Iterable[int]
    ) -> Iterator[tuple[list[int], Block]]:
        """Yield each set of fits that share a binning and held-out fold, with their decoded view of the block."""
        fits_by_view = defaultdict(list)
        for fit in sorted(group_fits):
            fits_by_view[self.held_out[fit], self.bin_of_code[fit].tobytes()].append(
                fit
            )
        for (held_out_fold, _), fits in fits_by_view.items():
            yield fits, Block.from_row(
                columns, self.bin_of_code[fits[0]], held_out_fold
            )

    def row_by_row(self, partitioning: tuple[int, int], rows: Rows) -> Iterator[bytes]:
        """Serialize each view of each numbered block in the row-major format that ``jvm/Block.java`` reads.

        ``partitioning`` holds the shard and fit group counts. A group's views are assigned to its tasks in contiguous
        ranges. Each task gets as many rows as its shard has across all views, but covers fewer fits, so it shuffles
        fewer sums per pass.
        """
        num_shards, num_fit_groups = partitioning
        for block_id, *columns, shard, original_task, group_fits in rows:
            views = list(self._views(columns, group_fits))
            for view_index, (fits, block) in enumerate(views):
                task = (view_index * num_shards + shard) // len(
                    views
                ) * num_fit_groups + original_task % num_fit_groups
                sizes = (
                    len(block.targets),
                    np.count_nonzero(block.folds == VALIDATION_FOLD),
                    len(block.codes),
                )
                header = np.int64(block_id), np.array(
                    [task, *sizes, len(fits), *fits], np.int32
                )
                yield b"".join(
                    part.tobytes()
                    for part in (*header, block.targets, block.hashes, block.codes.T)
                )

    def _running(
        self, row: tuple, recent_trees: Mapping[int, Sequence[Tree]]
    ) -> Iterator[tuple[int, Block, np.ndarray]]:
        """Yield each active fit in the block's fit group, with its view of the block and its current margins."""
        *columns, _, _, margins = row
        for fits, block in self._views(columns, margins.keys() & recent_trees.keys()):
            shape = self.classes, len(block.targets)
            for fit in fits:
                base_margins = (
                    np.frombuffer(margins[fit]).reshape(shape)
                    if margins[fit]
                    else np.zeros(shape)
                )
                yield fit, block, add_scores(
                    base_margins, recent_trees[fit], block.codes
                )

    def sum_shard(self, step_tuples: Mapping[int, tuple], rows: Rows) -> Rows:
        steps = {fit: Step.from_plain(step) for fit, step in step_tuples.items()}
        recent_trees = {fit: step.recent for fit, step in steps.items()}
        sums = {}
        for row in rows:
            *_, shard, _, _ = row
            for fit, block, margins in self._running(row, recent_trees):
                if (fit, shard) not in sums:
                    sums[fit, shard] = StepSums(steps[fit], self.classes)
                sums[fit, shard].add(block, softmax(margins))
        return ((key, serialize_vector(totals.vector)) for key, totals in sums.items())

    def add_up(self, fan_in: int, partial_sums: Rows) -> Rows:
        vectors = defaultdict(float)
        for (fit, shard), payload in partial_sums:
            vectors[fit, shard // fan_in] += deserialize_vector(payload)
        return ((key, serialize_vector(vector)) for key, vector in vectors.items())

    def choose_splits(
        self, step_tuples: Mapping[int, tuple], partial_sums: Rows
    ) -> Rows:
        vectors = defaultdict(float)
        for (fit, _), payload in partial_sums:
            vectors[fit] += deserialize_vector(payload)
        for fit, vector in vectors.items():
            totals = StepSums(Step.from_plain(step_tuples[fit]), self.classes, vector)
            yield fit, totals.confusion, totals.loss.tolist(), list(
                map(tuple, totals.grown_trees())
            )

    def advance(self, tree_tuples: Mapping[int, Sequence[tuple]], rows: Rows) -> Rows:
        recent_trees = {
            fit: list(map(Tree._make, trees)) for fit, trees in tree_tuples.items()
        }
        for row in rows:
            if margins := {
                fit: values.tobytes()
                for fit, _, values in self._running(row, recent_trees)
            }:
                yield *row[:-1], margins
