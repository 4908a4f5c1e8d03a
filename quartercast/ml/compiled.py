"""Boosting passes that run in the executor JVMs; see the sources in :mod:`quartercast.ml.jvm`.

In each of a fit's thousands of stages, a Python task must wait for a worker and copy its cached rows to it.
JVM tasks read the cache in place. The job, its aggregates and its trees match :mod:`quartercast.ml.passes`.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from numpy.typing import ArrayLike
from py4j.java_gateway import JavaObject
from pyspark import RDD, StorageLevel
from pyspark.serializers import NoOpSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.ml.gradients import Step
from quartercast.ml.jvm import compiled_passes
from quartercast.ml.passes import BoostingRows, StepResult, TaskWork
from quartercast.ml.trees import Tree
from quartercast.sources.scratch import create_scratch_folder


class CompiledRows(BoostingRows):
    """JVM-backed training data. Blocks are cached once, binned per held-out fold, and margins are co-partitioned."""

    passes_per_update = 4

    def _start(self, blocks: DataFrame) -> None:
        self._context = self._spark.sparkContext
        self._passes = compiled_passes(self._context)
        self._messages = tempfile.NamedTemporaryFile(prefix="quartercast-")
        self._block_folder = create_scratch_folder(self._spark, "blocks")
        rows = self._written(
            blocks.select(F.monotonically_increasing_id().alias("id"), "*"),
            self._block_folder,
        )
        pack_partition = self._work.task(
            TaskWork.row_by_row, (self._shards, self._tasks // self._shards)
        )
        packed_rdd = rows.mapPartitions(pack_partition)._reserialize(NoOpSerializer())
        self._blocks = self._persisted(self._passes.blocks(packed_rdd._jrdd))
        self._keep(self._passes.noMargins(self._context._jsc, self._tasks))

    def _persisted(self, java_rdd: JavaObject) -> RDD:
        return RDD(java_rdd, self._context).persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def _keep(self, margins: JavaObject) -> None:
        self._margins = margins
        self._cached.append(self._persisted(margins))

    def _send(self, payloads: Mapping[int, Iterable[ArrayLike]]) -> str:
        """Write a header of fit IDs and lengths, then each fit's message, to a file for the driver JVM.

        Py4J would encode a payload this large as text and then stall for 40 ms on a TCP delayed ACK.
        """
        fit_ids = sorted(payloads)
        messages = [_pack_doubles(payloads[fit_id]) for fit_id in fit_ids]
        self._messages.seek(0)
        self._messages.writelines(
            [_pack_doubles([[len(fit_ids), *fit_ids, *map(len, messages)]]), *messages]
        )
        self._messages.flush()
        return os.path.realpath(self._messages.name)

    def _outcomes(self, steps: Mapping[int, Step]) -> dict[int, StepResult]:
        path = self._send(
            {
                fit_id: _encode_step(step, self._classes)
                for fit_id, step in steps.items()
            }
        )
        num_bytes = self._passes.run(
            self._blocks._jrdd, self._margins, path, self._shards, self._fan_in
        )
        payload = np.fromfile(path, np.uint8, num_bytes).view(">f8").astype(float)
        return dict(_decode_outcomes(payload, steps, self._classes))

    def update_margins(
        self, recent_trees: Mapping[int, Sequence[Tree]], checkpoint: bool
    ) -> None:
        """Add each active fit's recent trees to its margins. A ``checkpoint`` writes only the margins."""
        path = self._send(
            {fit_id: _encode_trees(trees) for fit_id, trees in recent_trees.items()}
        )
        margins = self._passes.advanced(
            self._blocks._jrdd, self._margins, path, self._classes
        )
        if checkpoint:
            folder = create_scratch_folder(self._spark, "margins")
            margins = self._passes.stored(
                self._context._jsc, margins, f"{folder.path}/margins"
            )
            self._release_margins()
            self._folder = folder
        self._keep(margins)

    def close(self) -> None:
        """Release the base class's resources, the blocks and the message file."""
        super().close()
        self._blocks.unpersist()
        self._block_folder.remove()
        self._messages.close()


def _encode_trees(trees: Sequence[Tree]) -> Iterator[ArrayLike]:
    yield [len(trees)]
    for tree in trees:
        yield from (
            [len(tree.features), tree.scores.size],
            tree.features,
            tree.thresholds,
            tree.scores.ravel(),
        )


def _encode_step(step: Step, classes: int) -> Iterator[ArrayLike]:
    yield [classes, *step.rules, step.row_fraction, *divmod(step.row_salt, 2**32)]
    yield from _encode_trees(step.recent)
    yield from _encode_trees(step.growing)
    for candidates in step.candidates:
        yield from ([len(candidates)], candidates)


def _pack_doubles(arrays: Iterable[ArrayLike]) -> bytes:
    return np.concatenate(list(arrays), dtype=float).astype(">f8").tobytes()


def _decode_outcomes(
    payload: np.ndarray, steps: Mapping[int, Step], classes: int
) -> Iterator[tuple[int, StepResult]]:
    def read(count: int) -> np.ndarray:
        nonlocal payload
        values, payload = payload[:count].copy(), payload[count:]
        return values

    def read_grown_tree(tree: Tree) -> Tree:
        nodes = 2 * len(tree.features) + 1
        return Tree(
            read(nodes).astype(int),
            read(nodes).astype(int),
            read((nodes + 1) * classes).reshape(-1, classes),
        )

    while len(payload):
        fit_id, confusion, loss = (
            int(read(1)[0]),
            read(2 * classes**2).reshape(2, classes, classes),
            read(2).tolist(),
        )
        yield fit_id, StepResult(
            confusion, loss, list(map(read_grown_tree, steps[fit_id].growing))
        )
