"""Quantize features into small integer codes once, for reuse across any number of boosting fits.

Each fit has its own bin edges, computed without its held-out fold. Rows are encoded with the union of all fits'
edges, which normally takes one byte per feature, and each fit maps codes to its own bins with a lookup table.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.matrices import take_unchecked, to_matrix
from quartercast.ml.columns import FEATURE_ARRAY, FOLD, ROW_HASH, TARGET, training_rows

VALIDATION_FOLD = np.iinfo(np.int32).min
ROWS_PER_BLOCK = 80_000

_ROW_TYPES = {"targets": np.int32, "folds": np.int32, "hashes": np.uint64}
_MAX_FLOAT = np.finfo(float).max


class Block(NamedTuple):
    """A batch of examples sorted by fold and stored as a single Spark row. ``codes`` has one row per feature."""

    codes: np.ndarray
    targets: np.ndarray
    folds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def from_row(
        cls, row: Sequence[bytes], bin_of_code: np.ndarray, held_out: int | None
    ) -> "Block":
        """Deserialize a :func:`pack_blocks` row, dropping the held-out fold and mapping codes to one fit's bins."""
        num_features, num_codes = bin_of_code.shape
        codes = np.frombuffer(row[0], np.min_scalar_type(num_codes)).reshape(
            num_features, -1
        )
        block = cls(codes, *map(np.frombuffer, row[1:], _ROW_TYPES.values()))
        if held_out is not None:
            start, end = (
                block.folds.searchsorted(held_out, side) for side in ("left", "right")
            )
            block = cls(
                *(np.hstack([array[..., :start], array[..., end:]]) for array in block)
            )
        return block._replace(
            codes=np.array(
                list(map(_codes_to_bins, block.codes, bin_of_code)), np.uint8
            )
        )


def _codes_to_bins(codes: np.ndarray, bin_of_code: np.ndarray) -> np.ndarray:
    """Map one feature's codes to bins. This is a no-op if no other fit added edges for the feature."""
    num_codes = int(codes.max(initial=0)) + 1
    if np.array_equal(bin_of_code[:num_codes], np.arange(num_codes)):
        return codes
    if codes.itemsize > 1:
        return take_unchecked(bin_of_code, codes)
    return np.frombuffer(
        bytearray(codes.data).translate(bin_of_code.tobytes().ljust(256)), np.uint8
    )


class EdgeSample(NamedTuple):
    """A training sample for computing bin edges: one row of ``values`` per feature, and each example's fold."""

    values: np.ndarray
    folds: np.ndarray

    @classmethod
    def draw(cls, examples: DataFrame, row_count: int, max_rows: int) -> "EdgeSample":
        """Sample up to ``max_rows`` of the ``row_count`` training rows in one pass, taking the lowest hashes."""
        unit_hash = F.xxhash64(ROW_HASH) / 2.0**64 + 0.5
        candidates_df = training_rows(examples).filter(
            unit_hash <= (1.1 * max_rows + 100) / row_count
        )
        sample = (
            candidates_df.orderBy(unit_hash)
            .limit(max_rows)
            .select(FEATURE_ARRAY, FOLD)
            .toArrow()
        )
        return cls(
            to_matrix(sample[FEATURE_ARRAY].combine_chunks()).T, sample[FOLD].to_numpy()
        )

    def edges(self, held_out: int | None, num_bins: int) -> np.ndarray:
        """Return the upper edges of equal-frequency bins, one row per feature. Bin 0 is reserved for missing values."""
        edges = np.full((len(self.values), num_bins), _MAX_FLOAT)
        edges[:, 0] = -_MAX_FLOAT
        for feature, values in enumerate(self.values[:, self.folds != held_out]):
            if len(valid := np.nan_to_num(values[~np.isnan(values)])):
                cuts = np.unique(
                    np.quantile(
                        valid,
                        np.arange(1, num_bins - 1) / (num_bins - 1),
                        method="inverted_cdf",
                    )
                )
                edges[feature, 1 : len(cuts) + 1] = cuts
        return edges


def shared_codes(
    edges_by_fit: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the union of all fits' bin edges, and each fit's per-feature lookup table from code to bin."""
    merged = [np.unique(cuts) for cuts in np.hstack(edges_by_fit)]
    all_edges = np.array(
        [
            np.pad(cuts, (0, max(map(len, merged)) - len(cuts)), "edge")
            for cuts in merged
        ]
    )
    return all_edges, [
        np.array(list(map(np.searchsorted, edges, all_edges)), np.uint8)
        for edges in edges_by_fit
    ]


def _pack_batches(
    batches: Iterator[pa.RecordBatch], edges: np.ndarray
) -> Iterator[pa.RecordBatch]:
    dtypes = {"codes": np.min_scalar_type(edges.shape[1])} | _ROW_TYPES

    def merge_and_serialize(blocks: Sequence[Block]) -> pa.RecordBatch:
        block = Block(*map(np.hstack, zip(*blocks, strict=True)))
        order = block.folds.argsort(kind="stable")
        return pa.record_batch(
            {
                name: [take_unchecked(arr, order).tobytes()]
                for name, arr in block._asdict().items()
            }
        )

    pending_blocks = []
    for batch in batches:
        features, *other_columns = batch.columns
        by_feature = np.nan_to_num(to_matrix(features), nan=-_MAX_FLOAT).T
        arrays = [
            [np.searchsorted(*pair) for pair in zip(edges, by_feature, strict=True)],
            *other_columns,
        ]
        arrays_with_dtypes = zip(arrays, dtypes.values(), strict=True)
        pending_blocks.append(
            Block(
                *(
                    np.asarray(array).astype(dtype)
                    for array, dtype in arrays_with_dtypes
                )
            )
        )
        if sum(len(block.targets) for block in pending_blocks) >= ROWS_PER_BLOCK:
            yield merge_and_serialize(pending_blocks)
            pending_blocks = []
    if pending_blocks:
        yield merge_and_serialize(pending_blocks)


def pack_blocks(examples: DataFrame, edges: np.ndarray) -> DataFrame:
    """Encode the examples and pack them into blocks that later passes load into NumPy without per-row overhead."""
    input_df = examples.select(
        FEATURE_ARRAY, TARGET, F.coalesce(FOLD, F.lit(VALIDATION_FOLD)), ROW_HASH
    )
    return input_df.mapInArrow(
        partial(_pack_batches, edges=edges),
        ", ".join(f"{name} binary" for name in Block._fields),
    )
