"""Per-task aggregation of gradient histograms and metrics for one pass of a boosting fit.

Gradients are quantized to fixed point, which makes their sums exact. A model therefore does not depend on
partitioning, row order or task retries.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quartercast.functions.matrices import take_unchecked
from quartercast.functions.metrics import MIN_PROBABILITY
from quartercast.ml.binning import VALIDATION_FOLD, Block
from quartercast.ml.trees import TreeGrowthParams, Tree, grow_tree_level

GRADIENT_GRID = 2.0**16
HESSIAN_BASE = 2.0**7
MAX_JOINT_CELLS = 2**14


class Step(NamedTuple):
    """One fit's work for a pass: add a level to each ``growing`` tree, splitting on its ``candidates`` features.

    ``recent`` holds the fit's finished trees that are not yet included in the stored margins.
    """

    held_out: int | None
    recent: Sequence[Tree]
    growing: Sequence[Tree]
    candidates: Sequence[np.ndarray]
    row_fraction: float
    row_salt: int
    rules: TreeGrowthParams

    def plain(self) -> tuple:
        """Convert the step to plain tuples, so that this package's class definitions are not serialized with it."""
        recent, growing = (
            list(map(tuple, trees)) for trees in (self.recent, self.growing)
        )
        return tuple(
            self._replace(recent=recent, growing=growing, rules=tuple(self.rules))
        )

    @classmethod
    def from_plain(cls, values: tuple) -> "Step":
        """Rebuild a step from the output of :meth:`plain`."""
        step = cls(*values)
        recent, growing = (
            list(map(Tree._make, trees)) for trees in (step.recent, step.growing)
        )
        return step._replace(
            recent=recent, growing=growing, rules=TreeGrowthParams(*step.rules)
        )


class StepSums:
    """A step's partial aggregates, stored as views of one flat ``vector`` so that task results merge by addition.

    ``confusion`` and ``loss`` evaluate the finished trees on the training rows, then on the validation rows.
    ``histograms`` has one entry per growing tree, laid out as :func:`quartercast.ml.trees.grow_tree_level` expects.
    """

    def __init__(self, step: Step, classes: int, vector: np.ndarray | None = None):
        self._step = step
        shapes = [(2, classes, classes), (2,)]
        for tree, candidates in zip(step.growing, step.candidates, strict=True):
            shapes.append((classes, len(candidates), 2**tree.depth, step.rules.maxBins))
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.vector = np.zeros(ends[-1]) if vector is None else vector
        self.confusion, self.loss, *self.histograms = map(
            np.reshape, np.split(self.vector, ends[:-1]), shapes
        )

    def add(self, block: Block, probabilities: np.ndarray) -> None:
        """Accumulate a block's metrics and gradients from its current ``probabilities`` (one row per class)."""
        one_hot = np.arange(len(probabilities))[:, None] == block.targets
        is_validation = block.folds == VALIDATION_FOLD
        is_included = block.folds != self._step.held_out

        cell = (is_validation * len(probabilities) + block.targets) * len(
            probabilities
        ) + _argmax_class(probabilities)
        self.confusion += np.bincount(cell, is_included, self.confusion.size).reshape(
            self.confusion.shape
        )
        row_loss = -np.log(
            np.maximum((probabilities * one_hot).sum(axis=0), MIN_PROBABILITY)
        )
        self.loss += np.bincount(is_validation, row_loss * is_included, 2)

        # Multiplying by an odd salt modulo 2**64 gives each pass a different sample from the same row hashes.
        unit_hash = block.hashes * np.uint64(self._step.row_salt | 1) / 2.0**64
        sampled_rows = np.flatnonzero(
            is_included & ~is_validation & (unit_hash <= self._step.row_fraction)
        )
        hessian = (probabilities * (1 - probabilities)).sum(axis=0) / (
            len(probabilities) - 1
        )
        gradients = take_unchecked(
            np.vstack([hessian, (one_hot - probabilities)[:-1]]), sampled_rows
        )
        if len(sampled_rows):
            self._add_gradients(
                _select_row_codes(block.codes, sampled_rows),
                np.rint(gradients * GRADIENT_GRID),
            )

    def _add_gradients(self, codes: np.ndarray, gradients: np.ndarray) -> None:
        """Update the histograms. Trees with a common candidate feature share a scan, grouped by leaf combination."""
        num_bins = self._step.rules.maxBins
        leaves = _JointLeaves(self._step.growing, codes)
        packed, scale = _pack_statistics(gradients)
        weights = _pack_complex_pairs(packed)
        cell = np.empty(codes.shape[1], np.intp)
        tree_sums = [
            np.empty((*histogram.shape[1:3], num_bins * len(packed)))
            for histogram in self.histograms
        ]
        for tree_ids, features in self._features_by_trees().items():
            for combination_ids, num_combinations, leaf_masks in leaves.bundles(
                tree_ids, MAX_JOINT_CELLS // num_bins
            ):
                num_cells = num_combinations * num_bins
                cell_offsets = leaves.by_row(
                    (combination_ids * num_bins).astype(np.min_scalar_type(num_cells))
                )
                for feature, positions in features:
                    cell[:] = cell_offsets + codes[feature]
                    joint_sums = _sums_by_cell(cell, weights, num_cells).reshape(
                        num_combinations, -1
                    )
                    for tree_id, mask in leaf_masks.items():
                        tree_sums[tree_id][positions[tree_id]] = (
                            joint_sums if mask is None else mask @ joint_sums
                        )
        for histogram, sums in zip(self.histograms, tree_sums, strict=True):
            for totals, stat in zip(
                histogram,
                _unpack_statistics(sums.reshape(-1, len(packed)).T, scale),
                strict=True,
            ):
                totals += stat.reshape(totals.shape) * (1 / GRADIENT_GRID)

    def _features_by_trees(
        self,
    ) -> dict[tuple[int, ...], list[tuple[int, dict[int, int]]]]:
        """Group features by the exact set of trees that evaluate them, with their index in each tree's candidates."""
        positions_by_feature = defaultdict(dict)
        feature_groups = defaultdict(list)
        for tree_id, candidates in enumerate(self._step.candidates):
            for position, feature in enumerate(candidates.tolist()):
                positions_by_feature[feature][tree_id] = position
        for feature, positions in positions_by_feature.items():
            feature_groups[tuple(positions)].append((feature, positions))
        return feature_groups

    def grown_trees(self) -> list[Tree]:
        """Return the growing trees with one more level. Only valid once the sums cover all rows."""
        return [grow_tree_level(*entry, self._step.rules) for entry in self._by_tree()]

    def _by_tree(self) -> zip:
        return zip(
            self._step.growing, self._step.candidates, self.histograms, strict=True
        )


class _JointLeaves:
    """Dictionary-encoded leaf combinations across trees. Successive trees are similar, so cardinality stays low."""

    def __init__(self, trees: Sequence[Tree], codes: np.ndarray):
        self._leaf_counts = [2**tree.depth for tree in trees]
        *self._shifts, key_bits = np.cumsum(
            [0, *(tree.depth for tree in trees)]
        ).tolist()
        keys = np.zeros(codes.shape[1], np.min_scalar_type(2**key_bits))
        for tree, shift in zip(trees, self._shifts, strict=True):
            keys += tree.leaf_of(codes) * keys.dtype.type(2**shift)
        encoded = pa.array(keys).dictionary_encode()
        self._keys = encoded.dictionary.to_numpy()
        self._of_row = encoded.indices.to_numpy().astype(np.intp)

    def by_row(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per global (all-tree) leaf combination to one value per row."""
        return take_unchecked(values, self._of_row)

    def bundles(
        self, tree_ids: Sequence[int], max_combinations: int
    ) -> Iterator[tuple[np.ndarray, int, dict]]:
        """Split the given trees into bundles that have at most ``max_combinations`` leaf combinations or one tree.

        For each bundle, yield a mapping from global to bundle-local combination IDs, the number of local
        combinations, and each tree's leaf-by-combination indicator matrix (``None`` for a single-tree bundle).
        """
        if len(tree_ids) == 1:
            yield self._leaf(self._keys, tree_ids[0]).astype(
                np.intp
            ), self._leaf_counts[tree_ids[0]], {tree_ids[0]: None}
            return
        masked_keys = self._keys & sum(
            (self._leaf_counts[i] - 1) << self._shifts[i] for i in tree_ids
        )
        keys, combination_ids = np.unique(masked_keys, return_inverse=True)
        if len(keys) > max_combinations:
            yield from self.bundles(tree_ids[:1], max_combinations)
            yield from self.bundles(tree_ids[1:], max_combinations)
            return
        yield combination_ids, len(keys), {
            tree_id: self._in_leaf(keys, tree_id) for tree_id in tree_ids
        }

    def _leaf(self, keys: np.ndarray, tree_id: int) -> np.ndarray:
        return (keys >> self._shifts[tree_id]) & (self._leaf_counts[tree_id] - 1)

    def _in_leaf(self, keys: np.ndarray, tree_id: int) -> np.ndarray:
        return (
            np.arange(self._leaf_counts[tree_id], dtype=keys.dtype)[:, None]
            == self._leaf(keys, tree_id)
        ) * 1.0


def _argmax_class(probabilities: np.ndarray) -> np.ndarray:
    """Return the first class with the highest probability. Avoids ``argmax``, which is slow along a short axis."""
    max_prob = probabilities.max(axis=0)
    best = np.zeros(probabilities.shape[1], np.min_scalar_type(len(probabilities)))
    before_max = np.ones(len(best), bool)
    for class_prob in probabilities[:-1]:
        before_max &= class_prob < max_prob
        best += before_max
    return best


def _select_row_codes(codes: np.ndarray, sorted_indices: np.ndarray) -> np.ndarray:
    """Select the given rows' codes. Blocks are sorted by fold, so whole folds can be copied as one or two slices."""
    gaps = np.flatnonzero(np.diff(sorted_indices) > 1) + 1
    if len(gaps) > 1 or not len(sorted_indices):
        return take_unchecked(codes, sorted_indices)
    return np.hstack(
        [codes[:, run[0] : run[-1] + 1] for run in np.split(sorted_indices, gaps)]
    )


def _pack_statistics(gradients: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack an odd number of integer statistics into one fewer to save a scan. Also return the scale for unpacking.

    The Hessian is split into two digits, stored in the fractional parts of two residuals. To keep sums exact, this is
    done only if no sum can carry over or exceed a double's 53 bits. Otherwise the input is returned with scale 0.
    """
    if len(gradients) % 2 == 0 or len(gradients) < 3:
        return gradients, 0
    high = np.floor(gradients[0] * (1 / HESSIAN_BASE))
    digits = np.array([high, gradients[0] - high * HESSIAN_BASE])
    scale = 2 ** int(digits.sum(axis=1).max()).bit_length()
    max_abs_sum = (
        np.abs(gradients[1:3]).sum(axis=1) + np.abs(gradients[1:3].sum(axis=1))
    ).max() / 2
    if (max_abs_sum + 1) * scale > 2**53:
        return gradients, 0
    return np.vstack([gradients[1:3] + digits * (1 / scale), gradients[3:]]), scale


def _unpack_statistics(sums: np.ndarray, scale: int) -> Sequence[np.ndarray]:
    """Recover the sums of each statistic from sums of values packed by :func:`_pack_statistics`."""
    if not scale:
        return sums
    integer_parts = np.floor(sums[:2])
    high, low = sums[:2] - integer_parts
    return [(high * HESSIAN_BASE + low) * scale, *integer_parts, *sums[2:]]


def _pack_complex_pairs(gradients: np.ndarray) -> list[np.ndarray]:
    """Pack pairs of statistics into complex numbers, which sum as fast as reals. An unpaired statistic stays real."""
    num_paired = len(gradients) // 2 * 2
    pairs = [
        np.column_stack(gradients[start : start + 2]).view(complex).ravel()
        for start in range(0, num_paired, 2)
    ]
    return [*pairs, *gradients[num_paired:]]


def _sums_by_cell(
    cell: np.ndarray, weights: Sequence[np.ndarray], cells: int
) -> np.ndarray:
    """Sum the output of :func:`_pack_complex_pairs` by histogram cell, returning one column per statistic."""
    columns = []
    for values in weights:
        sums = np.zeros(cells, values.dtype)
        np.add.at(sums, cell, values)
        columns.append(sums.view(float).reshape(cells, -1))
    return np.hstack(columns) if len(columns) > 1 else columns[0]
