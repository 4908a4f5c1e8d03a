"""Decision trees with per-class leaf scores, grown level by level from gradient histograms."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from quartercast.functions.matrices import take_unchecked

ROWS_PER_COMPARED_NODE = 400
MAX_COMPARED_NODES = 16
ROW_BATCH_SIZE = 5_120
TREE_BATCH_SIZE = 16


class Tree(NamedTuple):
    """A full binary tree. Node ``i`` routes a row to node ``2i + 2`` if its feature exceeds its threshold.

    Otherwise, or if the value is missing, the row goes to ``2i + 1``. ``scores`` has one row per leaf.
    """

    features: np.ndarray
    thresholds: np.ndarray
    scores: np.ndarray

    @classmethod
    def from_lists(cls, lists: Sequence[list]) -> "Tree":
        """Build a tree from the output of :meth:`as_lists`."""
        return cls(*map(np.array, lists))

    def as_lists(self) -> tuple[list, ...]:
        """Convert the tree to Python lists for a Spark row or a saved model."""
        return tuple(array.tolist() for array in self)

    @property
    def depth(self) -> int:
        """Number of levels of splits."""
        return len(self.features).bit_length()

    def leaf_of(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index of each example, given a matrix with one row per feature."""
        feature_matrix = np.ascontiguousarray(feature_matrix)
        leaf_ids = np.zeros(
            feature_matrix.shape[1], np.min_scalar_type(len(self.features))
        )
        for level in range(self.depth):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            right_mask = _goes_right(
                self.features[nodes], self.thresholds[nodes], leaf_ids, feature_matrix
            )
            leaf_ids += leaf_ids
            leaf_ids += right_mask.view(np.uint8)
        return leaf_ids


def _goes_right(
    features: np.ndarray,
    thresholds: np.ndarray,
    node_ids: np.ndarray,
    feature_matrix: np.ndarray,
) -> np.ndarray:
    """Return a mask of the examples that take the right branch at their node in one tree level.

    Comparing entire feature rows is much cheaper than gathering a value per example.
    """
    num_examples = len(node_ids)
    splits = list(zip(features.tolist(), thresholds.tolist(), strict=True))
    feature, threshold = splits[0]
    if len(set(splits)) == 1:
        return feature_matrix[feature] > threshold
    if all(split_feature == feature for split_feature, _ in splits):
        return feature_matrix[feature] > take_unchecked(thresholds, node_ids)
    if (
        num_examples < len(splits) * ROWS_PER_COMPARED_NODE
        or len(splits) > MAX_COMPARED_NODES
    ):
        return take_unchecked(
            feature_matrix.ravel(),
            take_unchecked(features * num_examples, node_ids) + np.arange(num_examples),
        ) > take_unchecked(thresholds, node_ids)
    right_mask = np.zeros(num_examples, bool)
    for node_id, (feature, threshold) in enumerate(splits):
        right_mask |= (node_ids == node_id) & (feature_matrix[feature] > threshold)
    return right_mask


EMPTY_TREE = Tree(np.empty(0, int), np.empty(0, int), np.empty(0))


class TreeGrowthParams(NamedTuple):
    """Split constraints and leaf regularization. See the estimator params of the same names for details."""

    maxBins: int
    maxLeaves: int
    symmetric: bool
    minLeafWeight: float
    l1: float
    l2: float
    stepSize: float


def add_scores(
    margins: np.ndarray, trees: Iterable[Tree], feature_matrix: np.ndarray
) -> np.ndarray:
    """Return the margins, one row per class, with the trees' leaf scores added."""
    feature_matrix = np.ascontiguousarray(feature_matrix)
    total = margins
    for tree in trees:
        if total is margins:
            total = margins + np.zeros((tree.scores.shape[1], 1))
        leaf_ids = tree.leaf_of(feature_matrix).astype(np.intp)
        for class_margins, scores in zip(total, tree.scores.T, strict=True):
            class_margins += take_unchecked(scores, leaf_ids)
    return total


class Forest(NamedTuple):
    """An ensemble of equal-depth trees. Many nodes share a split, so splits are deduplicated and evaluated once.

    ``tests`` has one row per tree, giving each node's index into the unique splits in ``features`` and ``thresholds``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    tests: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Sequence]) -> "Forest":
        """Build a forest from trees or their list representations."""
        features, thresholds, scores = map(np.array, zip(*trees, strict=True))
        unique_thresholds, ranks = np.unique(thresholds, return_inverse=True)
        split_keys, split_ids = np.unique(
            features * len(unique_thresholds) + ranks.reshape(features.shape),
            return_inverse=True,
        )
        split_ids = split_ids.reshape(features.shape).astype(
            np.min_scalar_type(len(split_keys))
        )
        return cls(
            split_keys // len(unique_thresholds),
            unique_thresholds[split_keys % len(unique_thresholds)],
            split_ids,
            scores,
        )

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Compute margins that are bitwise identical to calling :func:`add_scores` on zero margins."""
        num_examples = feature_matrix.shape[1]
        num_classes = self.scores.shape[-1]
        # Pad to an even width: NumPy gathers rows of two or four doubles much faster than rows of three.
        scores = np.pad(self.scores, [(0, 0), (0, 0), (0, num_classes % 2)])
        total = np.zeros((num_examples, scores.shape[-1]))
        for start in range(0, num_examples, ROW_BATCH_SIZE):
            rows = slice(start, start + ROW_BATCH_SIZE)
            batch_margins = total[rows]
            score_buffer = np.empty_like(total[rows])
            for tree_scores, leaf_ids in zip(
                scores,
                self._leaves(np.ascontiguousarray(feature_matrix[:, rows])),
                strict=True,
            ):
                batch_margins += tree_scores.take(
                    leaf_ids, axis=0, out=score_buffer, mode="clip"
                )
        return np.ascontiguousarray(total[:, :num_classes].T)

    def _leaves(self, feature_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the examples' leaf indices for each tree. Traversal uses bitsets with one bit per example."""
        num_examples = feature_matrix.shape[1]
        num_nodes = self.tests.shape[1]
        thresholds_by_feature = np.split(
            self.thresholds[:, None],
            self.features.searchsorted(np.arange(1, self.features[-1] + 1)),
        )
        split_bits = np.vstack(
            [
                np.packbits(feature_matrix[feature] > thresholds, axis=1)
                for feature, thresholds in enumerate(thresholds_by_feature)
            ]
        )
        for split_ids in np.split(
            self.tests, range(TREE_BATCH_SIZE, len(self.tests), TREE_BATCH_SIZE)
        ):
            leaf_ids = np.zeros(
                (len(split_ids), num_examples), np.min_scalar_type(num_nodes)
            )
            decision_path = []
            for level in range(num_nodes.bit_length()):
                node_bits = split_bits[split_ids.T[2**level - 1 : 2 ** (level + 1) - 1]]
                for branch_bits in decision_path:
                    node_bits, right_bits = (
                        node_bits[: len(node_bits) // 2],
                        node_bits[len(node_bits) // 2 :],
                    )
                    right_bits ^= node_bits
                    right_bits &= branch_bits
                    node_bits ^= right_bits
                decision_path.append(node_bits[0])
                leaf_ids += leaf_ids
                leaf_ids += np.unpackbits(node_bits[0], axis=1, count=num_examples)
            yield from leaf_ids


def swapped_margins(
    trees: Sequence[Tree], feature_matrix: np.ndarray, replacements: np.ndarray
) -> np.ndarray:
    """Compute margins by (class, swapped feature, example), taking each feature in turn from ``replacements``.

    The last feature index is the unswapped baseline. Each tree uses few features and is re-evaluated only for those.
    """
    swapped = np.array(feature_matrix, order="C")
    baseline = [
        (tree, set(tree.features.tolist()), tree.leaf_of(swapped)) for tree in trees
    ]
    margins = sum(
        take_unchecked(tree.scores.T, leaf_ids) for tree, _, leaf_ids in baseline
    )[:, None].repeat(len(feature_matrix) + 1, axis=1)
    for feature in range(len(feature_matrix)):
        swapped[feature] = replacements[feature]
        for tree, used_features, leaf_ids in baseline:
            if feature in used_features:
                margins[:, feature] += take_unchecked(
                    tree.scores.T, tree.leaf_of(swapped)
                ) - take_unchecked(tree.scores.T, leaf_ids)
        swapped[feature] = feature_matrix[feature]
    return margins


def grow_tree_level(
    tree: Tree,
    candidate_features: np.ndarray,
    histogram: np.ndarray,
    params: TreeGrowthParams,
) -> Tree:
    """Apply the best split to every leaf and score the new leaves with a Newton step.

    The histogram's axes are statistic, candidate feature, leaf and bin. The statistics are the Hessian of the
    loss, then the residual of every class but the last, which is derived because residuals sum to zero. A leaf
    with no useful split routes all its rows to the left child.
    """

    def regularize(sums: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        residuals = [*sums[1:], -sums[1:].sum(axis=0)]
        if params.l1:
            residuals = [
                residual - residual.clip(-params.l1, params.l1)
                for residual in residuals
            ]
        return residuals, sums[0] + max(params.l2, 1e-9)

    def score_node(sums: np.ndarray) -> np.ndarray:
        residuals, hessian = regularize(sums)
        return sum(map(np.square, residuals)) / hessian

    left_sums = histogram.cumsum(axis=-1)
    parent_sums = left_sums[..., -1:]
    right_sums = parent_sums - left_sums
    gain = score_node(left_sums) + score_node(right_sums) - score_node(parent_sums)
    gain *= (gain > 1e-9) & (
        np.minimum(left_sums[0], right_sums[0]) >= params.minLeafWeight
    )

    leaf_ids = np.arange(2**tree.depth)
    no_split_bin = params.maxBins - 1
    gain_by_leaf = gain.transpose(1, 0, 2).reshape(len(leaf_ids), -1)
    best_split = (
        np.full_like(leaf_ids, gain_by_leaf.sum(axis=0).argmax())
        if params.symmetric
        else gain_by_leaf.argmax(axis=1)
    )
    best_gain, (candidate_index, split_bin) = gain_by_leaf[
        leaf_ids, best_split
    ], np.divmod(best_split, params.maxBins)
    split_bin[best_gain == 0] = no_split_bin
    if params.maxLeaves:
        remaining_splits = (
            params.maxLeaves - 1 - np.count_nonzero(tree.thresholds != no_split_bin)
        )
        split_bin[np.argsort(-best_gain, kind="stable")[remaining_splits:]] = (
            no_split_bin
        )

    child_sums = np.stack(
        [
            side[:, candidate_index, leaf_ids, split_bin]
            for side in (left_sums, right_sums)
        ],
        axis=-1,
    )
    residuals, hessian = regularize(child_sums.reshape(len(child_sums), -1))
    scores = params.stepSize * np.column_stack(residuals) / hessian[:, None]
    return Tree(
        np.append(tree.features, candidate_features[candidate_index]),
        np.append(tree.thresholds, split_bin),
        scores,
    )
