"""Locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice.

E8 is the best known lattice quantizer in eight dimensions, so it separates nearby vectors less often than a grid with
the same collision rate for distant ones (Jégou et al., "Query adaptative locality sensitive hashing", 2008).
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

BLOCK_DIM = 8
# The 240 shortest vectors of E8: the offsets from a lattice point to the centres of all adjacent cells.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=BLOCK_DIM) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=BLOCK_DIM) if sum(root) % 2 == 0]
)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(BLOCK_DIM) == np.abs(error).argmax(axis=-1, keepdims=True)
    has_odd_sum = rounded.sum(axis=-1, keepdims=True) % 2 != 0
    return rounded + (is_max_error & has_odd_sum) * np.where(error < 0, -1, 1)


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis: all integers or all half-integers, with an even sum."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_error, half_integer_error = (
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integers, half_integers)
    )
    return np.where(integer_error <= half_integer_error, integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` independent hashes, each using ``blocks`` random projections to eight dimensions.

    In each table, a vector hashes to its *home* cell, which contains it, and to the ``probes`` adjacent cells with the
    nearest boundaries. Increasing ``cell_width`` or ``tables`` improves recall; each additional block makes random
    collisions about a hundred times rarer.
    """

    tables: int = 16
    blocks: int = 4
    probes: int = 5
    cell_width: float = 2.4
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit cell keys indexed by vector, table and probe, home cell first. Keys differ by input dimension."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        return np.stack(
            [self._table(unit_vectors, rng) for _ in range(self.tables)], axis=1
        )

    def _table(self, unit_vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        projection = (
            rng.standard_normal((unit_vectors.shape[1], self.blocks * BLOCK_DIM))
            / self.cell_width
        )
        shift = rng.uniform(0, 2, self.blocks * BLOCK_DIM)
        multipliers = rng.integers(-(2**63), 2**63, (self.blocks, BLOCK_DIM)) | 1
        points = (unit_vectors @ projection + shift).reshape(
            len(unit_vectors), self.blocks, BLOCK_DIM
        )
        nearest = nearest_point(points)
        # Keys are linear in the coordinates, so each adjacent cell's key is the home key plus a constant.
        home_keys = ((2 * nearest).astype(np.int64) * multipliers).sum(
            axis=(1, 2)
        ) + rng.integers(2**63)
        key_deltas = (multipliers @ (2 * ROOTS.T).astype(np.int64)).ravel()
        probe_scores = ((nearest - points).reshape(-1, BLOCK_DIM) @ ROOTS.T).reshape(
            len(unit_vectors), len(key_deltas)
        )
        probe_indices = np.argpartition(probe_scores, self.probes, axis=1)[
            :, : self.probes
        ]
        return np.column_stack(
            [home_keys, home_keys[:, None] + key_deltas[probe_indices]]
        )
