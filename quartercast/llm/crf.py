"""A linear-chain conditional random field over named binary features (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from quartercast.llm.arrays import offsets_from_sizes, segment_ids, reduce_segments
from quartercast.llm.chains import pack_by_time_step, viterbi, with_transitions


def marginals(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-element label probabilities and total expected transition counts using forward-backward."""
    order, steps = pack_by_time_step(offsets)
    packed_scores = scores[order]
    forward = packed_scores.copy()
    backward = np.zeros_like(packed_scores)
    expected_transitions = np.zeros_like(transitions)
    step_pairs = [
        (slice(prev.start, prev.start + step.stop - step.start), step)
        for prev, step in pairwise(steps)
    ]
    for prev, step in step_pairs:
        forward[step] += np.logaddexp.reduce(
            forward[prev][:, :, None] + transitions, axis=1
        )
    for prev, step in reversed(step_pairs):
        suffix_scores = transitions + (packed_scores[step] + backward[step])[:, None, :]
        backward[prev] = np.logaddexp.reduce(suffix_scores, axis=2)
        log_z = np.logaddexp.reduce(forward[step] + backward[step], axis=1)
        expected_transitions += np.exp(
            forward[prev][:, :, None] + suffix_scores - log_z[:, None, None]
        ).sum(axis=0)
    log_joint = forward + backward
    probabilities = np.empty_like(packed_scores)
    probabilities[order] = np.exp(
        log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
    )
    return probabilities, expected_transitions


class ChainModel(NamedTuple):
    """A linear-chain CRF with a feature index (``rows``), feature-by-label ``weights`` and label ``transitions``."""

    rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[Sequence[str]],
        labels: np.ndarray,
        offsets: np.ndarray,
        l2: float = 1.0,
        steps: int = 80,
    ) -> "ChainModel":
        """Fit binary label sequences by maximising the L2-regularised likelihood with full-batch Adam."""
        feature_index = {
            name: row
            for row, name in enumerate(sorted(set(chain.from_iterable(features))))
        }
        # Many elements have the same features, so compute scores and gradients once per distinct feature set.
        feature_sets: dict[tuple, int] = {}
        set_ids = np.array(
            [
                feature_sets.setdefault(tuple(sorted(names)), len(feature_sets))
                for names in features
            ],
            int,
        )
        feature_ids = np.array(
            [feature_index[name] for name in chain.from_iterable(feature_sets)], int
        )
        feature_offsets = offsets_from_sizes(list(map(len, feature_sets)))
        same_sequence = np.diff(segment_ids(offsets)) == 0
        observed_transitions = np.bincount(
            (2 * labels[:-1] + labels[1:])[same_sequence], minlength=4
        ).reshape(2, 2)

        parameters, first_moment, second_moment = (
            np.zeros((len(feature_index) + 2, 2)) for _ in range(3)
        )
        for step in range(1, steps + 1):
            scores = reduce_segments(np.add, parameters[feature_ids], feature_offsets)[
                set_ids
            ]
            probabilities, expected_transitions = marginals(
                scores, offsets, parameters[-2:]
            )
            residuals = np.bincount(
                feature_ids,
                np.bincount(set_ids, probabilities[:, 1] - labels)[
                    segment_ids(feature_offsets)
                ],
            )
            gradient = (
                np.vstack(
                    [
                        np.outer(residuals, [-1, 1]),
                        expected_transitions - observed_transitions,
                    ]
                )
                + l2 * parameters
            )
            first_moment = 0.8 * first_moment + 0.2 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            learning_rate = 0.15 * (1 - step / (steps + 1))
            parameters -= (
                learning_rate
                * first_moment
                / (1 - 0.8**step)
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
            )
        return cls(feature_index, parameters[:-2], parameters[-2:])

    def decode(
        self, features: Sequence[Sequence[str]], offsets: np.ndarray
    ) -> np.ndarray:
        """Return the most probable labels for each sequence. Unknown features are ignored; ties resolve to label 0."""
        known_ids = [
            sorted(self.rows[name] for name in names if name in self.rows)
            for names in features
        ]
        feature_ids = np.fromiter(chain.from_iterable(known_ids), int)
        scores = reduce_segments(
            np.add,
            self.weights[feature_ids],
            offsets_from_sizes(list(map(len, known_ids))),
        )
        return viterbi(scores, offsets, with_transitions(self.transitions))
