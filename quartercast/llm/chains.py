"""Batched Viterbi decoding of label sequences."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from quartercast.llm.arrays import offsets_from_sizes, concat_ranges

# Maps one step's best path scores (per sequence and label) to the best score into each label and its backpointer.
TransitionFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def pack_by_time_step(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the indices that order all elements by time step, longest sequence first, and each step's slice.

    In this layout, the sequences still active at a step are always the first rows of the previous step.
    """
    sizes = np.diff(offsets)
    n_active = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    starts = offsets[np.argsort(-sizes, kind="stable")]
    order = starts[concat_ranges(np.zeros_like(n_active), n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    return order, [
        slice(*bounds) for bounds in pairwise(offsets_from_sizes(n_active).tolist())
    ]


def with_transitions(transitions: np.ndarray) -> TransitionFunction:
    """Return a transition function that adds ``transitions[i, j]`` for moving from label i to label j."""

    def transition_fn(path_scores: np.ndarray):
        candidate_scores = path_scores[:, :, None] + transitions
        return candidate_scores.max(axis=1), candidate_scores.argmax(axis=1)

    return transition_fn


def with_switching_penalty(penalty: float, n_labels: int) -> TransitionFunction:
    """Return a transition function that subtracts ``penalty`` for any label change.

    The uniform penalty makes each step linear rather than quadratic in the number of labels.
    """
    label_ids = np.arange(n_labels)

    def transition_fn(path_scores: np.ndarray):
        switch_scores = path_scores.max(axis=1, keepdims=True) - penalty
        return np.maximum(path_scores, switch_scores), np.where(
            path_scores >= switch_scores,
            label_ids,
            path_scores.argmax(1, keepdims=True),
        )

    return transition_fn


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transition_fn: TransitionFunction
) -> np.ndarray:
    """Return each element's label on the best path through its sequence. ``scores`` has one column per label."""
    order, steps = pack_by_time_step(offsets)
    path_scores = scores[order].astype(np.float64)
    backpointers = np.zeros(path_scores.shape, np.int16)
    for prev_step, step in pairwise(steps):
        incoming_scores, backpointers[step] = transition_fn(
            path_scores[prev_step][: step.stop - step.start]
        )
        path_scores[step] += incoming_scores
    path = path_scores.argmax(axis=1)
    rows = np.arange(len(path_scores))
    for step, prev_step in pairwise(reversed(steps)):
        path[prev_step][: step.stop - step.start] = backpointers[rows[step], path[step]]
    labels = np.empty_like(path)
    labels[order] = path
    return labels
