"""Test tokenization, sequence models, connected components, tiling and sampling against reference implementations."""

import re
from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.llm import frames
from quartercast.llm.arrays import offsets_from_sizes
from quartercast.llm.batches import iter_text_chunks
from quartercast.llm.chains import viterbi, with_switching_penalty, with_transitions
from quartercast.llm.components import connected_components, local_component_roots
from quartercast.llm.crf import marginals
from quartercast.llm.language import label_words
from quartercast.llm.tiles import assign_cross_slice_tiles, group_tile_members
from quartercast.llm.words import NON_WHITESPACE_MASK, split_words
from tests.llm.corpora import connected_component_ids

SIZES = [3, 0, 1, 6, 2, 6, 0]


@given(st.lists(st.none() | st.text("aB É\t\n\x1f\xa0😀")))
@settings(deadline=None)
def test_split_words_matches_regex_tokenization(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], NON_WHITESPACE_MASK
    )
    tokens = words.vocabulary.take(words.ids).to_pylist()
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == expected


def test_text_chunks_preserve_all_texts_unsplit():
    texts = pa.array(["x" * size for size in (10, 5000, 0, 300, 900, 900)] + [None])
    chunks = list(iter_text_chunks(texts, 1000))
    assert (
        len(chunks) > 2
        and pa.concat_arrays(chunks) == texts
        and not list(iter_text_chunks(texts[:0]))
    )


def paths_with_scores(scores, transitions):
    paths = list(product(range(scores.shape[1]), repeat=len(scores)))
    transition_scores = [
        sum(transitions[transition] for transition in pairwise(path)) for path in paths
    ]
    return paths, np.add(
        [sum(scores[range(len(path)), path]) for path in paths], transition_scores
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = offsets_from_sizes(SIZES)
    scores = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))

    def decode_brute_force(transitions):
        candidates = (
            paths_with_scores(scores[start:end], transitions)
            for start, end in pairwise(offsets)
            if end > start
        )
        return [
            label
            for paths, path_scores in candidates
            for label in paths[np.argmax(path_scores)]
        ]

    assert viterbi(
        scores, offsets, with_transitions(transitions)
    ).tolist() == decode_brute_force(transitions)
    assert viterbi(
        scores, offsets, with_switching_penalty(1.5, 3)
    ).tolist() == decode_brute_force(1.5 * np.eye(3) - 1.5)
    assert label_words(scores, offsets, 1.5).tolist() == decode_brute_force(
        1.5 * np.eye(3) - 1.5
    )


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = offsets_from_sizes(SIZES)
    scores = rng.normal(size=(offsets[-1], 2))
    transitions = rng.normal(size=(2, 2))
    expected_marginals = np.zeros_like(scores)
    expected_transition_counts = np.zeros((2, 2))
    for start, end in pairwise(np.unique(offsets)):
        paths, path_scores = paths_with_scores(scores[start:end], transitions)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum(), strict=True
        ):
            expected_marginals[range(start, end), path] += probability
            for transition in pairwise(path):
                expected_transition_counts[transition] += probability
    assert all(
        map(
            np.allclose,
            marginals(scores, offsets, transitions),
            (expected_marginals, expected_transition_counts),
        )
    )


@pytest.mark.parametrize("broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(1)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((79, leaf) for leaf in range(40, 79)),
        (5, 5),
    ]
    edges += [tuple(rng.sample(range(80, 150), 2)) for _ in range(40)]
    expected = connected_component_ids(list(range(150)), edges)
    assert local_component_roots(150, *np.array(edges).T).tolist() == expected
    with frames.working_tables() as store:
        actual = connected_components(
            spark.createDataFrame(edges, "node long, root long"), store
        ).collect()
    assert sorted(actual) == [
        (node, expected[node])
        for node in sorted({endpoint for edge in edges for endpoint in edge})
    ]


def test_tiles_cover_each_pair_once_except_within_largest_group(spark):
    groups = [7] * 40 + [8] * 6 + [None] * 14
    rows = [(1, node, 1, group) for node, group in enumerate(groups)] + [
        (2, node, 1, 7) for node in range(40)
    ]
    members = spark.createDataFrame(
        rows, "bucket long, node long, weight long, group long"
    )
    with frames.working_tables() as store:
        tiles = group_tile_members(
            assign_cross_slice_tiles(members, 5, store)
        ).collect()
    pair_counts = Counter(
        (tile.bucket, a.node, b.node)
        for tile in tiles
        for a, b in combinations(sorted(tile.members), 2)
        if a.slice != b.slice or tile.low_slice == tile.high_slice
    )
    assert pair_counts == Counter(
        (1, a, b) for a, b in combinations(range(60), 2) if b >= 40
    )
    assert max(len(tile.members) for tile in tiles) <= 20


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        frames.bounded_sample(spark.range(5000, numPartitions=n), ["id"], 100).collect()
        for n in (1, 7)
    )
    assert len(single_partition) == 100 and single_partition == multi_partition
