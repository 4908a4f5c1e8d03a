"""Tests for MinHash near-duplicate clusters against an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from quartercast.llm import frames
from quartercast.llm.minhash import MinHash, hamming_distances
from quartercast.llm.text_dedup import drop_near_duplicates, near_duplicate_clusters
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents,
    connected_component_ids,
    random_text,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_duplicate_clusters(rows, threshold_percent):
    doc_ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    cluster_ids = connected_component_ids(doc_ids, edges)
    return [
        (doc_id, len(shingle_set), cluster_id, doc_id == cluster_id)
        for doc_id, shingle_set, cluster_id in zip(
            doc_ids, shingle_sets, cluster_ids, strict=True
        )
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    base_text = random_text(rng, 150)
    long_text = random_text(rng, 40_000)
    boundary_case_words = random_text(rng, 104).split()
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "É",
        "é",
        base_text,
        base_text,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [" ".join(boundary_case_words[:n_words]) for n_words in (104, 89)] + [
        " ".join(boundary_case_words[-88:])
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)]
    texts += [f"{base_text[:350]} {random_text(rng, 80)}" for _ in range(30)] + [
        random_text(rng, 120)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    doc_ids = rng.sample(range(1000), len(texts))
    duplicate_row = (2000, random_text(rng, 9))
    return [
        *zip(doc_ids, texts, strict=True),
        (None, base_text),
        (None, "alone"),
        (doc_ids[7], "same id"),
        duplicate_row,
        duplicate_row,
    ]


def test_odd_sketch_error_decreases_as_similarity_increases():
    minhash = MinHash()
    rng = np.random.default_rng(0)
    rmse = {}
    for intersection_size in (500, 800, 980):
        hashes = rng.integers(0, 2**64, (100, 1000), np.uint64)
        set_size = (1000 + intersection_size) // 2
        sketches = minhash.odd_sketches(
            minhash.samples([*hashes[:, :set_size], *hashes[:, -set_size:]])
        ).reshape(200, -1)
        distances = hamming_distances(sketches, np.arange(100), np.arange(100, 200))
        rmse[intersection_size] = np.sqrt(
            np.mean((minhash.similarity(distances) - intersection_size / 1000) ** 2)
        )
        assert np.mean(distances <= minhash.max_differing_bits()) == pytest.approx(
            int(intersection_size >= 800), abs=0.03
        )
    assert rmse[980] < 0.012 < rmse[800] < 0.035 < rmse[500]


@pytest.mark.parametrize(
    "capacity, broadcast_rows", [(768, frames.MAX_BROADCAST_ROWS), (3, 0)]
)
def test_clusters_match_all_pairs_comparison(
    spark, monkeypatch, rows, capacity, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    clusters_df = near_duplicate_clusters(
        with_conflicting_columns(make_documents(spark, rows)),
        MinHash(percent=85),
        capacity,
    )
    assert to_multiset(clusters_df.collect()) == to_multiset(
        reference_duplicate_clusters(rows, 85)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    expected = {
        (*row, *CONFLICTING_COLUMNS)
        for row, assignment in zip(
            rows, reference_duplicate_clusters(rows, 80), strict=True
        )
        if assignment[-1]
    }
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and to_multiset(deduplicated_df.collect()) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_clusters(make_documents(spark, [])).collect() == []
