"""Tests for lattice decoding, and for embedding deduplication against an all-pairs comparison."""

import numpy as np
import pytest

from quartercast.llm.embedding_dedup import near_duplicate_vectors
from quartercast.llm.lattice import ROOTS, nearest_point
from tests.llm.corpora import (
    to_multiset,
    connected_component_ids,
    with_conflicting_columns,
)


def make_vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def vector_with_cosine_similarity(rng, vector, similarity):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return similarity * unit_vector + np.sqrt(
        1 - similarity**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_no_adjacent_lattice_point_is_closer_than_decoded_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_point(points)
    assert (
        len(ROOTS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ ROOTS.T <= 1).all()


def test_links_pairs_just_above_similarity_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(600, 64))
    similar_vectors = [
        vector_with_cosine_similarity(rng, vector, 0.9501 if i < 400 else 0.9499)
        for i, vector in enumerate(base_vectors)
    ]
    result_rows = near_duplicate_vectors(
        make_vectors(
            spark, list(enumerate(np.vstack([base_vectors, similar_vectors]).tolist()))
        )
    ).collect()
    link_counts = np.array([row.n_links for row in sorted(result_rows)]).reshape(2, 600)
    assert (
        link_counts[:, :400].mean() >= 0.97
        and link_counts.max() == 1
        and not link_counts[:, 400:].any()
    )


@pytest.mark.parametrize("capacity", [1000, 12])
def test_dense_clusters_and_edge_cases_match_all_pairs_comparison(spark, capacity):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=32)
    chain = [rng.normal(size=32)]
    plane_basis = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    chain += [
        np.cos(0.2 * step) * plane_basis[0] + np.sin(0.2 * step) * plane_basis[1]
        for step in range(12)
    ]
    dense_cluster = [
        vector_with_cosine_similarity(rng, centre, similarity)
        for similarity in [0.998] * 100 + [0.985] * 20 + [0.9] * 3
    ]
    embeddings = np.array(
        [
            *dense_cluster,
            *chain,
            *[dense_cluster[0]] * 30,
            *[dense_cluster[110]] * 2,
            *rng.normal(size=(50, 32)),
        ]
    )
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    vec_ids = [None, *rng.permutation(len(embeddings) - 1).tolist()]
    cluster_ids = connected_component_ids(vec_ids, np.argwhere(adjacency))
    expected = [
        (vec_id, n_matches - 1, cluster_id, vec_id == cluster_id)
        for vec_id, n_matches, cluster_id in zip(
            vec_ids, adjacency.sum(1), cluster_ids, strict=True
        )
    ]

    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2 + [[1.0], [1.0, 0.0]]
    extreme_magnitude_rows = [
        (-7, [1e300, 2e300, 0.0]),
        (-7, [1e300, 2e300, 0.0]),
        (-9, [1e-300, 2e-300, -0.0]),
    ]
    expected += (
        [(vec_id, 0, vec_id, True) for vec_id in range(1000, 1014)]
        + [(-7, 2, -9, False)] * 2
        + [(-9, 2, -9, True)]
    )
    vectors_df = make_vectors(
        spark,
        [
            *zip(vec_ids, embeddings.tolist(), strict=True),
            *enumerate(edge_cases, 1000),
            *extreme_magnitude_rows,
        ],
    )
    assert to_multiset(
        near_duplicate_vectors(
            with_conflicting_columns(vectors_df), capacity=capacity
        ).collect()
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(make_vectors(spark, [])).collect() == []
