"""Find near-duplicate embeddings by cosine similarity, using multi-probe LSH on the E8 lattice.

Identical vectors are deduplicated into one *node*. Two nodes collide if, in any hash table, one's primary cell is the
other's primary cell or one of its probe cells. Bucket sizes are computed from cell ids alone, and vectors are joined
only for colliding nodes. These are compared in bounded tiles, which emit counts and a spanning forest, never pairs.

A large cluster of near duplicates would still have quadratic cost, so the nodes of an oversized bucket that lie within
half the threshold angle of their centroid form a *clique*: by the triangle inequality, all match without comparison.
"""

from collections.abc import Iterator
from functools import partial
from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    from_lists,
    concat_ranges,
    reduce_segments,
    to_lists,
    to_structs,
)
from quartercast.llm.batches import to_record_batch, limit_batch_bytes
from quartercast.llm.components import connected_components, local_component_roots
from quartercast.llm.frames import Materializer, broadcast_if_small, working_tables
from quartercast.llm.lattice import LatticeHash
from quartercast.llm.tiles import (
    assign_cross_slice_tiles,
    iter_tiles,
    group_tile_members,
)
from quartercast.sources.scratch import materialize

SLICE_CAPACITY = 128
HASH_BATCH_SIZE = 256
ROUNDING_TOLERANCE = 1e-9


def _hash_vectors(lattice: LatticeHash, vectors: pa.Array) -> pa.Array:
    """Compute the L2 norm and lattice cells of each vector."""
    values, offsets = from_lists(vectors)
    values = values.to_numpy().astype(np.float64)
    dims = np.diff(offsets)
    norms = reduce_segments(np.hypot, np.abs(values), offsets)
    cells = np.empty((len(dims), lattice.tables * (1 + lattice.probes)), np.int64)
    for dim in np.unique(dims).tolist():
        same_dim_rows = np.flatnonzero(dims == dim)
        for rows in np.split(
            same_dim_rows, range(HASH_BATCH_SIZE, len(same_dim_rows), HASH_BATCH_SIZE)
        ):
            unit_vectors = (
                values[concat_ranges(offsets[rows], dims[rows])].reshape(-1, dim)
                / norms[rows, None]
            )
            cells[rows] = lattice.cells(unit_vectors).reshape(len(rows), -1)
    return to_structs(
        norm=norms,
        cells=to_lists(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]),
    )


def _filter_first_collisions(
    bucket: int, cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep pairs for which ``bucket`` is the lowest colliding cell in their first colliding table, so each counts once."""
    table = (cells[0] == bucket).any(axis=1).argmax()
    left_cells = cells[left, : table + 1]
    right_cells = cells[right, : table + 1]
    left_hits = (left_cells[:, :, :1] == right_cells).any(axis=2)
    right_hits = (right_cells[:, :, :1] == left_cells).any(axis=2)
    collides = left_hits | right_hits
    sentinel = np.iinfo(np.int64).max
    primary_cells = np.where(
        left_hits[:, -1], left_cells[:, -1, 0], sentinel
    ), np.where(right_hits[:, -1], right_cells[:, -1, 0], sentinel)
    is_first_collision = (np.minimum(*primary_cells) == bucket) & ~collides[:, :-1].any(
        axis=1
    )
    return left[is_first_collision], right[is_first_collision]


def _find_tile_edges(
    lattice: LatticeHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the matching vector count and local component root for each tile member that has a match in its tile."""
    for batch in batches:
        members = from_lists(batch["members"])[0]
        nodes, copies, norms = (
            members.field(name).to_numpy() for name in ("node", "copies", "norm")
        )
        cliques = members.field("group").fill_null(members.field("node")).to_numpy()
        cells = (
            members.field("cells")
            .flatten()
            .to_numpy()
            .reshape(len(members), lattice.tables, -1)
        )
        values, offsets = from_lists(members.field("vector"))
        unit_vectors = values.to_numpy() / np.repeat(norms, np.diff(offsets))
        buckets = batch["bucket"].to_numpy()
        match_counts = np.zeros_like(nodes)
        roots = nodes.copy()
        for row, tile_slice, pair_mask in iter_tiles(batch):
            tile = unit_vectors[
                offsets[tile_slice.start] : offsets[tile_slice.stop]
            ].reshape(len(pair_mask), -1)
            is_match = (
                pair_mask
                & (tile @ tile.T >= threshold)
                & (cliques[tile_slice, None] != cliques[tile_slice])
            )
            left, right = _filter_first_collisions(
                buckets[row], cells[tile_slice], *np.nonzero(is_match)
            )
            if len(left):
                np.add.at(
                    match_counts[tile_slice],
                    np.concatenate([left, right]),
                    copies[tile_slice][np.concatenate([right, left])],
                )
                roots[tile_slice] = nodes[tile_slice][
                    local_component_roots(len(tile), left, right)
                ]
        yield to_record_batch(
            node=nodes[match_counts > 0],
            root=roots[match_counts > 0],
            links=match_counts[match_counts > 0],
        )


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _find_cliques(
    members: DataFrame,
    nodes: DataFrame,
    threshold: float,
    capacity: int,
    materializer: Materializer,
) -> DataFrame:
    """Group nodes by their largest oversized bucket and return ``node, group, copies`` for those near the centroid."""
    largest_bucket = F.max(F.struct("size", "bucket"))["bucket"].alias("group")
    candidates = (
        members.filter(F.col("size") > capacity)
        .groupBy("node")
        .agg(largest_bucket)
        .join(nodes, "node")
    )
    unit_vector = F.transform("vector", lambda value: value / F.col("norm")).alias(
        "unit"
    )
    unit_vectors = materializer(
        candidates.select("node", "group", "copies", unit_vector)
    )
    sums = (
        unit_vectors.select("group", F.posexplode("unit"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("col"))
    )
    sum_vector = F.sort_array(F.collect_list(F.struct("pos", "col")))["col"]
    centroids = materializer(sums.groupBy("group").agg(sum_vector.alias("centre")))
    is_near_centroid = _dot("unit", "centre") > (
        cos(acos(threshold) / 2) + ROUNDING_TOLERANCE
    ) * F.sqrt(_dot("centre", "centre"))
    return materializer(
        unit_vectors.join(centroids, "group")
        .filter(is_near_centroid)
        .select("node", "group", "copies")
    )


def _build_similarity_edges(
    nodes: DataFrame,
    threshold: float,
    lattice: LatticeHash,
    capacity: int,
    materializer: Materializer,
) -> DataFrame:
    """Build ``node, root, links`` edges, where ``links`` sums per node to its count of matching vectors in other nodes."""
    entries = nodes.select("node", F.posexplode("cells").alias("probe", "bucket"))
    is_primary_cell = F.col("probe") % (1 + lattice.probes) == 0
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bool_or(is_primary_cell).alias("inhabited")
    )
    candidate_buckets = materializer(
        bucket_stats.filter("size > 1 AND inhabited").drop("inhabited")
    )
    members = materializer(
        entries.join(broadcast_if_small(candidate_buckets), "bucket").drop("probe")
    )

    cliques = _find_cliques(members, nodes, threshold, capacity, materializer)
    clique_totals = materializer(
        cliques.groupBy("group").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    clique_edges = cliques.join(broadcast_if_small(clique_totals), "group").selectExpr(
        "node", "root", "total - copies AS links"
    )

    grouped = members.join(
        broadcast_if_small(cliques.drop("copies")), "node", "left"
    ).withColumn("weight", F.lit(1))
    tiled = assign_cross_slice_tiles(grouped, capacity, materializer).join(
        nodes, "node"
    )
    tiles = group_tile_members(tiled, "group", "copies", "norm", "vector", "cells")
    tile_edges = tiles.mapInArrow(
        partial(_find_tile_edges, lattice, threshold),
        "node long, root long, links long",
    )
    return materializer(clique_edges.union(tile_edges))


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    lattice: LatticeHash = LatticeHash(),
    capacity: int = SLICE_CAPACITY,
) -> DataFrame:
    """Cluster the rows of ``embeddings`` (``vec_id, embedding``) by cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other matching rows), ``component_id`` (the lowest id in the
    connected component) and ``kept`` (whether the row has that id). Similarities are computed in double precision,
    with no false positives. The default lattice has 99% recall at a similarity of exactly 0.95; a lower threshold
    needs a larger ``cell_width``.

    A vector that is null, empty or zero, or has a null, NaN or infinite element, matches nothing. Vectors of
    different dimensions never match. Duplicate rows match each other. Null ids sort last.
    """
    limit_batch_bytes(embeddings.sparkSession)
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = F.coalesce(
        is_finite & F.exists("vector", lambda value: value != 0), F.lit(False)
    )
    fingerprint = {
        "print": F.xxhash64("vector"),
        "check": F.xxhash64(F.size("vector"), "vector"),
    }
    fingerprinted = rows.filter(is_valid).withColumns(fingerprint)
    hash_udf = F.arrow_udf(
        lambda vectors: _hash_vectors(lattice, vectors),
        "struct<norm: double, cells: array<long>>",
    )
    with working_tables() as materializer:
        deduplicated = fingerprinted.groupBy(*fingerprint, "vector").agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("id")
        )
        hashed = deduplicated.withColumn("hashed", hash_udf("vector")).select(
            *deduplicated.columns, "hashed.*"
        )
        nodes = materializer(hashed.withColumn("node", F.monotonically_increasing_id()))
        edges = _build_similarity_edges(
            nodes, threshold, lattice, capacity, materializer
        )
        nodes_with_roots = nodes.join(
            broadcast_if_small(connected_components(edges, materializer)),
            "node",
            "left",
        )
        representatives = materializer(
            nodes_with_roots.filter("root IS NOT NULL")
            .groupBy("root")
            .agg(F.min("id").alias("leader"))
        )
        nodes_with_counts = nodes_with_roots.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        vector_results = nodes_with_counts.join(
            broadcast_if_small(representatives), "root", "left"
        ).selectExpr(
            *fingerprint,
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(leader, id) AS component_id"
        )
        valid_results = fingerprinted.join(vector_results, list(fingerprint)).select(
            "vec_id", "n_links", "component_id"
        )
        all_results = valid_results.union(
            rows.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
        )
        return materialize(
            all_results.withColumn(
                "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
            )
        )
