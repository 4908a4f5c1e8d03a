"""Cluster exact and near-duplicate documents using MinHash LSH and odd sketches.

1. A single pass computes each text's shingle set fingerprint, band keys and odd sketch. Identical sets collapse into
   one *node*, so exact duplicates add no further work.
2. Nodes that share a band key are compared in tiles, where the sketches prune most pairs. No text is shuffled yet.
3. Text is joined in only for nodes that still have a candidate, and each edge is verified on the full shingle sets.
   A tile emits a spanning forest rather than all matching pairs.
4. An oversized bucket is first compared within its slices. This identifies its largest component, so the cross-slice
   comparison can skip all pairs within that component.

Text is split on ASCII whitespace, and only A-Z is lowercased. A text with no words, including null, has an empty
shingle set and matches nothing. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    offsets_from_sizes,
    distinct,
    from_lists,
    reduce_segments,
    run_start_mask,
    splitmix64,
    to_lists,
    to_structs,
)
from quartercast.llm.batches import to_record_batch, map_texts, iter_text_chunks
from quartercast.llm.components import connected_components
from quartercast.llm.frames import Materializer, broadcast_if_small, working_tables
from quartercast.llm.minhash import (
    SKETCH_BITS,
    MinHash,
    hamming_distances,
    shingle_sets,
)
from quartercast.llm.tiles import (
    TILE_KEYS,
    assign_cross_slice_tiles,
    iter_tiles,
    group_tile_members,
    assign_within_slice_tiles,
)
from quartercast.sources.scratch import materialize

# Target number of nodes per slice. A long text counts as one node per SHINGLES_PER_WEIGHT shingles.
SLICE_CAPACITY = 768
SHINGLES_PER_WEIGHT = 512
SIGNATURE_SCHEMA = "struct<n_shingles: long, set_sum: long, set_check: long, bands: array<long>, sketch: array<long>>"


def _row_key() -> Column:
    """Return a hash that, together with ``doc_id``, distinguishes rows with different IDs or text."""
    return F.xxhash64("doc_id", "text", F.isnull("text"))


def _row_join_condition(lookup: DataFrame, doc_id: Column, row_key: Column) -> Column:
    return (lookup["listed_key"] == row_key) & lookup["listed_id"].eqNullSafe(doc_id)


def _compute_signatures(minhash: MinHash, texts: pa.Array) -> pa.StructArray:
    sets = shingle_sets(texts, minhash.width)
    offsets = offsets_from_sizes(list(map(len, sets)))
    mixed_hashes = splitmix64(np.concatenate(sets))
    samples = minhash.samples(sets)
    row_offsets = np.arange(len(sets) + 1)
    return to_structs(
        n_shingles=np.diff(offsets),
        set_sum=reduce_segments(np.add, mixed_hashes, offsets).view(np.int64),
        set_check=reduce_segments(np.add, splitmix64(mixed_hashes), offsets).view(
            np.int64
        ),
        bands=to_lists(minhash.band_keys(samples).ravel(), row_offsets * minhash.bands),
        sketch=to_lists(minhash.odd_sketches(samples), row_offsets * SKETCH_BITS // 64),
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, max_bits: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each tile's candidate pairs as indices into the flattened members.

    A candidate pair shares no earlier band and has a sketch Hamming distance of at most ``max_bits``.
    """
    members = from_lists(batch["members"])[0]
    bands = members.field("bands").flatten().to_numpy().reshape(len(members), -1)
    sketches = members.field("sketch").flatten().to_numpy().reshape(len(members), -1)
    buckets = batch["bucket"].to_numpy()
    for tile_index, member_range, pair_mask in iter_tiles(batch):
        for earlier_band in bands[
            member_range, : (bands[member_range.start] == buckets[tile_index]).argmax()
        ].T:
            pair_mask &= earlier_band[:, None] != earlier_band
        left, right = np.nonzero(pair_mask)
        if (
            len(left)
            and (
                is_candidate := hamming_distances(sketches[member_range], left, right)
                <= max_bits
            ).any()
        ):
            yield tile_index, member_range.start + left[
                is_candidate
            ], member_range.start + right[is_candidate]


def _filter_candidate_members(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile that belong to a candidate pair."""
    for batch in batches:
        members = from_lists(batch["members"])[0]
        tile_indices = np.full(len(members), -1)
        for tile_index, left, right in _iter_candidate_pairs(batch, max_bits):
            tile_indices[left] = tile_indices[right] = tile_index
        candidates = np.flatnonzero(tile_indices >= 0)
        tile_cols = {
            name: batch[name].take(tile_indices[candidates]) for name in TILE_KEYS
        }
        yield to_record_batch(
            **tile_cols,
            node=members.field("node").take(candidates),
            slice=members.field("slice").take(candidates),
        )


def _cluster_verified_pairs(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return each set's component root after merging the candidate pairs that meet the Jaccard threshold."""
    shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array(list(map(len, sets)))
    sets, roots, in_source = (
        np.split(shingle_ids, np.cumsum(sizes)[:-1]),
        np.arange(len(sets)),
        np.zeros(len(shingles), bool),
    )
    run_starts = np.flatnonzero(run_start_mask(left))
    for source, candidates in zip(
        left[run_starts], np.split(right, run_starts[1:]), strict=True
    ):
        if len(candidates := candidates[roots[candidates] != roots[source]]):
            in_source[sets[source]] = True
            candidate_shingles = np.concatenate(
                [sets[candidate] for candidate in candidates.tolist()]
            )
            overlap = reduce_segments(
                np.add,
                in_source[candidate_shingles],
                offsets_from_sizes(sizes[candidates]),
                np.int64,
            )
            in_source[sets[source]] = False
            verified = candidates[
                100 * overlap
                >= threshold_pct * (sizes[source] + sizes[candidates] - overlap)
            ]
            roots[np.isin(roots, roots[verified])] = roots[source]
    return roots


def _iter_verified_edges(
    minhash: MinHash, max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = from_lists(batch["members"])[0]
        sets = [
            shingles
            for texts in iter_text_chunks(members.field("text"))
            for shingles in shingle_sets(texts, minhash.width)
        ]
        nodes = members.field("node").to_numpy()
        roots = np.arange(len(members))
        for _, left, right in _iter_candidate_pairs(batch, max_bits):
            candidates = distinct(np.concatenate([left, right]))
            pairs = np.searchsorted(candidates, left), np.searchsorted(
                candidates, right
            )
            roots[candidates] = candidates[
                _cluster_verified_pairs(
                    [sets[member] for member in candidates], *pairs, minhash.percent
                )
            ]
        is_non_root = nodes != nodes[roots]
        yield to_record_batch(node=nodes[is_non_root], root=nodes[roots[is_non_root]])


def _build_tile_edges(
    tile_members: DataFrame,
    nodes: DataFrame,
    docs: DataFrame,
    minhash: MinHash,
    materializer: Materializer,
) -> DataFrame:
    """Return the edges of a spanning forest over each tile's verified pairs."""
    max_bits = minhash.max_differing_bits()
    sketch_tiles = group_tile_members(
        tile_members.select(*TILE_KEYS, "node", "slice").join(nodes, "node"),
        "bands",
        "sketch",
    )
    schema = ", ".join(f"{name} long" for name in (*TILE_KEYS, "node", "slice"))
    candidate_members = materializer(
        sketch_tiles.mapInArrow(partial(_filter_candidate_members, max_bits), schema)
    )
    if candidate_members.isEmpty():
        return candidate_members.selectExpr("node", "node AS root")
    candidate_nodes = materializer(nodes.join(candidate_members, "node", "semi"))
    lookup = candidate_nodes.selectExpr(
        "node", "key AS listed_key", "doc_id AS listed_id"
    )
    texts = docs.join(
        broadcast_if_small(lookup),
        _row_join_condition(lookup, F.col("doc_id"), _row_key()),
    )
    nodes_with_text = (
        texts.select("node", "text").distinct().join(candidate_nodes, "node")
    )
    text_tiles = group_tile_members(
        candidate_members.join(nodes_with_text, "node"), "bands", "sketch", "text"
    )
    return text_tiles.mapInArrow(
        partial(_iter_verified_edges, minhash, max_bits), "node long, root long"
    )


def _find_shared_buckets(nodes: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the members of buckets with two or more nodes. Buckets with identical members keep only the lowest band."""
    weight = F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight")
    band_entries = nodes.select(
        "node", weight, F.posexplode("bands").alias("band", "bucket")
    )
    shared_buckets = materializer(
        band_entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = materializer(
        band_entries.join(broadcast_if_small(shared_buckets), "bucket")
    )
    bucket_stats = members.groupBy("bucket", "band").agg(
        F.sum("weight").alias("bucket_weight"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
    )
    unique_buckets = bucket_stats.groupBy("membership", "bucket_weight").agg(
        F.min_by("bucket", "band").alias("bucket")
    )
    return members.join(
        broadcast_if_small(materializer(unique_buckets.drop("membership"))), "bucket"
    )


def _assign_components(
    docs: DataFrame, minhash: MinHash, capacity: int, materializer: Materializer
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles`` and ``first``, a struct identifying its canonical row."""
    docs = docs.select("doc_id", "text")
    signature = map_texts(
        partial(_compute_signatures, minhash), "text", SIGNATURE_SCHEMA
    ).alias("signature")
    doc_signatures = docs.select("doc_id", _row_key().alias("key"), signature).select(
        "doc_id", "key", "signature.*"
    )
    rows = materializer(
        doc_signatures.withColumn("node", F.monotonically_increasing_id())
    )
    fingerprint_cols = ["n_shingles", "set_sum", "set_check"]
    sort_cols = [F.isnull("doc_id").alias("nameless"), "doc_id", "key"]
    non_empty_rows = rows.filter("n_shingles > 0")
    canonical_row = F.min(F.struct(*sort_cols, "node", "bands", "sketch")).alias(
        "lowest"
    )
    nodes = materializer(
        non_empty_rows.groupBy(*fingerprint_cols)
        .agg(canonical_row)
        .select(*fingerprint_cols, "lowest.*")
    )

    members = _find_shared_buckets(nodes, materializer)
    roots = connected_components(
        _build_tile_edges(
            assign_within_slice_tiles(members, capacity),
            nodes,
            docs,
            minhash,
            materializer,
        ),
        materializer,
    )
    oversized_bucket_members = members.filter(F.col("bucket_weight") > capacity)
    if not oversized_bucket_members.isEmpty():
        members_with_group = materializer(
            oversized_bucket_members.join(
                roots.withColumnRenamed("root", "group"), "node", "left"
            )
        )
        cross_slice_edges = _build_tile_edges(
            assign_cross_slice_tiles(members_with_group, capacity, materializer),
            nodes,
            docs,
            minhash,
            materializer,
        )
        roots = connected_components(roots.unionByName(cross_slice_edges), materializer)

    nodes_with_root = nodes.join(broadcast_if_small(roots), "node", "left")
    canonical_by_root = materializer(
        nodes_with_root.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min(F.struct(*sort_cols)).alias("leader"))
    )
    nodes_with_canonical = nodes_with_root.join(
        broadcast_if_small(canonical_by_root), "root", "left"
    )
    canonical_by_fingerprint = nodes_with_canonical.select(
        *fingerprint_cols, F.coalesce("leader", F.struct(*sort_cols)).alias("first")
    )
    empty_rows = rows.filter("n_shingles = 0").withColumn("first", F.struct(*sort_cols))
    return (
        non_empty_rows.join(canonical_by_fingerprint, fingerprint_cols)
        .unionByName(empty_rows)
        .select("doc_id", "key", "n_shingles", "first")
    )


def near_duplicate_clusters(
    docs: DataFrame, minhash: MinHash = MinHash(), capacity: int = SLICE_CAPACITY
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id, text``) to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in the cluster) and ``kept`` (whether the row
    has that ID). Null IDs sort last. Rows are matched on text only, so rows sharing an ID may be in different clusters.
    """
    with working_tables() as materializer:
        canonical_id = F.col("first.doc_id")
        cluster_cols = canonical_id.alias("component_id"), canonical_id.eqNullSafe(
            F.col("doc_id")
        ).alias("kept")
        return materialize(
            _assign_components(docs, minhash, capacity, materializer).select(
                "doc_id", "n_shingles", *cluster_cols
            )
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), capacity: int = SLICE_CAPACITY
) -> DataFrame:
    """Deduplicate to the single lowest-ID row per cluster, preserving all columns. Rows with no words are kept."""
    with working_tables() as materializer:
        is_canonical = (F.col("first.key") == F.col("key")) & F.col(
            "first.doc_id"
        ).eqNullSafe(F.col("doc_id"))
        non_empty_rows = _assign_components(
            docs, minhash, capacity, materializer
        ).filter("n_shingles > 0")
        key_cols = F.col("doc_id").alias("listed_id"), F.col("key").alias("listed_key")
        grouped_rows = non_empty_rows.groupBy(*key_cols, is_canonical.alias("leads"))
        duplicate_keys = materialize(
            grouped_rows.count().filter("NOT leads OR count > 1").drop("count")
        )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _row_key().alias("key"))
    join_condition = _row_join_condition(duplicate_keys, F.col("doc_id"), F.col("key"))
    deduplicated = rows.join(broadcast_if_small(duplicate_keys), join_condition, "anti")
    if not (repeated_canonical_keys := duplicate_keys.filter("leads")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                broadcast_if_small(repeated_canonical_keys), join_condition, "semi"
            ).dropDuplicates(["doc_id", "key"])
        )
    return deduplicated.select("row.*")
