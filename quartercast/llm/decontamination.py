"""Detect benchmark text in training documents to prevent test set leakage.

Each task builds a suffix array over every shard of its documents and looks up every benchmark suffix by binary
search. Documents are searched in place: the benchmark is sent to the tasks in size-bounded blocks, one pass per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. They are compared as
text, not by hash. Null and empty texts have no words and match nothing.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    distinct,
    segment_ids,
    concat_ranges,
    run_start_mask,
    to_lists,
    to_structs,
)
from quartercast.llm.batches import (
    to_record_batch,
    limit_batch_bytes,
    map_texts,
    iter_text_chunks,
)
from quartercast.llm.suffix_array import NO_MATCH, SuffixArray, insert_separators
from quartercast.llm.words import ALPHANUMERIC_MASK, TokenizedTexts, split_words
from quartercast.sources.scratch import materialize

WINDOW = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 5 << 20
BLOCK_BYTES = 8 << 20


class _BenchmarkBlock(NamedTuple):
    """A tokenized subset of the benchmark items."""

    item_ids: pa.Array
    words: TokenizedTexts

    def search(
        self, texts: pa.Array
    ) -> tuple[SuffixArray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard's suffix array, items as shard token ids, item offsets and the longest match per suffix."""
        shard = split_words(texts, ALPHANUMERIC_MASK)
        index = SuffixArray.of(shard.ids, shard.bounds)
        shard_token_ids = (
            pc.index_in(self.words.vocabulary, shard.vocabulary)
            .fill_null(NO_MATCH)
            .to_numpy()
        )
        query, offsets = insert_separators(
            shard_token_ids[self.words.ids], self.words.bounds, NO_MATCH
        )
        return index, query, offsets, index.longest_matches(query)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the benchmark into one or more blocks of about ``block_bytes``, collecting one at a time."""
    items = benchmark.select("item_id", "text").distinct()
    num_blocks = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    )
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        yield _BenchmarkBlock(
            block["item_id"].combine_chunks(),
            split_words(block["text"].combine_chunks(), ALPHANUMERIC_MASK),
        )


def _compute_overlaps(
    block: _BenchmarkBlock, window: int, texts: pa.Array
) -> pa.StructArray:
    """Return the word count, passages covered by matching n-grams and matched item ids for each text in a shard."""
    index, query, item_offsets, match_lengths = block.search(texts)
    item_indices = segment_ids(item_offsets)
    ngram_sizes = np.clip(np.diff(item_offsets) - 1, 1, window)[item_indices]
    starts = np.flatnonzero(match_lengths >= ngram_sizes)
    low, high = index.occurrences(query, starts, ngram_sizes[starts])

    # Identical n-grams share the same ranks. Deduplicate them to stay linear when items and texts are both repetitive.
    _, first_indices, ngram_ids = np.unique(
        low << 24 | ngram_sizes[starts], return_index=True, return_inverse=True
    )
    counts = (high - low)[first_indices]
    ranks = concat_ranges(low[first_indices], counts)
    match_ends = np.zeros(len(index.tokens), np.int32)
    np.maximum.at(
        match_ends,
        index.order[ranks],
        index.order[ranks] + np.repeat(ngram_sizes[starts[first_indices]], counts),
    )
    is_covered = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    spans = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2)
    passage_offsets = np.searchsorted(spans[:, 0], index.bounds)
    spans -= index.bounds[segment_ids(passage_offsets), None]

    ngram_item_pairs = distinct(ngram_ids << 32 | item_indices[starts])
    ngram_offsets = np.searchsorted(
        ngram_item_pairs >> 32, np.arange(len(first_indices) + 1)
    )
    doc_ngram_pairs = distinct(
        index.locate(ranks)[0] << 32 | np.repeat(np.arange(len(first_indices)), counts)
    )
    items = [[] for _ in range(len(texts))]
    for doc_pairs in np.split(
        doc_ngram_pairs, np.flatnonzero(run_start_mask(doc_ngram_pairs >> 32))
    )[1:]:
        begin, end = (
            ngram_offsets[doc_pairs.astype(np.int32) + step] for step in (0, 1)
        )
        items[doc_pairs[0] >> 32] = distinct(
            ngram_item_pairs[concat_ranges(begin, end - begin)].astype(np.int32)
        )
    items = pa.array(items, pa.list_(pa.int32()))
    return to_structs(
        n_words=np.diff(index.bounds) - 1,
        passages=to_lists(
            to_structs(start=spans[:, 0], end=spans[:, 1]), passage_offsets
        ),
        item_ids=to_lists(block.item_ids.take(items.values), items.offsets),
    )


def _count_covered_words(passages: Column) -> Column:
    def merge_passage(acc: Column, passage: Column) -> Column:
        end = F.greatest(acc["end"], passage["end"])
        word_count = acc["words"] + end - F.greatest(acc["end"], passage["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    return F.aggregate(
        passages, F.expr("named_struct('words', 0L, 'end', 0L)"), merge_passage
    )["words"]


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with ``n_words``, ``n_hit``, ``passages`` and ``item_ids``."""
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = f"struct<n_words: long, passages: array<struct<start: long, end: long>>, item_ids: array<{item_type}>>"

    def build_overlap_column(block: _BenchmarkBlock) -> Column:
        return map_texts(
            partial(_compute_overlaps, block, window), "text", return_type, SHARD_BYTES
        ).alias("found")

    blocks = _blocks(benchmark, block_bytes)
    digest = F.sha2("text", 256).alias("digest")
    rows = docs.select(
        F.struct("*").alias("row"), digest, build_overlap_column(next(blocks))
    )
    overlaps = F.array("found")
    if extra_overlaps := [
        materialize(
            docs.select(digest, build_overlap_column(block)).filter(
                "size(found.passages) > 0"
            )
        )
        for block in blocks
    ]:
        overlaps_by_digest = (
            reduce(DataFrame.union, extra_overlaps)
            .groupBy("digest")
            .agg(F.collect_set("found").alias("more"))
        )
        rows = rows.join(materialize(overlaps_by_digest), "digest", "left")
        overlaps = F.coalesce(F.concat(overlaps, "more"), overlaps)
    passages = F.sort_array(F.flatten(overlaps["passages"]))
    item_ids = F.sort_array(
        F.array_distinct(F.array_compact(F.flatten(overlaps["item_ids"])))
    )
    return rows.select(
        "row",
        F.col("found.n_words").alias("n_words"),
        _count_covered_words(passages).alias("n_hit"),
        passages.alias("passages"),
        item_ids.alias("item_ids"),
    )


def _is_contaminated(threshold_percent: float) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    threshold_percent: float = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the n-gram overlap of each row of ``docs`` (``doc_id, text``) with ``benchmark`` (``item_id, text``).

    A word is a *hit* if it is part of a match of ``window`` consecutive words of an item, or of a whole shorter
    item. Returns ``doc_id, n_words, n_hit``, the matched ``passages`` as end-exclusive word offsets, the sorted
    matching ``item_ids``, and ``contaminated``: true if there are hits and they make up at least ``threshold_percent``
    of the words. Item ids are deduplicated; an item with a null id produces hits but is not listed. Passages from
    different blocks may overlap.
    """
    overlaps = _with_overlap(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return overlaps.select(
        "row.doc_id",
        *overlaps.columns[1:],
        _is_contaminated(threshold_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    threshold_percent: float = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`benchmark_overlap` flags as contaminated, preserving all columns."""
    return (
        _with_overlap(docs, benchmark, window, block_bytes)
        .filter(~_is_contaminated(threshold_percent))
        .select("row.*")
    )


def _find_matches(
    block: _BenchmarkBlock, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch, row_offset = batch.sort_by("doc_id"), 0
        for texts in iter_text_chunks(batch["text"], SHARD_BYTES):
            index, query, item_offsets, match_lengths = block.search(texts)
            starts = np.flatnonzero(match_lengths >= max(min_words, 1))
            rank_ranges = zip(
                *index.occurrences(query, starts, match_lengths[starts]), strict=True
            )
            first_positions = np.array(
                [index.order[low:high].min() for low, high in rank_ranges], np.int64
            )
            rows = segment_ids(index.bounds)[first_positions]
            items = segment_ids(item_offsets)[starts]
            yield to_record_batch(
                item_id=block.item_ids.take(items),
                item_word=starts - item_offsets[items],
                length=match_lengths[starts],
                doc_id=batch["doc_id"].take(row_offset + rows),
                doc_word=first_positions - index.bounds[rows],
            )
            row_offset += len(texts)


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each item suffix's longest exact match in any document, keeping matches of at least ``min_words`` words.

    Returns ``item_id, item_word, length, doc_id, doc_word``, with zero-based word offsets. Ties are broken by
    the lowest document id (nulls last), then by the earliest position.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    doc_type = texts.dtypes[0][1]
    schema = f"item_id {item_type}, item_word long, length long, doc_id {doc_type}, doc_word long"
    match = F.struct("length", "doc_id", "doc_word")
    best_match = F.min_by(
        match, F.struct(-F.col("length"), F.isnull("doc_id"), match)
    ).alias("best")
    block_matches = (
        texts.mapInArrow(partial(_find_matches, block, min_words), schema)
        for block in _blocks(benchmark, block_bytes)
    )
    all_matches = reduce(DataFrame.union, (materialize(df) for df in block_matches))
    return (
        all_matches.groupBy("item_id", "item_word")
        .agg(best_match)
        .select("item_id", "item_word", "best.*")
    )
