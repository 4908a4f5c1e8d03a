"""Tests for suffix arrays and benchmark overlap against a brute-force n-gram search."""

import re
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.llm.arrays import offsets_from_sizes
from quartercast.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    longest_matches,
)
from quartercast.llm.suffix_array import NO_MATCH, SuffixArray
from tests.helpers import physical_plan
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(doc_id, text, items):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = words(item)
        ngram_size = min(13, len(item))
        ngrams = (
            {
                tuple(item[start : start + ngram_size])
                for start in range(len(item) - ngram_size + 1)
            }
            if item
            else set()
        )
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4),
    st.lists(st.integers(0, 2)),
)
@settings(deadline=None)
def test_suffix_array_is_sorted_and_finds_longest_matches(texts, query_tokens):
    token_ids = np.array([word for text in texts for word in text], np.int32)
    index = SuffixArray.of(token_ids, offsets_from_sizes(list(map(len, texts))))
    assert all(
        a < b
        for a, b in pairwise(index.tokens[start:].tolist() for start in index.order)
    )
    query = np.array(
        [word if word in token_ids else NO_MATCH for word in query_tokens] + [NO_MATCH]
    )
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    expected = [
        max(len(commonprefix([query_tokens[start:], suffix])) for suffix in suffixes)
        for start in range(len(query))
    ]
    assert index.longest_matches(query).tolist() == expected


@pytest.fixture(scope="module")
def corpus():
    rng = Random(3)
    long_item = random_text(rng, 40)
    single_ngram_item = random_text(rng, 13)
    items = [
        (10, long_item),
        (9, single_ngram_item),
        (9, single_ngram_item),
        (2, "Short ITEM é"),
        (3, "solo"),
        (4, " ... "),
        (5, None),
    ]
    items += [
        (None, "nameless item"),
        (6, "la " * 300),
        (7, " ".join(long_item.split()[5:25])),
    ]
    texts = [
        None,
        "",
        "?!",
        long_item.upper(),
        "short-item, é",
        "short item É",
        "nameless item",
        "la " * 30_000,
        "short",
    ]
    texts += [
        "item é",
        " ".join(long_item.split()[:12]),
        f"{random_text(rng, 247)} {single_ngram_item}",
        f"{single_ngram_item} {random_text(rng, 248)}",
    ]
    texts += [f"{random_text(rng, 60_000)} solo {long_item}"]
    return [*enumerate(texts), (3, long_item.upper()), (None, "solo")], items


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_overlap_matches_brute_force_ngram_search(spark, corpus, block_bytes):
    rows, items = corpus
    docs_df = make_documents(spark, rows)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    overlap_df = benchmark_overlap(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(benchmark_df),
        block_bytes=block_bytes,
    )
    assert to_multiset(overlap_df.drop("passages").collect()) == to_multiset(
        reference_overlap(*row, items) for row in rows
    )


def test_drop_contaminated_filters_rows_and_preserves_schema_without_shuffle(
    spark, corpus
):
    rows, items = corpus
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    decontaminated_df = drop_contaminated(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert (
        decontaminated_df.dtypes == docs_df.dtypes
        and "Exchange" not in physical_plan(decontaminated_df)
    )
    assert to_multiset(decontaminated_df.collect()) == to_multiset(
        row for row in docs_df.collect() if not reference_overlap(*row[:2], items)[-1]
    )


def test_longest_matches_report_document_and_offset(spark):
    docs_df = make_documents(
        spark,
        [
            (8, "x a b c d"),
            (None, "b c d e"),
            (5, "y y b c d e"),
            (4, "c d e"),
            (1, None),
        ],
    )
    matches_df = longest_matches(
        docs_df, spark.createDataFrame([(1, "a b c d e f")], ITEM_SCHEMA), min_words=3
    )
    assert sorted(matches_df.collect()) == [
        (1, 0, 4, 8, 1),
        (1, 1, 4, 5, 2),
        (1, 2, 3, 4, 0),
    ]


def test_handles_empty_input(spark):
    docs_df = make_documents(spark, ["one two"])
    benchmark_df = spark.createDataFrame([(1, "two")], ITEM_SCHEMA)
    assert benchmark_overlap(docs_df, benchmark_df).collect() == [
        (0, 2, 1, [(1, 2)], [1], True)
    ]
    assert benchmark_overlap(docs_df, benchmark_df.limit(0)).collect() == [
        (0, 2, 0, [], [], False)
    ]
    assert benchmark_overlap(docs_df.limit(0), benchmark_df).collect() == []
