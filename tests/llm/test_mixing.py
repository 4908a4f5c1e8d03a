"""Tests for data mixing: per-source targets, scheduling and block packing."""

from collections import Counter, defaultdict
from random import Random

import pytest

from quartercast.llm import mixing
from tests.llm.corpora import to_multiset, random_text, with_conflicting_columns

DOC_SCHEMA = "doc_id long, text string, source string"
BLOCK_SIZE = 16


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    sources = ["big"] * 150 + ["Tiny", "é", "é"] + ["mid"] * 30 + [None] * 40
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        (None, random_text(rng, 3000), "big"),
        (900, None, "mid"),
        (901, " \t", "wordless"),
    ]


def build_mix_plan(docs_df):
    sized_docs_df = mixing.compute_document_sizes(
        with_conflicting_columns(docs_df), carried=["*"]
    )
    targets_df = mixing.source_targets(
        sized_docs_df, mixing.cyclic_weights(sized_docs_df, (5, 2, 1))
    )
    return (
        sized_docs_df,
        targets_df,
        mixing.plan_mix(sized_docs_df, targets_df, BLOCK_SIZE),
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_mix_plan(spark.createDataFrame(rows, DOC_SCHEMA))


def test_sources_meet_capped_targets_with_documents_sampled_at_most_three_times(
    rows, mix
):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len((text or "").split())
    # Sources Tiny, big, mid, wordless, é and null have weights 5, 2, 1, 5, 2 and 1. Four hit the repetition cap.
    targets = {
        source: 3 * source_sizes[source] for source in ("Tiny", "mid", "wordless", "é")
    }
    remaining_budget = sum(source_sizes.values()) - sum(targets.values())
    targets |= {"big": remaining_budget * 2 / 3, None: remaining_budget / 3}
    report = mixing.report_sampled_words(*mix).collect()
    sampled_word_counts = Counter()
    for row in report:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_word_counts[row.source] += row.taken
    assert len(report) == len(rows) and all(
        abs(sampled_word_counts[source] - targets[source]) <= 0.5 for source in targets
    )


def test_blocks_are_full_and_every_stream_prefix_preserves_source_proportions(
    rows, mix
):
    blocks = defaultdict(list)
    texts = {doc_id: text for doc_id, text, _ in rows}
    for row in mixing.mixed_documents(mix[0], mix[2]).collect():
        assert (
            row.text.split() == texts[row.doc_id].split()[: row.taken]
            and row.number == "number"
        )
        word_indices = [
            i
            for *_, start, count in row.placements
            for i in range(start, start + count)
        ]
        assert word_indices == list(range(row.taken))
        for placement in row.placements:
            blocks[placement.slot, row.source] += range(
                placement.offset, placement.offset + placement.n_words
            )
    schedule = [source for _, source in sorted(blocks)]
    last_slots = {source: slot for slot, source in sorted(blocks)}
    total_counts = Counter(schedule)
    prefix_counts = Counter()
    for (slot, source), offsets in blocks.items():
        assert sorted(offsets) == list(
            range(len(offsets) if slot == last_slots[source] else BLOCK_SIZE)
        )
    for prefix_length, source in enumerate(schedule, 1):
        prefix_counts[source] += 1
        assert all(
            abs(
                prefix_counts[name] - prefix_length * total_counts[name] / len(schedule)
            )
            < 4
            for name in total_counts
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, rows, mix):
    reordered_mix = build_mix_plan(
        spark.createDataFrame(rows[::-1], DOC_SCHEMA).repartition(3)
    )
    expected, actual = (
        to_multiset(mixing.mixed_documents(sized_docs_df, plan).collect())
        for sized_docs_df, _, plan in (mix, reordered_mix)
    )
    assert expected == actual


def test_unweighted_sources_have_zero_target_even_when_others_are_exhausted(spark, mix):
    weights_df = spark.createDataFrame(
        [("mid", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    targets_df = mixing.source_targets(mix[0], weights_df)
    assert all(
        row.target == 3 * row.source_size * (row.source == "mid")
        for row in targets_df.collect()
    )


def test_handles_empty_input(spark):
    assert (
        mixing.report_sampled_words(
            *build_mix_plan(spark.createDataFrame([], DOC_SCHEMA))
        ).collect()
        == []
    )
