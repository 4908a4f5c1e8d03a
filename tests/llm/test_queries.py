"""Tests for production settings on the sample tables: held-out accuracy, digests and the end-to-end pipeline."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quartercast.llm import queries
from quartercast.sources.scratch import materialize
from tests.helpers import rows_by_key
from tests.llm.corpora import to_multiset, with_conflicting_columns
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_pii import plain_spans
from tests.llm.test_text_dedup import reference_duplicate_clusters


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.mark.parametrize(
    "query, table, truth, answer, fold, least",
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.93),
        (queries.quality_scores, "labels", "quality", "predicted", (3, 1), 0.97),
        (queries.document_languages, "documents", "lang", "lang_pred", (4, 2), 0.98),
    ],
)
def test_held_out_accuracy(
    spark, small_tables, query, table, truth, answer, fold, least
):
    rows = rows_by_key(query(spark, small_tables), "doc_id")
    true_labels = column(small_tables, table, truth)
    assert rows.keys() == column(small_tables, "documents", "text").keys()
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % fold[0] == fold[1])
        for doc_id, row in rows.items()
    )
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert (
        np.mean(
            [
                rows[doc_id][answer] == label
                for doc_id, label in true_labels.items()
                if rows[doc_id].held_out
            ]
        )
        >= least
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_tables, tmp_path):
    labels = column(tiny_tables, "labels", "toxic")
    flipped_labels = [
        label ^ (crc32(b"%d" % doc_id) % 5 == 0) for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    docs_df = queries.read_table(spark, tiny_tables, "documents")
    assert all(
        map(
            np.array_equal,
            queries.fit_toxicity(docs_df, tiny_tables),
            queries.fit_toxicity(docs_df, tmp_path),
        )
    )


def test_contamination_and_pii_digests_match_reference(spark, tiny_tables):
    texts = column(tiny_tables, "documents", "text")
    items = column(tiny_tables, "benchmark", "text").items()
    overlaps = (reference_overlap(*row, items) for row in texts.items())
    expected = [
        (*doc_stats, len(item_ids), digest(sorted(map(str, item_ids))), is_contaminated)
        for *doc_stats, item_ids, is_contaminated in overlaps
    ]
    assert to_multiset(
        queries.benchmark_contamination(spark, tiny_tables).collect()
    ) == to_multiset(expected)
    for row in queries.personal_data(spark, tiny_tables).collect():
        expected_spans = [
            "{}:{}:{}".format(*span) for span in plain_spans(texts[row.doc_id])
        ]
        text = texts[row.doc_id]
        assert row.base_sha256 == digest(expected_spans) and sum(row[1:5]) == len(
            expected_spans
        )
        assert row.spans.startswith(",".join(expected_spans)) and row.spans.count(
            "secret"
        ) == text.lower().count('token = "')


@pytest.fixture(scope="module")
def stages(spark, tiny_tables):
    """Return the rows before and after each stage, using sample documents plus duplicates, nulls and a long text."""
    docs_df = queries.read_table(spark, tiny_tables, "documents")
    long_text = " ".join(f"w{i}x" for i in range(100_000)) + " a@b.cd"
    edge_cases = [
        (None,) * 5,
        (None,) * 5,
        (-1, "", "en", "src0", 0),
        (-2, long_text, None, None, len(long_text)),
    ]
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id < 20")).union(
            spark.createDataFrame(edge_cases, docs_df.schema)
        )
    )
    stage_dfs = [materialize(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], tiny_tables)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_filter_stages_drop_only_toxic_duplicate_and_contaminated_rows(
    stages, tiny_tables
):
    raw, non_toxic, deduplicated, decontaminated = (
        [row[:2] for row in rows] for rows in stages[:4]
    )
    toxicity_labels = column(tiny_tables, "labels", "toxic")
    items = column(tiny_tables, "benchmark", "text").items()
    dropped_ids = {doc_id for doc_id, _ in to_multiset(raw) - to_multiset(non_toxic)}
    assert dropped_ids and all(
        toxicity_labels.get(doc_id, 1) and doc_id >= 0 for doc_id in dropped_ids
    )
    representatives = {
        row
        for row, assignment in zip(
            non_toxic, reference_duplicate_clusters(non_toxic, 80), strict=True
        )
        if assignment[-1]
    }
    assert (
        to_multiset(deduplicated) == to_multiset([*representatives, (None, None)])
        and len(deduplicated) < len(non_toxic) - 10
    )
    assert (
        to_multiset(decontaminated)
        == to_multiset(
            row for row in deduplicated if not reference_overlap(*row, items)[-1]
        )
        != to_multiset(deduplicated)
    )


def test_final_stages_redact_and_mix_remaining_documents(stages):
    decontaminated, redacted, mixed = stages[3:]
    assert to_multiset(row[:1] for row in redacted) == to_multiset(
        row[:1] for row in decontaminated
    )
    assert not any(plain_spans(row.text) for row in redacted)
    assert [row.text[-7:] for row in redacted if row.doc_id == -2] == ["[EMAIL]"]
    assert all(
        row.n_chars == len(row.text) and row.taken == len(row.text.split())
        for row in mixed
    )
    total_words = sum(len((row.text or "").split()) for row in redacted)
    assert sum(row.taken for row in mixed) == pytest.approx(total_words, abs=11)


def test_pipeline_handles_empty_corpus(spark, tiny_tables, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{tiny_tables}/{table_name}.parquet")[:0],
            tmp_path / f"{table_name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
