"""Run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Classifiers exclude a fixed fold of documents
from training and flag it as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm import mixing
from quartercast.llm.decontamination import benchmark_overlap
from quartercast.llm.embedding_dedup import near_duplicate_vectors
from quartercast.llm.language import LanguageModel, identify_languages
from quartercast.llm.minhash import MinHash
from quartercast.llm.pii import SpanClassifier, detect_pii
from quartercast.llm.pii_labelers import PII_KINDS
from quartercast.llm.quality import fit_quality_model, quality_score
from quartercast.llm.text_dedup import near_duplicate_clusters
from quartercast.llm.toxicity import ToxicityModel, ToxicityTrainer

SOURCE_WEIGHTS = (5, 2, 1)
# Each pair is (number of folds, held-out fold index).
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)
QUALITY_FOLD = (3, 1)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(num_folds: int, fold_index: int) -> Column:
    """Flag rows assigned to this fold by the CRC-32 of ``doc_id`` cast to string. Null IDs belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold_index)
        .alias("held_out")
    )


def _classify_documents(
    docs: DataFrame, fold_spec: tuple[int, int], score: Column
) -> DataFrame:
    scored_docs = docs.select("doc_id", held_out(*fold_spec), score.alias("score"))
    return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, words covered by benchmark 13-grams, and a digest of the matched item IDs."""
    overlap = benchmark_overlap(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the ``certain`` PII spans, plus all spans as ``kind:start:end``."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, sf_dir, "documents")
    return detect_pii(docs, SpanClassifier.fit(docs)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.certain),
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: span["certain"])), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    doc_sizes = mixing.compute_document_sizes(read_table(spark, sf_dir, "documents"))
    targets = mixing.source_targets(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.report_sampled_words(
        doc_sizes, targets, mixing.plan_mix(doc_sizes, targets)
    )


def fit_toxicity(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using the labels in ``sf_dir``, excluding the held-out fold."""
    return ToxicityTrainer().fit(
        docs,
        read_table(docs.sparkSession, sf_dir, "labels").filter(
            ~held_out(*TOXICITY_FOLD)
        ),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a 0.5 threshold."""
    docs = read_table(spark, sf_dir, "documents")
    return _classify_documents(docs, TOXICITY_FOLD, fit_toxicity(docs, sf_dir).score())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's primary language, expected fraction of text in that language, and language span count."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.filter(~held_out(*LANGUAGE_FOLD)))
    )
    return predictions.select(
        "doc_id",
        held_out(*LANGUAGE_FOLD),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges (cosine similarity >= 0.95) and its connected component."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a 0.5 threshold."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out(*QUALITY_FOLD))
    )
    return _classify_documents(docs, QUALITY_FOLD, quality_score(model))


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using Jaccard similarity >= 85% on five-word shingles."""
    return near_duplicate_clusters(
        read_table(spark, sf_dir, "documents"), MinHash(percent=85)
    )
