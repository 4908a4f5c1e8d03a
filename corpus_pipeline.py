"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII, mix sources.

Each stage takes ``(spark, docs, sf_dir)``, where the directory ``sf_dir`` also contains the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Null text is treated as empty, rows need
no id and may be duplicated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm import mixing
from quartercast.llm.decontamination import drop_contaminated
from quartercast.llm.pii import SpanClassifier, redact
from quartercast.llm.queries import SOURCE_WEIGHTS, fit_toxicity, read_table
from quartercast.llm.text_dedup import drop_near_duplicates
from quartercast.llm.toxicity import drop_toxic
from quartercast.sources.scratch import materialize, create_scratch_folder


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, since the text may have changed."""
    if "n_chars" not in docs.columns:
        return docs
    should_refresh = F.col("n_chars").isNotNull() & F.col("text").isNotNull()
    return docs.withColumn(
        "n_chars", F.when(should_refresh, F.length("text")).otherwise(F.col("n_chars"))
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop rows scoring >= 0.5. Without labels, keep all rows."""
    return drop_toxic(docs, fit_toxicity(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicates (80% five-word shingle overlap). Rows without words are all kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return _refresh_char_count(redact(docs, SpanClassifier.fit(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its ``epoch``, words ``taken`` and ``placements``."""
    sized_docs = mixing.compute_document_sizes(docs, carried=["*"])
    targets = mixing.source_targets(
        sized_docs, mixing.cyclic_weights(sized_docs, SOURCE_WEIGHTS)
    )
    return _refresh_char_count(
        mixing.mixed_documents(sized_docs, mixing.plan_mix(sized_docs, targets))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
