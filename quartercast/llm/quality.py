"""Score text quality with an additive model over surface features."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quartercast.llm.additive_model import AdditiveModel, CyclicBoosting
from quartercast.llm.batches import map_texts
from quartercast.llm.frames import bounded_sample, labelled_texts, working_tables
from quartercast.llm.quality_features import FEATURES, text_features

MAX_TRAINING_DOCUMENTS = 50_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    trainer: CyclicBoosting = CyclicBoosting(),
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> AdditiveModel:
    """Fit on a sample of up to ``max_documents`` rows of ``docs`` (``doc_id, text``) with a 0/1 label in ``labels``.

    Features are computed on the executors; only the feature vectors (88 bytes each) are collected to the driver.
    Duplicate rows count once.
    """
    features = map_texts(
        lambda texts: pa.array(list(text_features(texts))), "text", "array<float>"
    ).alias("features")
    with working_tables() as materializer:
        labelled_docs = labelled_texts(docs, labels, label_col, max_documents)
        examples = materializer(
            labelled_docs.select("doc_id", "label", features).distinct()
        )
        sample = bounded_sample(
            examples, ["doc_id", "features"], max_documents
        ).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return trainer.fit(feature_matrix, sample["label"].to_numpy())


def quality_score(model: AdditiveModel, text_col: str = "text") -> Column:
    """Return the probability that the full text is high quality. Null text is scored as an empty string."""
    return map_texts(
        lambda texts: pa.array(model.probabilities(text_features(texts))),
        text_col,
        "double",
    )
