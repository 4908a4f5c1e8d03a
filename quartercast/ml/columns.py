"""Input and output columns shared by the estimators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_ARRAY = "features"
"""``array<double>`` of model inputs. Elements may be null."""

TARGET = "target"
"""The zero-based true class label."""

FOLD = "fold"
"""The fold index of a training row. Null marks a validation row, which is used only for early stopping."""

ROW_HASH = "row_hash"
"""A ``bigint`` hash of the row key, used for partitioning and sampling so that fits do not depend on row order."""

PROBABILITY = "probability"
"""``array<double>`` with one probability per class."""

PREDICTION = "prediction"
"""The most probable class. Ties resolve to the lowest class index."""


def most_probable_target(probability_col: str) -> Column:
    """Return the zero-based argmax of an array column, taking the first index on ties."""
    return F.expr(
        f"int(array_position(`{probability_col}`, array_max(`{probability_col}`))) - 1"
    )


def with_prediction(df: DataFrame, probabilities: Column) -> DataFrame:
    """Add the ``probability`` and ``prediction`` columns."""
    return df.withColumn(PROBABILITY, probabilities).withColumn(
        PREDICTION, most_probable_target(PROBABILITY)
    )


def with_fold(examples: DataFrame) -> DataFrame:
    """Add the fold column if it is missing, assigning every row to training fold 0."""
    return examples if FOLD in examples.columns else examples.withColumn(FOLD, F.lit(0))


def class_count(examples: DataFrame, num_classes: int | None = None) -> int:
    """Return ``num_classes`` if set; otherwise infer it from the targets, with a minimum of two."""
    return num_classes or max(examples.agg(F.max(TARGET)).first()[0] or 0, 1) + 1


def training_rows(examples: DataFrame) -> DataFrame:
    """Filter out the validation rows."""
    return with_fold(examples).filter(F.col(FOLD).isNotNull())
