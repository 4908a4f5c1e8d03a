"""Define the bank's two base model families and meta-model, and convert feature rows to model examples."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.errors import SchemaError
from quartercast.functions.banking import LABELS
from quartercast.functions.encodings import lookup
from quartercast.ml.boosting import BoostedTreesClassifier
from quartercast.ml.columns import (
    FEATURE_ARRAY,
    FOLD,
    PREDICTION,
    PROBABILITY,
    ROW_HASH,
    TARGET,
)
from quartercast.ml.logistic import BalancedLogisticRegression
from quartercast.ml.params import Settings
from quartercast.ml.search import parameter_grid
from quartercast.ml.stacking import StackingClassifier
from quartercast.operators.evaluation import PRED, agreement
from quartercast.operators.profiling import to_double_array
from quartercast.operators.records import require_columns
from quartercast.operators.splits import (
    DEFAULT_SPLIT,
    SPLIT,
    TEST,
    TRAIN,
    SplitRule,
    with_stratified_split,
)
from quartercast.plans.feature_table import (
    MODEL_FEATURES,
    model_columns,
    prepare_model_inputs,
)
from quartercast.plans.labels import LABEL
from quartercast.sources.feeds import KEY
from quartercast.sources.scratch import materialize

SEED = DEFAULT_SPLIT.seed
META_GRID = parameter_grid(c=[1.0, 2.0, 4.0, 0.5])
MAX_CLASSES = 100


def family_a(rounds: int | None = None) -> BoostedTreesClassifier:
    """Build a shallow boosted-tree classifier with 60% row and feature subsampling; ``rounds`` defaults to 1,000."""
    return BoostedTreesClassifier(
        maxIter=1000 if rounds is None else rounds,
        maxDepth=5,
        maxLeaves=31,
        stepSize=0.1,
        rowFraction=0.6,
        featureFraction=0.6,
        l1=1.0,
        l2=1.0,
        numClasses=len(LABELS),
        seed=SEED,
    )


def family_b(rounds: int | None = None) -> BoostedTreesClassifier:
    """Build a boosted-tree classifier with deeper, symmetric trees and a lower learning rate.

    Uses 60% feature subsampling; ``rounds`` defaults to 2,000.
    """
    return BoostedTreesClassifier(
        maxIter=2000 if rounds is None else rounds,
        maxDepth=6,
        symmetric=True,
        stepSize=0.05,
        featureFraction=0.6,
        l2=5.0,
        numClasses=len(LABELS),
        seed=SEED,
    )


def build_stacking_classifier(
    base_learners: Mapping[str, Estimator],
    base_grids: Mapping[str, Sequence[Settings]] | None = None,
) -> StackingClassifier:
    """Stack the given base learners with the bank's meta-model, whose C is tuned by cross-validated kappa."""
    return StackingClassifier(
        base_learners,
        BalancedLogisticRegression(),
        META_GRID,
        base_grids,
        classes=len(LABELS),
    )


def build_default_ensemble(
    rounds: int | None = None,
    base_grids: Mapping[str, Sequence[Settings]] | None = None,
) -> StackingClassifier:
    """Stack model families ``a`` and ``b`` with the meta-model. Families listed in ``base_grids`` are tuned first."""
    return build_stacking_classifier(
        {"a": family_a(rounds), "b": family_b(rounds)}, base_grids
    )


def as_examples(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Assemble ``input_cols`` into the estimators' feature array and add a row hash, preserving other columns."""
    return df.withColumns(
        {FEATURE_ARRAY: to_double_array(input_cols), ROW_HASH: F.xxhash64(KEY)}
    ).drop(*input_cols)


def table_examples(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Convert a training or scoring feature table to model examples."""
    return as_examples(prepare_model_inputs(df, features), features)


class ExampleSplits(NamedTuple):
    """The training and validation examples, the test examples, and the labels ordered by class index."""

    fitting: DataFrame
    test: DataFrame
    labels: Sequence


def split_examples(
    df: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT,
    features: Sequence[str] = MODEL_FEATURES,
    target: str = LABEL,
) -> ExampleSplits:
    """Split a stored training table, dropping rows with a null ``target``. The target column is aliased to ``label``.

    The bank's default label has three fixed classes. For any other target, classes are inferred from the training
    split. Validation rows with an unseen class are dropped; test rows with one are kept and always misclassified.

    Split boundaries are computed from the key and target only. Split and fold assignments are then materialized
    once, with one column per feature, so downstream jobs benefit from column pruning.
    """
    require_columns(df.columns, (KEY, target, *features), "the feature table")
    labelled_df = df.select(
        KEY, *model_columns(features), F.col(target).alias(LABEL)
    ).dropna(subset=[LABEL])
    split_df = materialize(with_stratified_split(labelled_df, KEY, LABEL, rule, FOLD))
    labels = (
        LABELS
        if target == LABEL
        else _distinct_labels(split_df.filter(F.col(SPLIT) == TRAIN), target)
    )
    class_index = lookup(
        F.col(LABEL), {label: index for index, label in enumerate(labels)}
    ).cast("int")
    examples_df = as_examples(split_df.withColumn(TARGET, class_index), features)
    is_test = F.col(SPLIT) == TEST
    train_val_df = (
        examples_df.filter(~is_test).dropna(subset=[TARGET]).drop(SPLIT, LABEL)
    )
    return ExampleSplits(
        train_val_df, examples_df.filter(is_test).drop(SPLIT, FOLD), labels
    )


def _distinct_labels(df: DataFrame, target: str) -> list:
    labels = sorted(
        row[LABEL] for row in df.select(LABEL).distinct().take(MAX_CLASSES + 1)
    )
    if len(labels) > MAX_CLASSES:
        raise SchemaError(
            f"{target} has more than {MAX_CLASSES} values, too many for classes"
        )
    return labels


def with_labels_and_predictions(
    scored_df: DataFrame, labels: Sequence = LABELS
) -> DataFrame:
    """Decode class indices to labels, adding ``pred`` and, if ground truth is available, ``label``."""
    label_array = F.lit(list(labels))
    if TARGET in scored_df.columns and LABEL not in scored_df.columns:
        scored_df = scored_df.withColumn(LABEL, F.get(label_array, F.col(TARGET)))
    return scored_df.withColumn(PRED, F.get(label_array, F.col(PREDICTION)))


def evaluate_holdout(
    scored_df: DataFrame, labels: Sequence = LABELS
) -> tuple[DataFrame, float | None]:
    """``cust_no, label, pred, probability`` of scored examples, and their kappa. The model runs only once."""
    predictions_df = materialize(
        with_labels_and_predictions(scored_df, labels).select(
            KEY, LABEL, PRED, PROBABILITY
        )
    )
    return predictions_df, agreement(predictions_df, [], labels).first()["kappa"]
