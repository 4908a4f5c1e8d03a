"""Fit, tune and apply the stacking meta-model using logged fold scores, without running the base models."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.banking import LABELS
from quartercast.ml.columns import PROBABILITY, TARGET
from quartercast.ml.logistic import BalancedLogisticRegression
from quartercast.ml.params import Settings
from quartercast.ml.search import grid_search
from quartercast.operators.evaluation import PRED
from quartercast.operators.records import create_small_dataframe
from quartercast.plans.fold_scores import (
    SCORED_QUARTER,
    level2_columns,
    level2_scoring_rows,
    level2_training_rows,
)
from quartercast.plans.models import META_GRID, as_examples, with_labels_and_predictions
from quartercast.sources.extracts import Extracts, ParquetExtracts
from quartercast.sources.feeds import KEY
from quartercast.sources.scratch import materialize, create_scratch_folder
from quartercast.sources.tables import StoredTable
from quartercast.sources.versions import VersionedFolder


def _level2_examples(extracts: Extracts) -> DataFrame:
    return materialize(
        as_examples(level2_training_rows(extracts, SCORED_QUARTER), level2_columns())
    )


def _fit_and_save(
    train_df: DataFrame, params: Settings, path: str | None
) -> Transformer:
    model = BalancedLogisticRegression(numClasses=len(LABELS), **params).fit(train_df)
    versions = VersionedFolder(
        train_df.sparkSession,
        path or create_scratch_folder(train_df.sparkSession, "meta-model").path,
    )
    version_dir = versions.next_folder()
    model.save(version_dir)
    versions.complete(version_dir, dict(params))
    return model


def _fitted_probabilities() -> list[Column]:
    return [
        F.get(PROBABILITY, class_index).alias(f"q{class_index}")
        for class_index in range(len(LABELS))
    ]


def meta_learner(
    spark: SparkSession, data_dir: str, c: float = 1.0, model_path: str | None = None
) -> DataFrame:
    """Fit and save the meta-model, and return its class probabilities on the training set."""
    train_df = _level2_examples(ParquetExtracts(spark, data_dir))
    model = _fit_and_save(train_df, {"c": c}, model_path)
    return model.transform(train_df).select(KEY, TARGET, *_fitted_probabilities())


def meta_grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[Settings] = META_GRID,
    model_path: str | None = None,
) -> DataFrame:
    """Return the mean cross-validated kappa for each candidate C. Refit the best model on all rows and save it."""
    train_df = _level2_examples(ParquetExtracts(spark, data_dir))
    search = grid_search(
        BalancedLogisticRegression(), grid, train_df, classes=len(LABELS)
    )
    _fit_and_save(train_df, search.best_settings, model_path)
    candidates = [
        (
            index,
            params["c"],
            len(search.defined_scores(index)),
            search.mean_score(index),
            index == search.best,
        )
        for index, params in enumerate(grid)
    ]
    return create_small_dataframe(
        spark,
        candidates,
        "candidate int, c double, folds int, mean_kappa double, is_best boolean",
    )


def stacked_predict(
    spark: SparkSession, data_dir: str, c: float = 1.0, path: str | None = None
) -> DataFrame:
    """Return meta-model probabilities and predictions for the holdout set, and write the predictions to ``path``."""
    extracts = ParquetExtracts(spark, data_dir)
    model = BalancedLogisticRegression(c=c, numClasses=len(LABELS)).fit(
        _level2_examples(extracts)
    )
    holdout_df = as_examples(level2_scoring_rows(extracts), level2_columns())
    scored_df = materialize(
        with_labels_and_predictions(model.transform(holdout_df)).select(
            KEY, *_fitted_probabilities(), PRED
        )
    )
    StoredTable(
        spark, path or create_scratch_folder(spark, "predictions").path
    ).replace(scored_df.select(KEY, PRED))
    return scored_df
