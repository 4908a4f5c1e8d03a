"""Synthetic datasets with a known signal for model tests."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.operators.records import create_small_dataframe

FEATURE_NAMES = ("strong", "weak", "telling_null", "noise", "constant", "always_null")


class SyntheticDataset(NamedTuple):
    """A feature matrix (NaN for nulls), class labels and fold assignments; fold -1 marks a validation row."""

    values: np.ndarray
    targets: np.ndarray
    folds: np.ndarray

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the dataset as a DataFrame of examples keyed by ``id``."""
        rows = [
            (
                row_id,
                [None if np.isnan(x) else x for x in features],
                target,
                None if fold < 0 else fold,
            )
            for row_id, (features, target, fold) in enumerate(
                zip(*(array.tolist() for array in self), strict=True)
            )
        ]
        examples_df = create_small_dataframe(
            spark, rows, "id int, features array<double>, target int, fold int"
        )
        return examples_df.withColumn("row_hash", F.xxhash64("id")).coalesce(2)


def make_synthetic_dataset(
    n_rows: int, seed: int = 0, n_folds: int = 3
) -> SyntheticDataset:
    """Generate a dataset whose target depends on a strong feature, a weak feature and whether a third is null."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, len(FEATURE_NAMES)))
    is_null = rng.random(n_rows) < 0.3
    features[is_null, 2], features[:, 4], features[:, 5] = np.nan, 1.0, np.nan
    score = (
        2 * features[:, 0]
        + 0.7 * features[:, 1]
        + 2 * is_null
        + rng.normal(size=n_rows)
    )
    return SyntheticDataset(
        features, np.digitize(score, [-1.5, 0.5]), np.arange(n_rows) % (n_folds + 1) - 1
    )


def column_matrix(df: DataFrame, column: str = "probability") -> np.ndarray:
    """Collect an array column into a matrix with rows sorted by ``id``."""
    return np.array([values for _, values in sorted(df.select("id", column).collect())])
