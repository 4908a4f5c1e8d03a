"""Apply multiple fitted models to the ``features`` column in a single vectorized UDF call."""

from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.functions.matrices import from_matrix, to_matrix
from quartercast.ml.columns import FEATURE_ARRAY

Predictor = Callable[[np.ndarray], np.ndarray]
"""Maps a (feature, example) matrix to a (class, example) matrix of probabilities."""

SwapPredictor = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Maps two (feature, example) matrices to probabilities indexed by (class, swapped feature, example).

Each feature in turn is replaced with its values from the second matrix. The last feature index is the unswapped
baseline.
"""


def mean_prediction(predictors: Iterable[Predictor]) -> Column:
    """Return the class probabilities averaged over the predictors."""
    predictors = list(predictors)

    @F.arrow_udf("array<double>")
    def mean_probabilities(features: pa.Array) -> pa.Array:
        feature_matrix = np.ascontiguousarray(to_matrix(features).T)
        return from_matrix(
            np.mean([predict(feature_matrix) for predict in predictors], axis=0).T
        )

    return mean_probabilities(FEATURE_ARRAY)


def chosen_prediction(
    predictors: Mapping[int, Predictor], predictor_key: Column
) -> Column:
    """Return each row's class probabilities from the predictor selected by ``predictor_key``."""

    @F.arrow_udf("array<double>")
    def chosen_probabilities(features: pa.Array, predictor_keys: pa.Array) -> pa.Array:
        values = to_matrix(features)
        keys = predictor_keys.to_numpy()
        grouped_probabilities = np.hstack(
            [predictors[key](values[keys == key].T) for key in np.unique(keys)]
        )
        return from_matrix(
            grouped_probabilities.T[keys.argsort(kind="stable").argsort()]
        )

    return chosen_probabilities(FEATURE_ARRAY, predictor_key)
