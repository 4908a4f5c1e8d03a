"""Classification metrics as aggregate expressions.

Each metric works inside ``groupBy(...).agg(...)``, so any number of models, folds or segments can be evaluated in a
single pass with map-side aggregation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Scorer = Callable[[Column, Column, Sequence[int]], Column]
"""Maps the true class, predicted class and possible classes to an aggregate score. Higher is better."""

MIN_PROBABILITY = 1e-15


def most_probable_class(
    probabilities: Sequence[Column], classes: Sequence[int]
) -> Column:
    """Return the class with the highest probability (the first on ties), or null if all probabilities are null."""
    max_prob = F.greatest(*probabilities, F.lit(None))
    return F.coalesce(
        *(
            F.when(p == max_prob, label)
            for p, label in zip(probabilities, classes, strict=True)
        )
    )


def _weighted_fraction(condition: Column, weight: Column | None) -> Column:
    weight = F.lit(1) if weight is None else weight
    return F.try_divide(F.sum(F.when(condition, weight).otherwise(0)), F.sum(weight))


def accuracy(
    truth: Column, pred: Column, classes: Sequence[int], weight: Column | None = None
) -> Column:
    """Return the fraction of rows correctly predicted as one of ``classes``. ``weight`` is a frequency weight."""
    return _weighted_fraction((truth == pred) & truth.isin(*classes), weight)


def chance_agreement(
    truth: Column, pred: Column, classes: Sequence[int], weight: Column | None = None
) -> Column:
    """Return the expected accuracy of random predictions with the same class distribution as ``pred``."""
    return sum(
        _weighted_fraction(truth == label, weight)
        * _weighted_fraction(pred == label, weight)
        for label in classes
    )


def cohen_kappa(
    truth: Column, pred: Column, classes: Sequence[int], weight: Column | None = None
) -> Column:
    """Return Cohen's unweighted kappa, or null if chance agreement is 1."""
    expected_agreement = chance_agreement(truth, pred, classes, weight)
    return F.try_divide(
        accuracy(truth, pred, classes, weight) - expected_agreement,
        1 - expected_agreement,
    )


def macro_recall(truth: Column, pred: Column, classes: Sequence[int]) -> Column:
    """Return the mean per-class recall over the classes present in ``truth``."""
    recalls = [
        F.avg(F.when(truth == label, (pred == label).cast("int"))) for label in classes
    ]
    n_present_classes = sum(recall.isNotNull().cast("int") for recall in recalls)
    return F.try_divide(
        sum(F.zeroifnull(recall) for recall in recalls), n_present_classes
    )


def log_loss(true_class_probability: Column) -> Column:
    """Return the mean negative log-likelihood, clipping probabilities at ``MIN_PROBABILITY`` to keep it finite."""
    return F.avg(-F.log(F.greatest(true_class_probability, F.lit(MIN_PROBABILITY))))
