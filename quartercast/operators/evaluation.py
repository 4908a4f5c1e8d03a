"""Evaluate predictions against true labels for any number of models or segments at once.

The metric functions take a DataFrame with ``label`` and ``pred`` columns, and the columns to group by.
"""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions import metrics
from quartercast.functions.matrices import kappa_from_confusion

TRUTH, PRED = "label", "pred"

RESAMPLES = 20_000


def _kappa(classes: Sequence[int]) -> Column:
    return metrics.cohen_kappa(F.col(TRUTH), F.col(PRED), classes).alias("kappa")


def _cell_counts(classes: Sequence[int]) -> Column:
    cells = product(classes, classes)
    return F.array(
        *(
            F.count_if((F.col(TRUTH) == label) & (F.col(PRED) == pred))
            for label, pred in cells
        )
    )


def agreement(
    df: DataFrame, group_cols: Sequence[str], classes: Sequence[int]
) -> DataFrame:
    """Compute ``n``, observed agreement ``p_o``, chance agreement ``p_e`` and Cohen's ``kappa`` per group."""
    label, pred = F.col(TRUTH), F.col(PRED)
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        metrics.accuracy(label, pred, classes).alias("p_o"),
        metrics.chance_agreement(label, pred, classes).alias("p_e"),
        _kappa(classes),
    )


def confusion_cells(
    df: DataFrame, group_cols: Sequence[str], classes: Sequence[int]
) -> DataFrame:
    """Return each group's confusion matrix cells, including empty ones, with ``n``, ``label_total`` and ``kappa``."""
    num_classes = len(classes)
    cells = [
        F.struct(
            F.lit(classes[row]).alias(TRUTH),
            F.lit(classes[column]).alias(PRED),
            F.get("counts", row * num_classes + column).alias("n"),
            sum(
                F.get("counts", row * num_classes + i) for i in range(num_classes)
            ).alias("label_total"),
        )
        for row, column in product(range(num_classes), range(num_classes))
    ]
    counts_df = df.groupBy(*group_cols).agg(
        _cell_counts(classes).alias("counts"), _kappa(classes)
    )
    return counts_df.select(*group_cols, F.inline(F.array(*cells)), "kappa")


def score_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    classes: Sequence[int],
    scorers: Mapping[str, metrics.Scorer],
) -> DataFrame:
    """Compute ``n`` and ``score`` for each group and ``scorer`` in a single aggregation."""
    scores = [
        F.struct(
            F.lit(name).alias("scorer"),
            scorer(F.col(TRUTH), F.col(PRED), classes).cast("double").alias("score"),
        )
        for name, scorer in scorers.items()
    ]
    scores_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.array(*scores).alias("scores")
    )
    return scores_df.select(*group_cols, "n", F.inline("scores"))


def rank_candidates(fold_scores_df: DataFrame, candidate_col: str) -> DataFrame:
    """Average each candidate's non-null fold scores and flag the best candidate per scorer.

    Takes the output of :func:`score_groups`, with one row per scorer, candidate and fold. Returns ``folds``,
    ``mean_score`` and ``is_best``. Ties are broken by ``candidate_col`` in ascending order.
    """
    # Sum in sorted order so that equal scores give identical floating-point means and ties are detected.
    total = F.aggregate(
        F.sort_array(F.collect_list("score")),
        F.lit(0.0),
        lambda acc, score: acc + score,
    )
    means_df = fold_scores_df.groupBy("scorer", candidate_col).agg(
        F.count("score").cast("int").alias("folds"),
        F.try_divide(total, F.count("score")).alias("mean_score"),
    )
    rank = F.row_number().over(
        Window.partitionBy("scorer").orderBy(
            F.desc_nulls_last("mean_score"), candidate_col
        )
    )
    return means_df.withColumn("is_best", (rank == 1) & F.col("mean_score").isNotNull())


def _bootstrap_interval(
    counts: Sequence[int], confidence: float, num_resamples: int, seed: int
) -> list[float]:
    n = sum(counts)
    num_classes = round(len(counts) ** 0.5)
    samples = np.random.default_rng(seed).multinomial(
        n, np.divide(counts, n), num_resamples
    )
    kappas = kappa_from_confusion(
        samples.reshape(num_resamples, num_classes, num_classes)
    )
    valid_kappas = kappas[~np.isnan(kappas)]
    return (
        np.quantile(valid_kappas, [(1 - confidence) / 2, (1 + confidence) / 2]).tolist()
        if valid_kappas.size
        else []
    )


def bootstrap_kappa(
    df: DataFrame,
    group_cols: Sequence[str],
    classes: Sequence[int],
    seed: int,
    confidence: float = 0.95,
    num_resamples: int = RESAMPLES,
) -> DataFrame:
    """Compute ``n``, ``kappa`` and its percentile bootstrap interval (``kappa_low``, ``kappa_high``) per group.

    Kappa depends on the rows only through their confusion matrix. Resampling the rows with replacement is
    therefore equivalent to drawing a new matrix from a multinomial, so the input is scanned only once.
    """

    @F.arrow_udf("array<double>")
    def compute_intervals(matrices: pa.Array) -> pa.Array:
        bounds = [
            _bootstrap_interval(counts, confidence, num_resamples, seed)
            for counts in matrices.to_pylist()
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    counts_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("n"), _kappa(classes), _cell_counts(classes).alias("counts")
    )
    return counts_df.withColumn("ends", compute_intervals("counts")).select(
        *group_cols,
        "n",
        "kappa",
        F.get("ends", 0).alias("kappa_low"),
        F.get("ends", 1).alias("kappa_high"),
    )
