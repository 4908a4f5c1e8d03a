"""Evaluate an ensemble from the class probabilities logged by its fold models.

Stage ``oof`` holds each training customer's out-of-fold score, from the one model per family not trained on them.
Stage ``test`` holds each holdout customer's scores from all models.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions import metrics
from quartercast.functions.banking import (
    LABELS,
    UNKNOWN_SEGMENT,
    label_to_target,
    target_to_label,
)
from quartercast.ml.columns import FOLD, TARGET
from quartercast.operators import evaluation
from quartercast.operators.evaluation import PRED
from quartercast.operators.records import get_latest_records
from quartercast.operators.splits import DEFAULT_SPLIT
from quartercast.plans.families import build_profile_features
from quartercast.plans.labels import LABEL, quarter_labels
from quartercast.quarters import OPENING
from quartercast.sources.extracts import Extracts, ParquetExtracts
from quartercast.sources.feeds import FOLD_SCORES, KEY, PROFILES

STAGE, FAMILY = "stage", "family"
OUT_OF_FOLD, HELD_OUT = "oof", "test"
FOLD_MODEL_KEY = (STAGE, FAMILY, FOLD)
PROBABILITIES = tuple(f"p{target}" for target in range(len(LABELS)))
STACKED_FAMILIES = ("a", "b")

# The logged scores predict this quarter's labels.
SCORED_QUARTER = OPENING.file_quarter

SEGMENTS = {"i1": "gender", "i2": "age_band", "i3": "tier"}
DEFAULT_SCORERS: Mapping[str, metrics.Scorer] = {
    "kappa": metrics.cohen_kappa,
    "accuracy": metrics.accuracy,
    "macro_recall": metrics.macro_recall,
}


def unpack_probabilities(df: DataFrame) -> DataFrame:
    """Add ``p0``, ``p1`` and ``p2``. They are null unless ``probs`` contains exactly three values in [0, 1]."""
    elements = [F.get("probs", index) for index in range(len(LABELS))]
    is_valid = F.size("probs") == len(LABELS)
    for element in elements:
        is_valid &= element.between(0, 1)
    return df.withColumns(
        {
            name: F.when(is_valid, p)
            for name, p in zip(PROBABILITIES, elements, strict=True)
        }
    )


def with_pred(scores: DataFrame) -> DataFrame:
    """Add ``pred``, the label with the highest probability among ``p0``, ``p1`` and ``p2``."""
    return scores.withColumn(
        PRED,
        metrics.most_probable_class([F.col(name) for name in PROBABILITIES], LABELS),
    )


def get_valid_scores(extracts: Extracts) -> DataFrame:
    """Return the latest score per customer and fold model if valid, with no fallback to an earlier score."""
    scores = unpack_probabilities(extracts.keyed(FOLD_SCORES))
    return get_latest_records(scores, [KEY, *FOLD_MODEL_KEY], PROBABILITIES).dropna(
        subset=PROBABILITIES[:1]
    )


def _join_labels(scores: DataFrame, extracts: Extracts, quarter: int) -> DataFrame:
    return scores.join(quarter_labels(extracts, quarter), KEY)


def _labelled_scores(spark: SparkSession, data_dir: str, quarter: int) -> DataFrame:
    extracts = ParquetExtracts(spark, data_dir)
    return _join_labels(with_pred(get_valid_scores(extracts)), extracts, quarter)


def average_holdout_probabilities(extracts: Extracts) -> DataFrame:
    """Average holdout probabilities per customer and family over the available folds, and add ``pred``."""
    holdout_scores = get_valid_scores(extracts).filter(F.col(STAGE) == HELD_OUT)
    means = [F.avg(name).alias(name) for name in PROBABILITIES]
    return with_pred(
        holdout_scores.groupBy(KEY, FAMILY).agg(
            F.count("*").cast("int").alias("folds"), *means
        )
    )


def level2_columns(families: Sequence[str] = STACKED_FAMILIES) -> list[str]:
    """Return the meta-model's input column names: each family's probabilities in class order."""
    return [f"{family}{target}" for family in families for target in range(len(LABELS))]


def level2_training_rows(
    extracts: Extracts, quarter: int, families: Sequence[str] = STACKED_FAMILIES
) -> DataFrame:
    """Pivot out-of-fold probabilities to one row per customer, with the first family's fold and the target.

    Customers must have a score from every family. If a family has several, the lowest-numbered fold is used.
    """
    scores = get_valid_scores(extracts).filter(
        (F.col(STAGE) == OUT_OF_FOLD) & F.col(FAMILY).isin(*families)
    )
    folds = [F.when(F.col(FAMILY) == family, F.col(FOLD)) for family in families]
    prob_aggs = [F.min_by(name, fold) for fold in folds for name in PROBABILITIES]
    pivoted_df = (
        scores.groupBy(KEY)
        .agg(F.min(folds[0]), *prob_aggs)
        .toDF(KEY, FOLD, *level2_columns(families))
    )
    labelled_df = _join_labels(pivoted_df.dropna(), extracts, quarter)
    return labelled_df.withColumn(TARGET, label_to_target(F.col(LABEL))).drop(LABEL)


def level2_scoring_rows(
    extracts: Extracts, families: Sequence[str] = STACKED_FAMILIES
) -> DataFrame:
    """Pivot mean holdout probabilities to one row per customer, keeping customers scored by every family."""
    scores = get_valid_scores(extracts).filter(
        (F.col(STAGE) == HELD_OUT) & F.col(FAMILY).isin(*families)
    )
    means = [
        F.avg(F.when(F.col(FAMILY) == family, F.col(name)))
        for family in families
        for name in PROBABILITIES
    ]
    return scores.groupBy(KEY).agg(*means).toDF(KEY, *level2_columns(families)).dropna()


def fold_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fold model's latest scores by validation status: ``usable`` or the rejection reason."""
    status = (
        F.when(F.col(PROBABILITIES[0]).isNotNull(), "usable")
        .when(F.col("probs").isNull(), "no_list")
        .when(F.size("probs") != len(LABELS), "wrong_length")
        .when(F.exists("probs", lambda p: p.isNull() | F.isnan(p)), "missing_value")
        .otherwise("out_of_range")
    )
    scores = unpack_probabilities(
        ParquetExtracts(spark, data_dir).keyed(FOLD_SCORES)
    ).withColumn("verdict", status)
    latest_scores = get_latest_records(scores, [KEY, *FOLD_MODEL_KEY], ["verdict"])
    return latest_scores.groupBy(*FOLD_MODEL_KEY, "verdict").agg(
        F.count("*").alias("scores")
    )


def average_fold_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's mean probabilities and predicted class for every holdout customer."""
    return average_holdout_probabilities(ParquetExtracts(spark, data_dir))


def level2_table(
    spark: SparkSession, data_dir: str, quarter: int = SCORED_QUARTER
) -> DataFrame:
    """Build the meta-model's training table."""
    return level2_training_rows(ParquetExtracts(spark, data_dir), quarter)


def confusion_matrix(
    spark: SparkSession, data_dir: str, quarter: int = SCORED_QUARTER
) -> DataFrame:
    """Compute the confusion matrix per stage and family, with each cell's share of its true class."""
    cells = evaluation.confusion_cells(
        _labelled_scores(spark, data_dir, quarter), [STAGE, FAMILY], LABELS
    )
    return cells.select(
        STAGE, FAMILY, LABEL, PRED, "n", F.try_divide("n", "label_total").alias("share")
    )


def cohen_kappa(
    spark: SparkSession, data_dir: str, quarter: int = SCORED_QUARTER
) -> DataFrame:
    """Compute Cohen's kappa for each fold model, separately on its out-of-fold and holdout customers."""
    return evaluation.agreement(
        _labelled_scores(spark, data_dir, quarter), FOLD_MODEL_KEY, LABELS
    )


def multiclass_log_loss(
    spark: SparkSession, data_dir: str, quarter: int = SCORED_QUARTER
) -> DataFrame:
    """Compute each fold model's log loss and count the true-class probabilities clipped to the minimum."""
    true_class_prob = F.get(F.array(*PROBABILITIES), label_to_target(F.col(LABEL)))
    by_model = _labelled_scores(spark, data_dir, quarter).groupBy(*FOLD_MODEL_KEY)
    return by_model.agg(
        F.count("*").alias("n"),
        F.count_if(true_class_prob < metrics.MIN_PROBABILITY).alias("clipped"),
        metrics.log_loss(true_class_prob).alias("log_loss"),
    )


def probability_calibration(
    spark: SparkSession, data_dir: str, quarter: int = SCORED_QUARTER, bands: int = 10
) -> DataFrame:
    """Compare mean predicted probability with observed frequency per stage, family, class and probability bin.

    The meta-model is trained on out-of-fold scores and applied to holdout scores, so both stages should agree.
    """
    class_probs = _labelled_scores(spark, data_dir, quarter).select(
        STAGE,
        FAMILY,
        F.col(LABEL).alias("truth"),
        F.posexplode(F.array(*PROBABILITIES)).alias(TARGET, "p"),
    )
    label = target_to_label(F.col(TARGET))
    bin_index = F.least(F.floor(F.col("p") * bands), F.lit(bands - 1))
    return class_probs.groupBy(
        STAGE, FAMILY, label.alias(LABEL), bin_index.cast("int").alias("band")
    ).agg(
        F.count("*").alias("n"),
        F.avg("p").alias("mean_probability"),
        F.avg((F.col("truth") == label).cast("int")).alias("observed_share"),
    )


def best_candidate_by_scorer(
    spark: SparkSession,
    data_dir: str,
    scorers: Mapping[str, metrics.Scorer] = DEFAULT_SCORERS,
    quarter: int = SCORED_QUARTER,
) -> DataFrame:
    """Compute each family's mean out-of-fold score and flag the best family for each of ``scorers``."""
    scores = _labelled_scores(spark, data_dir, quarter).filter(
        F.col(STAGE) == OUT_OF_FOLD
    )
    return evaluation.rank_candidates(
        evaluation.score_groups(scores, [FAMILY, FOLD], LABELS, scorers), FAMILY
    )


def kappa_by_segment(
    spark: SparkSession, data_dir: str, quarter: int = SCORED_QUARTER
) -> DataFrame:
    """Compute each family's holdout accuracy and kappa by gender, age band and tier; segment -1 is "unknown"."""
    extracts = ParquetExtracts(spark, data_dir)
    profiles = build_profile_features(
        extracts.keyed(PROFILES, [quarter])
    ).withColumnsRenamed(SEGMENTS)
    by_segment = (
        _join_labels(average_holdout_probabilities(extracts), extracts, quarter)
        .join(profiles, KEY, "left")
        .unpivot([FAMILY, LABEL, PRED], list(SEGMENTS.values()), "dimension", "segment")
        .fillna({"segment": UNKNOWN_SEGMENT})
    )
    segment_metrics = evaluation.agreement(
        by_segment, [FAMILY, "dimension", "segment"], LABELS
    )
    return segment_metrics.withColumnRenamed("p_o", "accuracy").drop("p_e")


def kappa_interval(
    spark: SparkSession,
    data_dir: str,
    quarter: int = SCORED_QUARTER,
    seed: int = DEFAULT_SPLIT.seed,
) -> DataFrame:
    """Compute each family's holdout kappa with a 95% bootstrap interval, to tell real differences from noise."""
    extracts = ParquetExtracts(spark, data_dir)
    labelled_df = _join_labels(
        average_holdout_probabilities(extracts), extracts, quarter
    )
    return evaluation.bootstrap_kappa(labelled_df, [FAMILY], LABELS, seed)
