"""Deterministic dataset splits, cross-validation folds and class weights."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.encodings import lookup
from quartercast.operators.order_statistics import ceil_div, floor_div, values_at_ranks

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

_RANDOM_ORDER = "_draw"
_HASH_DIGITS = 32


@dataclass(frozen=True)
class SplitRule:
    """Split configuration. The defaults are two nested 70/30 splits; the remaining rows form the test split."""

    seed: int = 2022
    train: float = 0.49
    validation: float = 0.21
    folds: int = 5

    def __post_init__(self) -> None:
        train_end, validation_end = self.ends
        if not 0 <= train_end <= validation_end <= 1:
            raise ValueError("the shares must not be negative or add up to more than 1")
        if self.folds < 2:
            raise ValueError("at least two folds are needed")

    @property
    def ends(self) -> tuple[Fraction, Fraction]:
        """The upper bounds of the train and validation splits, as exact cumulative fractions of a class."""
        train, validation = (
            Fraction(ratio).limit_denominator(10**6)
            for ratio in (self.train, self.validation)
        )
        return train, train + validation


DEFAULT_SPLIT = SplitRule()


def random_order(key: str, seed: int) -> Column:
    """Return a pseudorandom sort key as a hex string that depends only on the key and the seed."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def with_stratified_split(
    df: DataFrame,
    key: str,
    stratum_col: str,
    rule: SplitRule = DEFAULT_SPLIT,
    fold_col: str = "fold",
) -> DataFrame:
    """Add ``split``, with exact row counts per stratum, and a fold column that is null outside ``train``.

    Each stratum is ordered pseudorandomly and divided into contiguous ranges: the folds, then validation, then test.
    Only the boundary hashes are looked up. Rows are assigned by comparing against them and are never shuffled.
    ``df`` must have unique keys and no null strata. It is read three times, so materialize it first.
    """
    train_end, validation_end = rule.ends

    def get_boundary_ranks(size: Column) -> list[Column]:
        train_size = floor_div(size * train_end.numerator, train_end.denominator)
        fold_ends = [
            ceil_div(train_size * (fold_index + 1), rule.folds)
            for fold_index in range(rule.folds)
        ]
        return [
            *fold_ends,
            floor_div(size * validation_end.numerator, validation_end.denominator),
        ]

    hashed_df = df.withColumn(_RANDOM_ORDER, random_order(key, rule.seed))
    prefixes = [F.substring(_RANDOM_ORDER, 1, digits) for digits in (3, 6, 9)]
    boundaries = values_at_ranks(
        hashed_df.select(stratum_col, _RANDOM_ORDER),
        stratum_col,
        _RANDOM_ORDER,
        prefixes,
        get_boundary_ranks,
    )

    def exceeds_boundary(index: int) -> Column:
        # If a stratum is too small to have a row at or before this boundary, all of its rows exceed it.
        boundary_hash = lookup(
            F.col(stratum_col),
            {
                stratum: hashes[index]
                for stratum, hashes in boundaries.items()
                if index in hashes
            },
        )
        return F.coalesce(F.col(_RANDOM_ORDER) > boundary_hash, F.lit(True))

    indexed_df = hashed_df.withColumn(
        fold_col,
        sum(exceeds_boundary(index).cast("int") for index in range(rule.folds + 1)),
    )
    range_index = F.col(fold_col)
    split = (
        F.when(range_index < rule.folds, TRAIN)
        .when(range_index == rule.folds, VALIDATION)
        .otherwise(TEST)
    )
    return indexed_df.withColumns(
        {SPLIT: split, fold_col: F.when(range_index < rule.folds, range_index)}
    ).drop(_RANDOM_ORDER)


def hash_split(key: str, rule: SplitRule = DEFAULT_SPLIT) -> Column:
    """Assign a split by hashing the key. Proportions are approximate, but a key's assignment is stable."""
    key_hash = random_order(key, rule.seed)
    train_end, validation_end = (
        f"{int(end * (16**_HASH_DIGITS - 1)):0{_HASH_DIGITS}x}" for end in rule.ends
    )
    return (
        F.when(key_hash <= train_end, TRAIN)
        .when(key_hash <= validation_end, VALIDATION)
        .otherwise(TEST)
    )


def with_balanced_weights(
    df: DataFrame, label_col: str, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``classes``, ``class_size`` and a ``weight`` that gives every class the same total weight.

    Classes are counted separately per ``group_cols``, which must have low cardinality (quarters, for example).
    The counts are broadcast because a shuffle join on three classes would be heavily skewed.
    """
    group_window = Window.partitionBy(*group_cols)
    num_classes = F.count("*").over(group_window)
    class_sizes_df = df.groupBy(*group_cols, label_col).agg(
        F.count("*").alias("class_size")
    )
    weights_df = class_sizes_df.select(
        *group_cols,
        label_col,
        num_classes.cast("int").alias("classes"),
        "class_size",
        (
            F.sum("class_size").over(group_window) / (num_classes * F.col("class_size"))
        ).alias("weight"),
    )
    return df.join(F.broadcast(weights_df), [*group_cols, label_col])
