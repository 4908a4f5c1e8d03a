"""Banking domain logic: derived measures, code mappings and labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.functions.encodings import bucketize, lookup, null_unless_in

# Customer class labels, and the sentinel for a missing label in the previous quarter.
LABELS = (-1, 0, 1)
UNKNOWN_LABEL = 2

# Gender: male, female. Tier: ordinary, gold, platinum, diamond. Age bands are closed on the right.
GENDER_CODES = {"男性": 1, "女性": 0}
TIER_CODES = {"普通客户": 0, "黄金": 1, "白金": 2, "钻石": 3}
AGE_BAND_EDGES = (0, 17, 29, 39, 49, 59, 100)
UNKNOWN_SEGMENT = -1

# Milestone date columns used as features, and the earliest date considered valid for them.
MILESTONE_DATES = ("e1", "e2", "e4", "e5", "e6", "e10", "e14", "e16", "e18")
EARLIEST_MILESTONE = date(2015, 3, 28)

# Avoids division by zero in actions per login for customers who never logged in.
LOGIN_SMOOTHING = 0.0001


def balance_measures() -> dict[str, Column]:
    """Return total and liquid assets for a balance row, excluding ``x7`` (debt). Nulls propagate."""
    return {
        "assets": F.expr("x1 + x2 + x3 + x4 + x5 + x6 + x8"),
        "liquid": F.expr("x3 + x4 + x5"),
    }


def flow_measures() -> dict[str, Column]:
    """Return gross flow and net inflow for an activity row. Nulls propagate."""
    return {"gross_flow": F.expr("b3 + b5"), "net_inflow": F.expr("b3 - b5")}


def profile_codes() -> dict[str, Column]:
    """Encode a profile row's gender, age band and tier. Unexpected values become null."""
    return {
        "i1": lookup(F.col("i1"), GENDER_CODES),
        "i2": bucketize(F.col("i2"), AGE_BAND_EDGES),
        "i3": lookup(F.col("i3"), TIER_CODES),
    }


def debt_ratio(debt: Column, assets: Column) -> Column:
    """Return ``debt / (assets + debt)``, or null if the denominator is zero."""
    return F.try_divide(debt, assets + debt)


def actions_per_login(actions: Column, logins: Column) -> Column:
    """Return the smoothed ratio of the quarter's actions to its logins."""
    return F.try_divide(actions, logins + LOGIN_SMOOTHING)


def valid_label_or_null(label: Column) -> Column:
    """Return the label if it is one of the three classes, otherwise null."""
    return null_unless_in(label, LABELS)


def label_to_target(label: Column) -> Column:
    """Convert a label to the zero-based class index used by the models."""
    return label - LABELS[0]


def target_to_label(target: Column) -> Column:
    """Convert a model's class index back to the bank's label."""
    return target.cast("int") + LABELS[0]
