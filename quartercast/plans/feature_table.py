"""The wide feature table (one row per customer and quarter) and the model inputs derived from it."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quartercast.concurrency import run_concurrently
from quartercast.functions.banking import label_to_target
from quartercast.functions.rowwise import quoted
from quartercast.ml.columns import FEATURE_ARRAY, FOLD, ROW_HASH, TARGET
from quartercast.operators.records import join_aggregates, require_columns
from quartercast.operators.splits import SPLIT
from quartercast.plans import families
from quartercast.plans.labels import (
    LABEL,
    PRIOR_LABEL,
    quarter_labels,
    with_prior_label,
)
from quartercast.quarters import TRAINING, QuarterWindow
from quartercast.sources.extracts import Extracts, ParquetExtracts
from quartercast.sources.feeds import (
    ASSETS,
    BEHAVIOUR,
    DEPOSITS,
    KEY,
    MILESTONES,
    PROFILES,
)

log = logging.getLogger(__name__)

AS_OF = "as_of"
FEATURES = (
    *families.MILESTONE_FEATURES,
    *families.BEHAVIOUR_FEATURES,
    *families.DEPOSIT_FEATURES,
    *families.ASSET_FEATURES,
    PRIOR_LABEL,
    *families.PROFILE_FEATURES,
)

# Many customers never reach these milestones, so nulls are filled with a sentinel day count.
MISSING_MILESTONE_DEFAULTS = dict.fromkeys(
    ("e4_diff", "e5_diff", "e16_diff", "e18_diff"), 99999
)

# Features that are stored but excluded from the model inputs.
EXCLUDED_FEATURES = (
    "b2_6m_min",
    "b4_6m_sum",
    "c2_last_two_diff",
    "x7_start_end_diff",
    "x7_std",
    "x7_consist_diff_max",
    "x7_consist_diff_min",
    "i6",
    "i16",
    "i18",
    "i20",
)
MODEL_FEATURES = tuple(name for name in FEATURES if name not in EXCLUDED_FEATURES)

_RESERVED_COLUMNS = {
    KEY,
    *FEATURES,
    LABEL,
    AS_OF,
    "month",
    TARGET,
    SPLIT,
    FOLD,
    FEATURE_ARRAY,
    ROW_HASH,
}
_PACKED_FAMILIES = {
    "behaviour_values": families.BEHAVIOUR_FEATURES,
    "asset_values": families.ASSET_FEATURES,
}


def assemble_features(extracts: Extracts, window: QuarterWindow) -> DataFrame:
    """Return ``cust_no``, the 110 features, any undeclared profile columns and, for a labelled window, ``label``.

    There is one row per cohort member with a milestone record; the other families are left-joined. Labels are
    joined through the profiles, so a customer without a profile has a null label.

    Each feed is shuffled once, by customer, and the joins reuse that partitioning. The widest families join last.
    """
    extracts = extracts.in_bounded_tasks(window)
    members = families.cohort_members(extracts, window)
    quarters = [window.file_quarter]
    monthly_families = {
        DEPOSITS: families.deposit_family,
        ASSETS: families.asset_family,
        BEHAVIOUR: partial(families.behaviour_family, as_of=window.as_of),
    }

    raw_profiles = extracts.keyed(PROFILES, quarters)
    undeclared_cols = PROFILES.undeclared(raw_profiles.columns)
    extra_cols = [name for name in undeclared_cols if name not in _RESERVED_COLUMNS]
    if conflicts := _RESERVED_COLUMNS.intersection(undeclared_cols):
        log.warning(
            "dropping the profile columns %s, whose names mean something else here",
            ", ".join(sorted(conflicts)),
        )

    def build_profiles_with_labels() -> DataFrame:
        profiles = families.build_profile_features(raw_profiles, extra_cols)
        if not window.labelled:
            return profiles
        return join_aggregates(
            profiles, quarter_labels(extracts, window.file_quarter), KEY, "left"
        )

    def build_base_table() -> DataFrame:
        milestones = families.build_milestone_features(
            extracts.keyed(MILESTONES, quarters), window.as_of
        )
        return with_prior_label(
            join_aggregates(
                milestones.fillna(MISSING_MILESTONE_DEFAULTS), members, KEY
            ),
            extracts,
            window,
        )

    df, *family_dfs = run_concurrently(
        extracts.spark,
        [build_base_table, build_profiles_with_labels]
        + [
            partial(families.at_latest_month, extracts, *pair, window, members)
            for pair in monthly_families.items()
        ],
    )
    for family_df in family_dfs:
        df = join_aggregates(df, family_df, KEY, "left")
    return df.select(
        KEY, *FEATURES, *map(quoted, extra_cols), *([LABEL] if window.labelled else [])
    )


def extra_columns(df: DataFrame) -> dict[str, str]:
    """Return the names and data types of the extra profile columns in a feature table."""
    return {name: dtype for name, dtype in df.dtypes if name not in _RESERVED_COLUMNS}


def model_features(df: DataFrame, target: str = LABEL) -> list[str]:
    """Return the names of the 99 standard features and any extra numeric columns, excluding ``target``."""
    numeric_cols = [
        name
        for name in extra_columns(df)
        if isinstance(df.schema[name].dataType, NumericType)
    ]
    return [name for name in (*MODEL_FEATURES, *numeric_cols) if name != target]


def model_columns(features: Sequence[str]) -> list[Column]:
    """Cast the features to doubles, encoding the prior label as a class index."""
    prior = label_to_target(F.col(PRIOR_LABEL)).cast("double").alias(PRIOR_LABEL)
    return [
        (
            prior
            if name == PRIOR_LABEL
            else F.expr(f"double({quoted(name)}) AS {quoted(name)}")
        )
        for name in features
    ]


def prepare_model_inputs(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select ``cust_no`` and the model features (99 by default), cast to doubles. Nulls are preserved.

    The prior label and ``label`` are encoded as zero-based class indices, the latter as ``target``. Rows with a
    null label are dropped. A scoring table has no ``label`` column and keeps all rows.
    """
    require_columns(df.columns, (KEY, *features), "the feature table")
    columns = [KEY, *model_columns(features)]
    if LABEL not in df.columns:
        return df.select(*columns)
    return df.filter(F.col(LABEL).isNotNull()).select(
        *columns, label_to_target(F.col(LABEL)).alias(TARGET)
    )


def pack_families(df: DataFrame) -> DataFrame:
    """Pack each of the two widest families into an array of doubles for downstream use, preserving column order."""
    select_exprs = {name: name for name in df.columns}
    for array_col, family in _PACKED_FAMILIES.items():
        first_col, *other_cols = [name for name in family if name in select_exprs]
        select_exprs[first_col] = (
            f"CAST(array({', '.join([first_col, *other_cols])}) AS ARRAY<DOUBLE>) AS {array_col}"
        )
        for name in other_cols:
            del select_exprs[name]
    return df.selectExpr(*select_exprs.values())


def customer_feature_table(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Build a quarter's feature table directly from the landed tables, with one column per feature."""
    return assemble_features(ParquetExtracts(spark, data_dir), window)


def model_inputs(
    spark: SparkSession, data_dir: str, window: QuarterWindow = TRAINING
) -> DataFrame:
    """Return a quarter's model inputs: the 99 features in packed form and the target."""
    return pack_families(
        prepare_model_inputs(customer_feature_table(spark, data_dir, window))
    )
