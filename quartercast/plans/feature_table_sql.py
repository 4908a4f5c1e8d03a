"""The wide feature table, model inputs and backfill in DuckDB SQL."""

from collections.abc import Sequence

from quartercast.plans import families_sql
from quartercast.plans.families import ASSET_FEATURES, BEHAVIOUR_FEATURES
from quartercast.plans.feature_table import FEATURES, MODEL_FEATURES
from quartercast.sources.feeds_sql import labels_for_quarter


def _feature_table(
    start_month: int, end_month: int, quarter: int, prior_quarter: int | str, as_of: str
) -> str:
    fill_exprs = ", ".join(
        f"coalesce(m.{c}, 99999) AS {c}"
        for c in ("e4_diff", "e5_diff", "e16_diff", "e18_diff")
    )
    return f"""
        SELECT m.* REPLACE ({fill_exprs}), b.* EXCLUDE (cust_no), d.* EXCLUDE (cust_no), a.* EXCLUDE (cust_no),
               coalesce(earlier.label, 2) AS label_pre_q, p.* EXCLUDE (cust_no), own.label
        FROM ({families_sql.milestone_features(quarter, as_of)}) m
        LEFT JOIN ({families_sql.behaviour_features(start_month, end_month, quarter, as_of)}) b ON b.cust_no = m.cust_no
        LEFT JOIN ({families_sql.deposit_features(start_month, end_month, quarter)}) d ON d.cust_no = m.cust_no
        LEFT JOIN ({families_sql.asset_features(start_month, end_month, quarter)}) a ON a.cust_no = m.cust_no
        LEFT JOIN {labels_for_quarter(prior_quarter)} earlier ON earlier.cust_no = m.cust_no
        LEFT JOIN ({families_sql.profile_features(quarter)}) p ON p.cust_no = m.cust_no
        LEFT JOIN {labels_for_quarter(quarter)} own ON own.cust_no = p.cust_no"""


def packed_select_list(features: Sequence[str]) -> str:
    """Build a select list of the features, packing the behaviour and asset families into one list column each."""
    select_list = ", ".join(features)
    for name, family in (
        ("behaviour_values", BEHAVIOUR_FEATURES),
        ("asset_values", ASSET_FEATURES),
    ):
        family_cols = ", ".join(feature for feature in features if feature in family)
        select_list = select_list.replace(
            family_cols, f"[{family_cols}]::DOUBLE[] AS {name}"
        )
    return select_list


OPENING_TABLE = _feature_table(7, 9, 3, "NULL", "2019-10-01")
TRAINING_TABLE = _feature_table(7, 12, 4, 3, "2020-01-01")
SCORING_TABLE = (
    f"SELECT * EXCLUDE (label) FROM ({_feature_table(10, 15, 1, 4, '2020-04-01')})"
)

MODEL_INPUTS = f"""
    SELECT cust_no, {packed_select_list(MODEL_FEATURES)}, target
    FROM (SELECT cust_no, {", ".join(f"{name}::DOUBLE AS {name}" for name in MODEL_FEATURES)}, label + 1 AS target
          FROM (SELECT * REPLACE (label_pre_q + 1 AS label_pre_q) FROM ({TRAINING_TABLE}))
          WHERE label IS NOT NULL)"""

FEATURE_BACKFILL = f"""
    SELECT cust_no, as_of, {packed_select_list(FEATURES)}, label FROM (
        SELECT *, DATE '2019-10-01' AS as_of FROM ({OPENING_TABLE})
        UNION ALL BY NAME SELECT *, DATE '2020-01-01' AS as_of FROM ({TRAINING_TABLE})
        UNION ALL BY NAME SELECT *, DATE '2020-04-01' AS as_of FROM ({SCORING_TABLE}))"""
