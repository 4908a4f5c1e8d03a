"""The feature families in DuckDB SQL."""

from quartercast.sources.feeds_sql import (
    ASSET_PANEL,
    BEHAVIOUR_PANEL,
    DEPOSIT_PANEL,
    LATEST_MILESTONES,
    LATEST_PROFILES,
    days_between,
    parse_timestamp,
)

AGGREGATES = {
    "sum": "sum",
    "mean": "avg",
    "max": "max",
    "min": "min",
    "std": "stddev_samp",
}
MILESTONE_DATES = ("e1", "e2", "e4", "e5", "e6", "e10", "e14", "e16", "e18")

GENDER_CODE = "CASE {} WHEN '男性' THEN 1 WHEN '女性' THEN 0 END"
TIER_CODE = "CASE {} WHEN '普通客户' THEN 0 WHEN '黄金' THEN 1 WHEN '白金' THEN 2 WHEN '钻石' THEN 3 END"
ENCODED_PROFILES = f"""(
    SELECT cust_no, file_quarter, {GENDER_CODE.format("p.i1")} AS i1,
           CASE WHEN p.i2 BETWEEN 1 AND 17 THEN 1 WHEN p.i2 BETWEEN 18 AND 29 THEN 2
                WHEN p.i2 BETWEEN 30 AND 39 THEN 3 WHEN p.i2 BETWEEN 40 AND 49 THEN 4
                WHEN p.i2 BETWEEN 50 AND 59 THEN 5 WHEN p.i2 BETWEEN 60 AND 100 THEN 6 END AS i2,
           {TIER_CODE.format("p.i3")} AS i3, i6, i16, i18, i20
    FROM {LATEST_PROFILES} p)"""


def statistic(name: str, measure: str, over_clause: str = "") -> str:
    """Build an aggregate or window expression. Sums default to 0 and keep the measure's type."""
    expr = f"{AGGREGATES[name]}({measure}) {over_clause}"
    if name != "sum":
        return expr
    return f"coalesce({expr}, 0)::{'BIGINT' if measure in ('b1', 'b2', 'b4') else 'DOUBLE'}"


def _in_cohort(quarter: int) -> str:
    return f"cust_no IN (SELECT cust_no FROM cohorts WHERE file_quarter = {quarter})"


def _panel_with_age_cte(
    panel: str, start_month: int, end_month: int, quarter: int
) -> str:
    return f"""panel AS (
        SELECT *, max(month) OVER () - month AS age FROM {panel}
        WHERE month BETWEEN {start_month} AND {end_month} AND {_in_cohort(quarter)})"""


def _statistics(
    measures: tuple[str, ...], stat_names: tuple[str, ...], infix: str = ""
) -> str:
    return ", ".join(
        f"{statistic(name, m)} AS {m}{infix}_{name}"
        for m in measures
        for name in stat_names
    )


def _differences(measures: tuple[str, ...], lag_alias: str, suffix: str) -> str:
    return ", ".join(f"latest.{m} - {lag_alias}.{m} AS {m}_{suffix}" for m in measures)


_LATEST_AND_EARLIER = """(SELECT * FROM panel WHERE age = 0) latest
    LEFT JOIN (SELECT * FROM panel WHERE age = 1) back1 USING (cust_no)
    LEFT JOIN (SELECT * FROM panel WHERE age = 2) back2 USING (cust_no)
    LEFT JOIN (SELECT * FROM panel WHERE age = 3) back3 USING (cust_no)"""


def asset_features(
    start_month: int, end_month: int, quarter: int, panel: str = ASSET_PANEL
) -> str:
    """Build the balance feature query for a quarter's cohort over an inclusive range of month indices."""
    measures = ("assets", "x7", "liquid")
    monthly_diffs = ", ".join(
        f"{m} - lag({m}) OVER earlier AS {m}_consist_diff" for m in measures
    )
    balance_stats = ", ".join(
        _statistics(measures, (name,)) for name in ("max", "min", "mean", "std")
    )
    return f"""
        WITH {_panel_with_age_cte(panel, start_month, end_month, quarter)},
        levels AS (SELECT cust_no, {balance_stats} FROM panel WHERE age <= 2 GROUP BY cust_no),
        steps AS (
            SELECT cust_no, {monthly_diffs} FROM panel WHERE age <= 2
            WINDOW earlier AS (PARTITION BY cust_no ORDER BY month)),
        step_statistics AS (
            SELECT cust_no,
                   {_statistics(tuple(f"{m}_consist_diff" for m in measures), ("mean", "max", "min", "std"))}
            FROM steps WHERE liquid_consist_diff IS NOT NULL GROUP BY cust_no)
        SELECT cust_no, latest.assets, latest.x7, latest.liquid,
               latest.x7 / nullif(latest.assets + latest.x7, 0) AS debt_ratio,
               {_differences(measures, "back1", "last_two_diff")},
               {_differences(measures, "back2", "start_end_diff")},
               levels.* EXCLUDE (cust_no),
               {_differences(measures, "back3", "quarter_diff")},
               step_statistics.* EXCLUDE (cust_no)
        FROM {_LATEST_AND_EARLIER}
        LEFT JOIN levels USING (cust_no) LEFT JOIN step_statistics USING (cust_no)"""


def deposit_features(
    start_month: int, end_month: int, quarter: int, panel: str = DEPOSIT_PANEL
) -> str:
    """Build the deposit feature query for a quarter's cohort over an inclusive range of month indices."""
    return f"""
        WITH {_panel_with_age_cte(panel, start_month, end_month, quarter)}
        SELECT cust_no, latest.c1, latest.c2,
               {_differences(("c1", "c2"), "back1", "last_two_diff")},
               {_differences(("c1", "c2"), "back2", "start_end_diff")},
               {_differences(("c1", "c2"), "back3", "quarter_diff")}
        FROM {_LATEST_AND_EARLIER}"""


def behaviour_features(
    start_month: int, end_month: int, quarter: int, as_of: str
) -> str:
    """Build the activity feature query for a quarter's cohort over an inclusive range of month indices."""
    measures = ("gross_flow", "b1", "b2", "b4", "net_inflow")
    return f"""
        WITH {_panel_with_age_cte(BEHAVIOUR_PANEL, start_month, end_month, quarter)},
        recent AS (
            SELECT cust_no, {_statistics(measures, ("sum", "mean"))}
            FROM panel WHERE age <= 2 GROUP BY cust_no),
        half_year AS (
            SELECT cust_no, {_statistics(measures, tuple(AGGREGATES), "_6m")} FROM panel GROUP BY cust_no)
        SELECT cust_no, {days_between(parse_timestamp("latest.b6"), f"TIMESTAMP '{as_of}'")} AS b6,
               latest.b7 - back3.b7 AS b7_q_diff,
               latest.b1, latest.b2, latest.b3, latest.b4, latest.b5, latest.b7,
               latest.gross_flow, latest.net_inflow,
               recent.* EXCLUDE (cust_no), half_year.* EXCLUDE (cust_no),
               latest.b7 / (recent.b1_sum + 0.0001::DOUBLE) AS ctr
        FROM {_LATEST_AND_EARLIER} JOIN recent USING (cust_no) JOIN half_year USING (cust_no)"""


def milestone_features(quarter: int, as_of: str) -> str:
    """Build the milestone feature query for a quarter's cohort."""
    cutoff = f"TIMESTAMP '{as_of}'"
    recency_cols = ", ".join(
        f"CASE WHEN {c} BETWEEN TIMESTAMP '2015-03-28' AND {cutoff} THEN {days_between(c, cutoff)} END AS {c}_diff"
        for c in MILESTONE_DATES
    )
    return f"""
        SELECT cust_no, e15, e17, {recency_cols}
        FROM (SELECT * REPLACE ({", ".join(f"{parse_timestamp(c)} AS {c}" for c in MILESTONE_DATES)})
              FROM {LATEST_MILESTONES})
        WHERE file_quarter = {quarter} AND {_in_cohort(quarter)}"""


def profile_features(quarter: int) -> str:
    """Build the profile feature query for a quarter's cohort."""
    return f"""
        SELECT * EXCLUDE (file_quarter) FROM {ENCODED_PROFILES}
        WHERE file_quarter = {quarter} AND {_in_cohort(quarter)}"""


ASSET_FEATURES = asset_features(7, 12, 4)
DEPOSIT_FEATURES = deposit_features(7, 12, 4)
BEHAVIOUR_FEATURES = behaviour_features(7, 12, 4, "2020-01-01")
MILESTONE_FEATURES = milestone_features(4, "2020-01-01")
PROFILE_FEATURES = profile_features(4)

DEPOSIT_WINDOW_STATS = f"""
    WITH {_panel_with_age_cte(DEPOSIT_PANEL, 7, 12, 4)}
    SELECT * FROM (
        SELECT cust_no, {_statistics(("c1", "c2"), ("max", "min", "mean", "std"))}
        FROM panel WHERE age <= 2 GROUP BY cust_no HAVING min(age) = 0)
    JOIN (
        SELECT cust_no, {_statistics(("c1", "c2"), ("max", "min", "mean", "std"), "_6m")}
        FROM panel GROUP BY cust_no) USING (cust_no)"""
