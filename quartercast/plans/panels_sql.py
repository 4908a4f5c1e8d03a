"""DuckDB SQL queries for the panel views of the monthly feeds."""

from quartercast.plans.families_sql import AGGREGATES, statistic
from quartercast.sources.feeds_sql import (
    ASSET_PANEL,
    BEHAVIOUR_PANEL,
    DEPOSIT_PANEL,
    days_between,
    parse_timestamp,
)


def _rolling(stat_names: tuple[str, ...], window: str, infix: str = "") -> str:
    return ", ".join(
        f"{statistic(stat_name, measure, f'OVER {window}')} AS {measure}{infix}_{stat_name}"
        for measure in ("gross_flow", "b1")
        for stat_name in stat_names
    )


LATEST_SNAPSHOT = f"""
    SELECT cust_no, month, assets, liquid, x7, x7 / nullif(assets + x7, 0) AS debt_ratio
    FROM {ASSET_PANEL} QUALIFY month = max(month) OVER ()"""

LAST_ROW_PER_CUSTOMER = f"""
    SELECT cust_no, month, max(month) OVER () - month AS months_behind, row_id, b1, b2, b3, b4, b5, b6, b7
    FROM {BEHAVIOUR_PANEL} QUALIFY month = max(month) OVER (PARTITION BY cust_no)"""

MONTHLY_CHANGES = f"""
    WITH panel AS {DEPOSIT_PANEL}
    SELECT p.cust_no, p.month, p.c1, p.c2,
           p.c1 - back1.c1 AS c1_last_two_diff, p.c2 - back1.c2 AS c2_last_two_diff,
           p.c1 - back2.c1 AS c1_start_end_diff, p.c2 - back2.c2 AS c2_start_end_diff,
           p.c1 - back3.c1 AS c1_quarter_diff, p.c2 - back3.c2 AS c2_quarter_diff
    FROM panel p
    LEFT JOIN panel back1 ON back1.cust_no = p.cust_no AND back1.month = p.month - 1
    LEFT JOIN panel back2 ON back2.cust_no = p.cust_no AND back2.month = p.month - 2
    LEFT JOIN panel back3 ON back3.cust_no = p.cust_no AND back3.month = p.month - 3"""

STEP_CHANGES = f"""
    SELECT cust_no, month, lag(month) OVER earlier AS prev_month,
           assets - lag(assets) OVER earlier AS assets_change, x7 - lag(x7) OVER earlier AS x7_change,
           liquid - lag(liquid) OVER earlier AS liquid_change
    FROM {ASSET_PANEL} WINDOW earlier AS (PARTITION BY cust_no ORDER BY month)"""

ROLLING_BEHAVIOUR_STATS = f"""
    SELECT cust_no, month, (count(*) OVER six)::INTEGER AS months_present,
           {_rolling(("sum", "mean"), "three")}, {_rolling(tuple(AGGREGATES), "six", "_6m")}
    FROM {BEHAVIOUR_PANEL}
    WINDOW three AS (PARTITION BY cust_no ORDER BY month RANGE 2 PRECEDING),
           six AS (PARTITION BY cust_no ORDER BY month RANGE 5 PRECEDING)"""

QUARTER_ACTIVITY = f"""
    WITH panel AS (
        SELECT cust_no, month, {parse_timestamp("b6")} AS last_transaction, b7,
               {statistic("sum", "b1", "OVER (PARTITION BY cust_no ORDER BY month RANGE 2 PRECEDING)")} AS b1_sum
        FROM {BEHAVIOUR_PANEL}),
    quarter_ends (month, as_of) AS (
        VALUES (9, TIMESTAMP '2019-10-01'), (12, TIMESTAMP '2020-01-01'), (15, TIMESTAMP '2020-04-01'))
    SELECT p.cust_no, p.month, p.last_transaction, {days_between("p.last_transaction", "as_of")} AS recency_days,
           p.b7, p.b7 - earlier.b7 AS b7_q_diff, p.b1_sum, p.b7 / (p.b1_sum + 0.0001::DOUBLE) AS ctr
    FROM panel p JOIN quarter_ends USING (month)
    LEFT JOIN panel earlier ON earlier.cust_no = p.cust_no AND earlier.month = p.month - 3"""

MONTHLY_CUSTOMER_VIEW = f"""
    SELECT cust_no, month, a.row_id IS NOT NULL AS has_assets, d.row_id IS NOT NULL AS has_deposits,
           b.row_id IS NOT NULL AS has_behaviour, assets, liquid, x7, c1, c2, b1, gross_flow, net_inflow
    FROM {ASSET_PANEL} a
    FULL JOIN {DEPOSIT_PANEL} d USING (cust_no, month)
    FULL JOIN {BEHAVIOUR_PANEL} b USING (cust_no, month)"""

ORDER_PANEL_FEATURES = """
    WITH yearly AS (
        SELECT o_custkey::VARCHAR AS customer_key, year(o_orderdate)::INTEGER AS period,
               coalesce(sum(o_totalprice) FILTER (NOT isnan(o_totalprice)), 0) AS total
        FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL),
    aged AS (SELECT *, max(period) OVER () - period AS age FROM yearly)
    SELECT customer_key, max(period) AS period, max(total) FILTER (age = 0) AS spend,
           spend - max(total) FILTER (age = 1) AS spend_last_two_diff,
           spend - max(total) FILTER (age = 2) AS spend_start_end_diff,
           spend - max(total) FILTER (age = 3) AS spend_quarter_diff,
           max(total) FILTER (age <= 2) AS spend_max, min(total) FILTER (age <= 2) AS spend_min,
           avg(total) FILTER (age <= 2) AS spend_mean, stddev_samp(total) FILTER (age <= 2) AS spend_std
    FROM aged GROUP BY customer_key HAVING min(age) = 0"""
