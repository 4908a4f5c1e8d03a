"""DuckDB SQL queries for the feature table monitoring reports."""

from quartercast.plans.feature_table import FEATURES
from quartercast.plans.feature_table_sql import SCORING_TABLE, TRAINING_TABLE


def unpivot_features(table_sql: str) -> str:
    """Return SQL that unpivots a feature table to one row per customer and feature."""
    return f"""
        SELECT cust_no, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS x
        FROM ({table_sql})"""


_BOTH_TABLES = f"""
    SELECT 'training' AS dataset, * FROM ({unpivot_features(TRAINING_TABLE)})
    UNION ALL SELECT 'scoring', * FROM ({unpivot_features(SCORING_TABLE)})"""

FEATURE_PROFILE = f"""
    SELECT dataset, feature, count(x) AS n_values, count(*) - count(x) AS n_nulls, min(x) AS min_value,
           max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value
    FROM ({_BOTH_TABLES}) GROUP BY dataset, feature"""

FEATURE_DRIFT = f"""
    WITH rounded AS (SELECT dataset, feature, round(x, 6) AS x FROM ({_BOTH_TABLES})),
    ranked AS (
        SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS place,
               count(*) OVER (PARTITION BY feature) AS n
        FROM rounded WHERE dataset = 'training' AND x IS NOT NULL),
    deciles AS (
        SELECT feature, list(DISTINCT x) AS cuts FROM ranked
        WHERE place IN ({", ".join(f"({k} * n + 9) // 10" for k in range(1, 10))}) GROUP BY feature),
    counts AS (
        SELECT feature, count(*) FILTER (dataset = 'training') AS t, count(*) FILTER (dataset = 'scoring') AS s
        FROM rounded LEFT JOIN deciles USING (feature)
        GROUP BY feature, if(x IS NULL, -1, coalesce(len(list_filter(cuts, lambda cut: cut < x)), 0))),
    shares AS (
        SELECT feature, greatest(t / sum(t) OVER whole, 0.0001) AS t, greatest(s / sum(s) OVER whole, 0.0001) AS s,
               sum(t) OVER whole > 0 AND sum(s) OVER whole > 0 AS comparable
        FROM counts WINDOW whole AS (PARTITION BY feature))
    SELECT feature, count(*)::INTEGER AS bins, sum((s - t) * ln(s / t)) FILTER (comparable) AS psi
    FROM shares GROUP BY feature"""

REDUNDANT_FEATURES = f"""
    WITH present AS (SELECT * FROM ({unpivot_features(TRAINING_TABLE)}) WHERE x IS NOT NULL)
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, corr(a.x, b.x) AS correlation
    FROM present a JOIN present b ON a.cust_no = b.cust_no AND a.feature < b.feature
    GROUP BY a.feature, b.feature
    HAVING n >= 3 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND abs(correlation) >= 0.9"""

SEGMENT_OUTCOMES = f"""
    SELECT tier, age_band, label, count(*) AS customers,
           count(*) / sum(count(*)) OVER (PARTITION BY tier, age_band) AS share,
           coalesce(sum(assets), 0) AS total_assets, avg(debt_ratio) AS mean_debt_ratio,
           avg(assets_quarter_diff) AS mean_assets_quarter_diff
    FROM (SELECT *, coalesce(i3, -1) AS tier, coalesce(i2, -1) AS age_band FROM ({TRAINING_TABLE}))
    WHERE label IS NOT NULL GROUP BY tier, age_band, label"""
