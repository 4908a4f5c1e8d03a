"""Evaluation of logged fold scores in DuckDB SQL."""

from quartercast.operators.evaluation_sql import kappa_query
from quartercast.plans.families_sql import ENCODED_PROFILES
from quartercast.sources.feeds_sql import labels_for_quarter, latest_records

_LATEST_SCORES = latest_records("fold_scores", "cust_no", "stage", "family", "fold")
_PRED = (
    "CASE WHEN p0 >= p1 AND p0 >= p2 THEN -1 WHEN p1 >= p2 THEN 0 ELSE 1 END AS pred"
)

VALID_SCORES = f"""
    SELECT cust_no, stage, family, fold, probs[1] AS p0, probs[2] AS p1, probs[3] AS p2
    FROM {_LATEST_SCORES}
    WHERE len(probs) = 3 AND NOT isnan(p0 + p1 + p2)
      AND p0 BETWEEN 0 AND 1 AND p1 BETWEEN 0 AND 1 AND p2 BETWEEN 0 AND 1"""

LABELLED_SCORES = f"SELECT *, {_PRED} FROM ({VALID_SCORES}) JOIN {labels_for_quarter(3)} USING (cust_no)"

FOLD_SCORE_AUDIT = f"""
    SELECT stage, family, fold,
           CASE WHEN probs IS NULL THEN 'no_list'
                WHEN len(probs) <> 3 THEN 'wrong_length'
                WHEN len(list_filter(probs, lambda p: NOT isnan(p))) < 3 THEN 'missing_value'
                WHEN list_min(probs) < 0 OR list_max(probs) > 1 THEN 'out_of_range' ELSE 'usable' END AS verdict,
           count(*) AS scores
    FROM {_LATEST_SCORES} GROUP BY ALL"""

AVERAGE_FOLD_PROBABILITIES = f"""
    SELECT *, {_PRED}
    FROM (SELECT cust_no, family, count(*)::INTEGER AS folds, avg(p0) AS p0, avg(p1) AS p1, avg(p2) AS p2
          FROM ({VALID_SCORES}) WHERE stage = 'test' GROUP BY cust_no, family)"""

LEVEL2_TABLE = f"""
    WITH lowest AS (
        SELECT * FROM ({LABELLED_SCORES}) WHERE stage = 'oof'
        QUALIFY fold = min(fold) OVER (PARTITION BY cust_no, family))
    SELECT cust_no, a.fold, a.p0 AS a0, a.p1 AS a1, a.p2 AS a2, b.p0 AS b0, b.p1 AS b1, b.p2 AS b2,
           a.label + 1 AS target
    FROM lowest a JOIN lowest b USING (cust_no) WHERE a.family = 'a' AND b.family = 'b'"""

CONFUSION_MATRIX = f"""
    WITH scores AS ({LABELLED_SCORES}),
    cells AS (
        SELECT *, unnest([-1, 0, 1]) AS pred
        FROM (SELECT *, unnest([-1, 0, 1]) AS label FROM (SELECT DISTINCT stage, family FROM scores)))
    SELECT *, n / nullif(sum(n) OVER (PARTITION BY stage, family, label), 0) AS share
    FROM (SELECT stage, family, label, pred, count(cust_no) AS n
          FROM cells LEFT JOIN scores USING (stage, family, label, pred) GROUP BY ALL)"""

COHEN_KAPPA = kappa_query(LABELLED_SCORES, "stage, family, fold")

MULTICLASS_LOG_LOSS = f"""
    SELECT stage, family, fold, count(*) AS n, count(*) FILTER (p < 1e-15) AS clipped,
           avg(-ln(greatest(p, 1e-15))) AS log_loss
    FROM (SELECT *, [p0, p1, p2][label + 2] AS p FROM ({LABELLED_SCORES})) GROUP BY stage, family, fold"""

PROBABILITY_CALIBRATION = f"""
    SELECT stage, family, class AS label, least(floor(p * 10), 9)::INTEGER AS band, count(*) AS n,
           avg(p) AS mean_probability, count(*) FILTER (truth = class) / count(*) AS observed_share
    FROM (SELECT stage, family, label AS truth, unnest([-1, 0, 1]) AS class, unnest([p0, p1, p2]) AS p
          FROM ({LABELLED_SCORES}))
    GROUP BY stage, family, class, band"""

BEST_CANDIDATE_BY_SCORER = f"""
    WITH agreements AS ({COHEN_KAPPA}),
    recalls AS (
        SELECT stage, family, fold, avg((label = pred)::INTEGER) AS recall
        FROM ({LABELLED_SCORES}) GROUP BY stage, family, fold, label),
    scores AS (
        SELECT 'kappa' AS scorer, stage, family, kappa AS score FROM agreements
        UNION ALL SELECT 'accuracy', stage, family, p_o FROM agreements
        UNION ALL SELECT 'macro_recall', stage, family, avg(recall) FROM recalls GROUP BY stage, family, fold)
    SELECT *, mean_score IS NOT NULL
              AND row_number() OVER (PARTITION BY scorer ORDER BY mean_score DESC NULLS LAST, family) = 1 AS is_best
    FROM (SELECT scorer, family, count(score)::INTEGER AS folds, avg(score) AS mean_score
          FROM scores WHERE stage = 'oof' GROUP BY scorer, family)"""

_HOLDOUT_BY_SEGMENT = f"""
    SELECT family, label, pred, unnest(['gender', 'age_band', 'tier']) AS dimension,
           unnest([coalesce(i1, -1), coalesce(i2, -1), coalesce(i3, -1)]) AS segment
    FROM ({AVERAGE_FOLD_PROBABILITIES}) JOIN {labels_for_quarter(3)} USING (cust_no)
    LEFT JOIN (SELECT * FROM {ENCODED_PROFILES} WHERE file_quarter = 3) USING (cust_no)"""

KAPPA_BY_SEGMENT = f"""
    SELECT family, dimension, segment, n, p_o AS accuracy, kappa
    FROM ({kappa_query(_HOLDOUT_BY_SEGMENT, "family, dimension, segment")})"""
