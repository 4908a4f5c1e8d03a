"""DuckDB SQL queries for splits, folds, class weights and the prior-label baseline."""

from quartercast.operators.evaluation_sql import kappa_query
from quartercast.sources.feeds_sql import KNOWN_LABELS, labels_for_quarter

_POSITION = (
    "row_number() OVER (PARTITION BY label ORDER BY md5('2022:' || cust_no), cust_no)"
)
_CLASS_SIZE = "count(*) OVER (PARTITION BY label)"

STRATIFIED_SPLIT = f"""
    SELECT cust_no, label,
           CASE WHEN 100 * {_POSITION} <= 49 * {_CLASS_SIZE} THEN 'train'
                WHEN 100 * {_POSITION} <= 70 * {_CLASS_SIZE} THEN 'validation' ELSE 'test' END AS split
    FROM {labels_for_quarter(4)}
    WHERE cust_no IN (SELECT cust_no FROM cohorts WHERE file_quarter = 4)
      AND cust_no IN (SELECT cust_no FROM milestones WHERE file_quarter = 4)
      AND cust_no IN (SELECT cust_no FROM profiles WHERE file_quarter = 4)"""

STRATIFIED_KFOLD = f"""
    SELECT cust_no, label, (({_POSITION} - 1) * 5 // {_CLASS_SIZE})::INTEGER AS fold
    FROM ({STRATIFIED_SPLIT}) WHERE split = 'train'"""

BALANCED_CLASS_WEIGHTS = f"""
    SELECT * EXCLUDE (n), n / (classes * class_size) AS weight
    FROM (SELECT *, (count(DISTINCT label) OVER (PARTITION BY file_quarter))::INTEGER AS classes,
                 count(*) OVER (PARTITION BY file_quarter, label) AS class_size,
                 count(*) OVER (PARTITION BY file_quarter) AS n
          FROM {KNOWN_LABELS})"""

PRIOR_LABEL_BASELINE = kappa_query(
    f"""SELECT split, s.label, earlier.label AS pred
        FROM ({STRATIFIED_SPLIT}) s JOIN {labels_for_quarter(3)} earlier USING (cust_no)""",
    "split",
)
