"""Label transitions between quarters in DuckDB SQL."""

from quartercast.sources.feeds_sql import labels_for_quarter

LABEL_TRANSITIONS = f"""
    SELECT *, customers / sum(customers) OVER (PARTITION BY label_pre_q) AS share
    FROM (SELECT coalesce(earlier.label, 2) AS label_pre_q, later.label, count(*) AS customers
          FROM {labels_for_quarter(4)} later LEFT JOIN {labels_for_quarter(3)} earlier USING (cust_no) GROUP BY ALL)"""
