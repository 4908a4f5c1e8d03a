"""DuckDB SQL query for quarantined activity records."""

from quartercast.sources.feeds_sql import parse_timestamp

QUARANTINED_ROWS = f"""
    SELECT * FROM (
        SELECT row_id, cust_no, file_month,
               CASE WHEN cust_no IS NULL THEN 'null_key'
                    WHEN row_id < max(row_id) OVER (PARTITION BY cust_no, file_month) THEN 'superseded'
                    WHEN b6 <> '' AND {parse_timestamp("b6")} IS NULL THEN 'bad_date'
                    WHEN isnan(b3) OR isnan(b5) THEN 'nan_amount' END AS reason,
               copies
        FROM (SELECT *, count(*) AS copies FROM behaviour_months GROUP BY ALL))
    WHERE reason IS NOT NULL"""
