"""DuckDB SQL fragments for the cleaning rules shared by all feeds. They query views named after the feeds."""

MONTH = "(CASE WHEN file_month < 7 THEN file_month + 12 ELSE file_month END)"


def without_nan(*columns: str) -> str:
    """Build a select list of all columns, replacing NaN with null in ``columns``."""
    return (
        "* REPLACE ("
        + ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)
        + ")"
    )


def latest_records(table: str, *keys: str, columns: str = "*") -> str:
    """Build a subquery that deduplicates on ``keys`` by highest ``row_id``, dropping rows with a null first key."""
    return f"""(
        SELECT {columns} FROM {table} WHERE {keys[0]} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY row_id DESC) = 1)"""


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses a date string as a timestamp, returning null if it is invalid."""
    pattern = r"\d{4}(-\d{1,2}-|/\d{1,2}/)\d{1,2}( \d\d:\d\d:\d\d)?"
    formats = "['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']"
    return f"""(CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN try_strptime({expr}, {formats}) END)"""


def days_between(start: str, end: str) -> str:
    """Build an expression for the number of days between two timestamps, rounded down."""
    return f"floor((epoch({end}) - epoch({start})) / 86400)::BIGINT"


def deposit_panel(table: str = "deposit_months") -> str:
    """Build a subquery that returns the latest deposit record per customer and month."""
    latest_sql = latest_records(
        table, "cust_no", "file_month", columns=without_nan("c1", "c2")
    )
    return f"(SELECT *, {MONTH} AS month FROM {latest_sql})"


ASSET_PANEL = f"""(
    SELECT *, {MONTH} AS month, x1 + x2 + x3 + x4 + x5 + x6 + x8 AS assets, x3 + x4 + x5 AS liquid
    FROM (SELECT {without_nan("x1", "x2", "x3", "x4", "x5", "x6", "x7", "x8")}
          FROM {latest_records("asset_months", "cust_no", "file_month")}))"""

DEPOSIT_PANEL = deposit_panel()

BEHAVIOUR_PANEL = f"""(
    SELECT *, {MONTH} AS month, b3 + b5 AS gross_flow, b3 - b5 AS net_inflow
    FROM {latest_records("behaviour_months", "cust_no", "file_month", columns=without_nan("b3", "b5"))})"""

LATEST_MILESTONES = latest_records(
    "milestones", "cust_no", "file_quarter", columns=without_nan("e15", "e17")
)

LATEST_PROFILES = latest_records("profiles", "cust_no", "file_quarter")

KNOWN_LABELS = f"""(
    SELECT file_quarter, cust_no, label FROM {latest_records("quarter_labels", "cust_no", "file_quarter")}
    WHERE label IN (-1, 0, 1))"""


def labels_for_quarter(quarter: int | str) -> str:
    """Build a subquery that returns the key and label of each customer with a valid label in the quarter."""
    return f"(SELECT cust_no, label FROM {KNOWN_LABELS} WHERE file_quarter = {quarter})"
