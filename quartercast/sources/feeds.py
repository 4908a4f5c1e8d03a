"""Schema definitions for all feeds delivered by the bank."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

KEY = "cust_no"
ROW_ID = "row_id"
FILE_MONTH = "file_month"
FILE_QUARTER = "file_quarter"
RECEIVED_AT = "received_at"


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and file naming convention for one type of extract.

    ``columns`` maps column names to data types for source files named ``<file_prefix><number><file_suffix>``.
    The number populates the ``period`` column. A file may omit any column that is not ``required``.
    ``free_text`` allows multiline values, and ``open_ended`` preserves columns that are not in the declared
    schema.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    period: str | None = None
    file_prefix: str = ""
    file_suffix: str = ".csv"
    free_text: bool = False
    open_ended: bool = False

    @property
    def measures(self) -> list[str]:
        """Declared column names, excluding the row ID and customer key."""
        return [name for name in self.columns if name not in (ROW_ID, KEY)]

    @property
    def landed_schema(self) -> str:
        """DDL schema of the landed table, including the period and ingestion timestamp where applicable."""
        columns = dict(self.columns)
        if self.period:
            columns[self.period] = "int"
        if ROW_ID in columns:
            columns[RECEIVED_AT] = "timestamp_ntz"
        return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())

    def undeclared(self, column_names: Iterable[str]) -> list[str]:
        """Return column names outside the declared schema, ignoring ingestion metadata and empty names."""
        return [
            name
            for name in column_names
            if name not in (*self.columns, self.period, RECEIVED_AT, "")
        ]

    def file_name(self, period_number: int) -> str:
        """Return the file name for the given month or quarter."""
        return f"{self.file_prefix}{period_number}{self.file_suffix}"


def _numbered_columns(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}{number}" for number in range(1, count + 1))


_BASE_COLUMNS = {ROW_ID: "bigint", KEY: "bigint"}

ASSETS = Feed(
    "asset_months",
    columns=_BASE_COLUMNS | dict.fromkeys(_numbered_columns("x", 8), "double"),
    required=(KEY,),
    period=FILE_MONTH,
    file_prefix="aum_m",
)
DEPOSITS = Feed(
    "deposit_months",
    columns=_BASE_COLUMNS | {"c1": "double", "c2": "double"},
    required=(KEY,),
    period=FILE_MONTH,
    file_prefix="cunkuan_m",
)
BEHAVIOUR = Feed(
    "behaviour_months",
    columns=_BASE_COLUMNS
    | dict.fromkeys(_numbered_columns("b", 7), "bigint")
    | {"b3": "double", "b5": "double", "b6": "string"},
    required=(KEY,),
    period=FILE_MONTH,
    file_prefix="behavior_m",
)
MILESTONES = Feed(
    "milestones",
    columns=_BASE_COLUMNS
    | dict.fromkeys(_numbered_columns("e", 18), "string")
    | {"e15": "double", "e17": "double"},
    required=(KEY, *_numbered_columns("e", 18)),
    period=FILE_QUARTER,
    file_prefix="big_event_Q",
)
PROFILES = Feed(
    "profiles",
    columns=_BASE_COLUMNS
    | dict.fromkeys(_numbered_columns("i", 20), "int")
    | dict.fromkeys(("i1", "i3", "i5", "i8", "i10", "i12", "i13", "i14"), "string")
    | {"i9": "double", "i11": "double"},
    required=(KEY, "i1", "i2", "i3"),
    period=FILE_QUARTER,
    file_prefix="cust_info_q",
    free_text=True,
    open_ended=True,
)
COHORTS = Feed(
    "cohorts",
    columns={KEY: "bigint"},
    required=(KEY,),
    period=FILE_QUARTER,
    file_prefix="cust_avli_Q",
)
QUARTER_LABELS = Feed(
    "quarter_labels",
    columns=_BASE_COLUMNS | {"label": "int"},
    required=(KEY, "label"),
    period=FILE_QUARTER,
    file_prefix="y_Q",
    file_suffix="_3.csv",
)
LATER_LABELS = replace(QUARTER_LABELS, name="later_labels")
FOLD_SCORES = Feed(
    "fold_scores",
    columns=_BASE_COLUMNS
    | {"stage": "string", "family": "string", "fold": "int", "probs": "array<double>"},
    required=(KEY, "stage", "family", "fold", "probs"),
)
ROUND_LOGS = Feed(
    "round_logs",
    columns={ROW_ID: "bigint", "run_id": "bigint", "family": "string", "iter": "int"}
    | dict.fromkeys(
        ("learn_kappa", "learn_loss", "valid_kappa", "valid_loss"), "double"
    ),
    required=("run_id", "family", "iter", "valid_kappa"),
)

MONTHLY_FEEDS = (ASSETS, DEPOSITS, BEHAVIOUR)
CUSTOMER_FEEDS = (*MONTHLY_FEEDS, MILESTONES, PROFILES, COHORTS, QUARTER_LABELS)
