"""A small synthetic bank dataset in which every kind of feed data quality issue occurs frequently.

A third of the rows belong to one customer. The data has null keys, duplicate and corrected rows, null or NaN
measures, and deliberately malformed date strings. No cohort member has a December deposit row, so that feed's
latest month differs from the others'.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quartercast.sources import feeds

NAN = float("nan")
CUSTOMERS = [-3, 0, *range(1, 70), 2**62]
POOLED_CUSTOMER, OUTSIDER = 7, 999
FILE_NUMBERS = {
    feeds.FILE_MONTH: [7, 8, 9, 10, 11, 12, 1, 2, 3],
    feeds.FILE_QUARTER: [3, 4, 1],
}

DATE_TEXTS = [
    *(
        "2015-03-27 23:59:59",
        "2015-03-28",
        "2015/3/28 00:00:01",
        "2018-11-04 00:30:00",
        "2019/9/30 18:00:00",
    ),
    *(
        "2019-10-1",
        "2019-12-31 18:00:00",
        "2020-01-01",
        "2020-01-01 00:00:01",
        "2020-2-29",
        "2020/04/01",
    ),
    *(
        "1970-01-01",
        "2099-12-31",
        "",
        None,
        "N/A",
        "0000-00-00",
        "2019-02-30",
        " 2019-05-05",
        "2019-05-05\n",
    ),
    *(
        "2019-05/05",
        "2019-05-05 24:00:00",
        "2019-05-05 7:00:00",
        "2019-05-05T07:00:00",
        "19-05-05",
        "待补",
    ),
]
FREE_TEXTS = [
    None,
    "",
    " padded ",
    'say "no", twice',
    "back\\",
    "a\nb",
    "a\r\nb",
    "\t",
    "#1",
    "NULL",
    "备注，",
]
PROBABILITY_LISTS = [
    *(
        [0.5, 0.25, 0.25],
        [0.125, 0.75, 0.125],
        [0.25, 0.125, 0.625],
        [0.375, 0.375, 0.25],
        [0.0, 0.5, 0.5],
    )
    * 3,
    *(
        [1.0, 0.0, 0.0],
        [0.5, 0.5, 0.5],
        None,
        [],
        [0.5, 0.5],
        [0.25] * 4,
        [20.0, 30.0, 50.0],
    ),
    *([0.5, None, 0.5], [NAN, 0.5, 0.5], [-0.25, 0.5, 0.75]),
]
VALUES_BY_COLUMN = {
    "i1": ["男性", "女性", "男性", "女性", " 男性", "女性\u3000", "", None],
    "i2": [-1, 0, 1, 17, 18, 29, 30, 39, 40, 49, 50, 59, 60, 100, 101, None],
    "i3": ["普通客户", "黄金", "白金", "钻石", "黃金", "gold", "", None],
    "i14": FREE_TEXTS,
    "label": [-1, -1, 0, 0, 1, 1, 1, 1, 9, None],
    "stage": ["oof", "oof", "test", "test", "Test"],
    "family": ["a", "a", "b", "b", "B"],
    "fold": [0, 1, 2, 3, 4],
    "valid_kappa": [0.25, 0.25, 0.375, 0.5, NAN, None],
}
VALUES_BY_TYPE = {
    "double": [0.0] * 12 + [0.25, 10.0, -10.0, 1234.5, 250.75, 3e6] * 3 + [NAN, None],
    "bigint": [0, 0, 1, 2, 7, 40, None],
    "int": [0, 1, None],
    "string": DATE_TEXTS,
    "array<double>": PROBABILITY_LISTS,
}
ARROW_TYPES = {
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(feed: feeds.Feed, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the feed's landed schema, filling missing columns with null."""
    fields = (field.split(" ") for field in feed.landed_schema.split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in fields})
    )


def _generate_rows(feed: feeds.Feed, rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(
        range(10**6), 700 if feed.period == feeds.FILE_QUARTER else 1500
    ):
        row = {
            name: rng.choice(VALUES_BY_COLUMN.get(name, VALUES_BY_TYPE[dtype]))
            for name, dtype in feed.columns.items()
        }
        row["row_id"] = row_id
        row["cust_no"] = (
            POOLED_CUSTOMER
            if rng.random() < 1 / 3
            else rng.choice([*CUSTOMERS, None, None])
        )
        row["received_at"] = datetime(2019, 8, 1) + timedelta(
            hours=12 * rng.randrange(600)
        )
        if feed.period:
            row[feed.period] = rng.choice(FILE_NUMBERS[feed.period])
        if feed is feeds.DEPOSITS and row["file_month"] == 12:
            row["cust_no"] = OUTSIDER
        if feed is feeds.ROUND_LOGS:
            row["run_id"] = rng.randrange(60)
            row["iter"] = rng.randrange(5 * row["run_id"] + 1)
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _generate_orders(rng: random.Random) -> pa.Table:
    order_dates = [
        None,
        *(datetime(year, month, 1) for year in range(1995, 2002) for month in (1, 12)),
    ]
    return pa.Table.from_pylist(
        [
            {
                "o_orderkey": key,
                "o_custkey": rng.choice([*CUSTOMERS, None]),
                "o_totalprice": rng.choice([10.25, 99.5, 0.1, NAN, None]),
                "o_orderdate": rng.choice(order_dates),
            }
            for key in range(500)
        ]
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write every feed and the ``orders`` table as Parquet, and return the output directory."""
    rng = random.Random(seed)
    for feed in (*feeds.CUSTOMER_FEEDS, feeds.FOLD_SCORES, feeds.ROUND_LOGS):
        pq.write_table(
            arrow_table(feed, _generate_rows(feed, rng)),
            output_dir / f"{feed.name}.parquet",
        )
    pq.write_table(_generate_orders(rng), output_dir / "orders.parquet")
    return str(output_dir)
