"""Pairwise Pearson correlations between nullable columns.

MLlib's correlation matrix does not support pairwise deletion of nulls, and 6,000 separate ``corr`` aggregates are
too many for one query plan. Instead, each task reduces its rows to a few moments per column pair, and Spark merges
them. Shuffle size depends on the number of columns, not rows. Moments are centered on each pair's own means to
avoid losing precision on small differences between large balances.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.matrices import to_matrix
from quartercast.operators.profiling import to_double_array, column_name_at

_PER_SIDE_STATS = ("mean", "squares", "low", "high")
_PAIR_SCHEMA = "a int, b int, n double, products double, " + ", ".join(
    f"{name}_{side} double" for name in _PER_SIDE_STATS for side in "ab"
)


class _Moments(NamedTuple):
    """Pairwise moments. Entry ``[i, j]`` describes column ``i`` over the rows where column ``j`` is also non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    columns = np.ascontiguousarray(to_matrix(batch.column(0)).T)
    not_null = ~np.isnan(columns)
    shape = (len(columns), len(columns))
    # Related features tend to be null on the same rows, so columns with the same null mask are processed together.
    columns_by_mask = defaultdict(list)
    for column, mask in enumerate(not_null):
        columns_by_mask[mask.tobytes()].append(column)

    moments = _Moments(*np.zeros((4, *shape)), *np.full((2, *shape), np.nan))
    for left, right in combinations_with_replacement(columns_by_mask.values(), 2):
        complete_rows = np.flatnonzero(not_null[left[0]] & not_null[right[0]])
        if not len(complete_rows):
            continue
        centered = []
        for group, other_group in ((left, right), (right, left)):
            values = columns[group].take(complete_rows, axis=1)
            cells = np.ix_(group, other_group)
            mean = values.mean(axis=1, keepdims=True)
            centered.append(values - mean)
            moments.n[cells], moments.mean[cells] = len(complete_rows), mean
            moments.squares[cells] = np.square(centered[-1]).sum(axis=1, keepdims=True)
            moments.low[cells] = values.min(axis=1, keepdims=True)
            moments.high[cells] = values.max(axis=1, keepdims=True)
        products = centered[0] @ centered[1].T
        moments.products[np.ix_(left, right)], moments.products[np.ix_(right, left)] = (
            products,
            products.T,
        )
    return moments


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    n = first.n + second.n
    delta = second.mean - first.mean
    weight = second.n / np.maximum(n, 1)
    return _Moments(
        n,
        first.mean + delta * weight,
        first.squares + second.squares + delta * delta * first.n * weight,
        first.products + second.products + delta * delta.T * first.n * weight,
        np.fmin(first.low, second.low),
        np.fmax(first.high, second.high),
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_moments = (_batch_moments(batch) for batch in batches if batch.num_rows)
    first = next(batch_moments, None)
    if first is None:
        return
    moments = reduce(_merge_moments, batch_moments, first)
    a, b = (index.astype(np.int32) for index in np.nonzero(np.triu(moments.n, 1)))
    pair_stats = {
        "a": a,
        "b": b,
        "n": moments.n[a, b],
        "products": moments.products[a, b],
    }
    for name in _PER_SIDE_STATS:
        pair_stats |= {
            f"{name}_a": getattr(moments, name)[a, b],
            f"{name}_b": getattr(moments, name)[b, a],
        }
    yield pa.record_batch(pair_stats)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``n`` and ``correlation`` over the rows where both columns are non-null.

    ``feature_a`` is the name that sorts first. Pairs in which either column is constant are excluded.
    """
    columns = sorted(columns)
    moments_df = df.select(to_double_array(columns).alias("values")).mapInArrow(
        _partition_moments, _PAIR_SCHEMA
    )
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    mean_deltas = {
        f"gap_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }
    pooled_df = (
        moments_df.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("bigint").alias("n"),
            F.expr("sum(products + n * gap_a * gap_b) AS products"),
            F.expr(
                "sqrt(sum(squares_a + n * gap_a * gap_a) * sum(squares_b + n * gap_b * gap_b)) AS spread"
            ),
            F.expr(
                "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"
            ),
        )
    )
    correlation = F.try_divide("products", "spread")
    return pooled_df.filter("both_vary").select(
        column_name_at(columns, "a").alias("feature_a"),
        column_name_at(columns, "b").alias("feature_b"),
        "n",
        F.when(F.abs(correlation) > 1, F.signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )
