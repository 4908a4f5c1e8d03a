"""Encode categorical values and numeric ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small static mapping, returning null if there is no exact match."""
    return F.coalesce(
        *(F.when(value == key, mapped_value) for key, mapped_value in mapping.items()),
        F.lit(None)
    )


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based index of the bucket ``(edges[i - 1], edges[i]]`` for ``value``, or null if out of range."""
    bucket = F.when(value <= edges[0], None)
    for index, upper in enumerate(edges[1:], start=1):
        bucket = bucket.when(value <= upper, index)
    return bucket


def null_unless_in(value: Column, allowed: Sequence) -> Column:
    """Return ``value`` if it is in ``allowed``, otherwise null."""
    return F.when(value.isin(*allowed), value)
