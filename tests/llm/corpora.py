"""Helpers for building small test corpora. All texts are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row key node root count score size number taken epoch spans found digest label leads listed_key a.b".split()


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame from tuples, or from plain texts using their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS``, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random alphabetic words."""
    numeric_text = " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))
    return numeric_text.translate(str.maketrans("0123456789", "aeioulmnrs"))


def to_multiset(rows) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def connected_component_ids(ids: list, edges) -> list:
    """Return the smallest ID (nulls last) in each node's connected component. Edges are index pairs into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
