"""Prepare text corpora, web pages, embeddings and conversations for training language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- Every input row is processed, including duplicates and rows without an id. Null text is treated as empty.
- *Reporting* operators read only the columns they name and define their own output schema. *Filtering* and
  *rewriting* operators preserve the input columns, regardless of their names.
- An empty input produces an empty result with the usual schema.
- Inputs may be read more than once. Intermediate tables are written to ``spark.checkpoint.dir``.
"""
