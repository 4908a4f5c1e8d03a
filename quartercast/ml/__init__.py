"""``pyspark.ml`` estimators for the two-level ensemble.

All estimators use the column names defined in :mod:`quartercast.ml.columns`.
"""
