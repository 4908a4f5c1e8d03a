"""The bank's batch jobs and reports, composed from sources, operators and models.

A module ``x`` may have a companion ``x_sql`` that defines the same results in plain DuckDB SQL. No job runs that
SQL: it is an independent reference implementation that the tests compare the Spark code against.
"""
