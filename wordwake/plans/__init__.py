"""Predefined queries over a dataset folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant in DuckDB's dialect.
It is an independent reference implementation that the tests compare the query against.
"""
