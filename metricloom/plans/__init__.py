"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query binds an operator or job to the tables in ``data_dir`` and to the dates in ``settings``.
Where a query can be expressed in SQL, the matching ``*_sql`` module holds a DuckDB reference
query, and the tests compare the two results.
"""
