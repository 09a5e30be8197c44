"""Predefined queries that run each job against a directory of Parquet tables.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that publish
output write to a new scratch directory. Where a result can be expressed in SQL, an equivalent
DuckDB statement is defined next to the query, and the tests compare the two.
"""
