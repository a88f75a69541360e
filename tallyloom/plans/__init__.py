"""Predefined queries over a data directory of named Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. If the result can be expressed in SQL,
a constant named after the query holds the equivalent DuckDB statement, and the tests compare the
two results.
"""
