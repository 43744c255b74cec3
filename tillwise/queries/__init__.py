"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in plain SQL have a
matching ``*_SQL`` constant in DuckDB's dialect, and the tests compare the two results.
"""
