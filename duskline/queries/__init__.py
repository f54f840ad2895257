"""Predefined queries over a directory of the standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write tables accept an
``output_dir``, which defaults to a new directory under the session's shared directory.

The ``*_sql`` modules hold equivalent DuckDB queries where SQL can express them, and the tests compare the results.
"""
