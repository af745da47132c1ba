"""Batch jobs for the price analysis. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory of Parquet tables or ``catalog:<database>``. A module's ``_sql`` counterpart
holds the DuckDB reference queries that the tests compare its results against.
"""
