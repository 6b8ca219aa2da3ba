"""Predefined queries and jobs over a directory that contains each source as ``<name>.parquet``.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write output use
a new warehouse under ``spark.checkpoint.dir`` and never modify the input directory. Where a query
can be expressed in plain SQL, the matching ``*_sql`` module has a DuckDB version as a cross-check.
"""
