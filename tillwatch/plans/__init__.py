"""Predefined jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take ``output``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each module's ``*_sql`` counterpart contains
the DuckDB reference queries that the tests compare its results against.
"""
