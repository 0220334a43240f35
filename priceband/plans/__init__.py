"""Batch jobs over a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB SQL queries, used as reference implementations in tests.
"""
