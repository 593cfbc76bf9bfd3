"""Predefined queries over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write tables take
an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. The companion
``*_sql.py`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
