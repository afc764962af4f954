"""Predefined queries. Each takes ``(spark, data_dir)``, reads shop tables from ``data_dir`` and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Most modules have a companion ``_sql``
module with equivalent DuckDB SQL queries, which the tests use as a reference.
"""
