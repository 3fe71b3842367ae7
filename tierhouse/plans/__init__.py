"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each runs a job or report against a data directory containing one ``<table>.parquet`` per table.
Jobs write to a new scratch lakehouse and return the written data; the data directory is never
modified. Each companion ``*_sql`` module provides equivalent DuckDB SQL as a reference for tests.
"""
