"""Predefined queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

A plan only handles orchestration: it reads the directory's tables (replaying them as topics for streaming
jobs), runs operators or jobs, and returns the result. Jobs write to a new directory
under ``spark.checkpoint.dir``, so the data directory is never modified.

Each plan module has a matching ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
