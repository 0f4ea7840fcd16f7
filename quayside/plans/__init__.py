"""Predefined jobs and reports.

A plan is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` contains one
``<table>.parquet`` per input table. It applies the library to specific tables and parameters. If a
plan can be expressed in SQL, the adjacent ``<PLAN>_SQL`` constant holds the equivalent DuckDB
query, and the tests compare the two results.
"""
