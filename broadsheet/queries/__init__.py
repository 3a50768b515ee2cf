"""Queries that apply the library to a lender's sales lead tables.

Each query takes a Spark session and the directory containing the tables; see ``lead_tables``.
Any output is written to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with equivalent DuckDB queries, where possible, which the tests use as a reference.
"""
