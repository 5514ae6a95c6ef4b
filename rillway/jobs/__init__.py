"""End-to-end jobs, with one package per domain.

Each package has a ``queries`` module that runs its jobs on a directory of Parquet tables. Each query is paired
with an equivalent DuckDB statement, which the tests use as the reference.
"""
