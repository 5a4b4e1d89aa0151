"""Entry points for all jobs and reports, run against a directory of input tables.

A query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that publish tables
also accept a `store_dir`, which defaults to a temporary directory that lasts for the lifetime of
the application. Each module has a matching `*_sql` module with equivalent DuckDB SQL, which the
tests use as a reference.
"""
