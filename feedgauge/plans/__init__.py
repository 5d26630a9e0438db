"""Batch jobs, organized into one package per domain.

Each job takes `(spark, data_dir)` plus keyword options and returns a DataFrame. The underlying
transformations take DataFrames, so they can be reused on logs from any source. Each package's `sql`
module contains reference DuckDB queries that the tests compare the job results against.
"""
