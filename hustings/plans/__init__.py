"""Runnable jobs.

Each job takes a session and the folder holding the input tables (one
Parquet dataset per table, named after the table) plus its own parameters,
and returns the result DataFrame. Jobs that write tables or run streams take
their output folders as arguments and default to fresh folders under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).

Checking SQL (DuckDB dialect, tables registered as views under their names)
sits beside the jobs it states, as ``*_SQL`` constants, and is used by the
tests as an independent statement of each result.
"""
