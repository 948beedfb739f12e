"""Predefined jobs for a retail bank's data feeds, each a function of (spark, data_dir).

`data_dir` contains the input tables as NAME.parquet; JOBS.md lists them. Jobs that write data use
a new warehouse under `spark.checkpoint.dir`. If a job can be expressed in SQL, the equivalent
DuckDB query follows it as a constant, and the tests compare the two results.
"""
