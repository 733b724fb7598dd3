"""Predefined queries over a data folder.

A query is a function ``(spark, data_dir) -> DataFrame``. The folder holds the input tables as
``<table>.parquet``. Queries that run a job write its output to scratch space, which lasts as long
as the Spark application; call the job in `fieldtrail.plans` or `fieldtrail.streaming` directly to
persist the output.

Most queries have an accompanying ``.sql`` file with the equivalent DuckDB query.
"""
