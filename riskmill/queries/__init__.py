"""Predefined queries and jobs over a data directory, each a function of ``(spark, data_dir)``.

They apply the operators and plans to the directory's tables with the default settings. Jobs that write
output use a new directory under ``spark.checkpoint.dir`` and return what they wrote; call the plan
directly to choose the target. Each ``_SQL`` constant is an independent DuckDB reference implementation
of the query above it, and the tests compare their results.
"""
