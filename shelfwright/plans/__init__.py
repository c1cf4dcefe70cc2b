"""Batch jobs: each reads a data directory, runs operators, writes its output and returns a DataFrame.

Jobs take ``(spark, data_dir)``. Those that write output also take ``work_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. The data directory is never modified. The ``*_sql`` modules
define equivalent DuckDB reference queries, and the tests compare each job against its query.
"""
