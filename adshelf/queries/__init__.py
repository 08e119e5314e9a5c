"""Query entry points for every job. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

``sf_dir`` is a directory with one Parquet table per input (see ``dataset``) and is never modified. Jobs that write use
a new scratch directory and read their output back, so each query is also an end-to-end example of its job.

The ``*_SQL`` constants are DuckDB reference queries that the tests compare with the Spark results.
"""
