"""Job and report entry points, run on a warehouse directory as ``query(spark, data_dir)``.

Jobs write their output to a new directory under ``spark.checkpoint.dir``, then read it back and
return it. Queries that can be expressed in SQL are paired with a DuckDB statement, which the
tests use as an independent reference implementation.
"""
