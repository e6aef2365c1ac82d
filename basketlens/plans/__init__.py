"""Named queries: functions of ``(spark, data_dir)`` that return a result with money as doubles.

The data directory holds the input tables as ``<name>.parquet``. Queries that wrap a whole job run
it with a scratch output directory and return its output.
"""
