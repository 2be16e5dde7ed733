"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that run a job write to a new scratch directory that lasts for the lifetime of the Spark application. To keep
a job's output, call it from :mod:`spotwatt.plans` or :mod:`spotwatt.streaming` with your own output path.

A sibling module ``x_sql`` reimplements the exact queries of ``x`` in plain DuckDB SQL, as a reference for the tests.
"""
