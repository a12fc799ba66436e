"""Named queries: functions that take a SparkSession and a directory of input tables and return a DataFrame.

Queries that write data take an `output` directory and return the written data. If it is omitted, they write to a
scratch directory that exists for the lifetime of the application.
"""
