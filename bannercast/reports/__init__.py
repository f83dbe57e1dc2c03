"""Read-only reports on the logs and profiles.

Each report is a function that takes DataFrames, ``Sources`` or a ``ProfileRun``. A companion query
function takes ``(spark, data_dir)`` and runs the report on a directory of Parquet tables.
"""
