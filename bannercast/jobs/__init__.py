"""Batch jobs that write tables.

Functions that take ``(spark, data_dir)`` run a job end to end and return its stored output. If
``output_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
