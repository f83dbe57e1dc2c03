"""Tables updated incrementally by Structured Streaming as log files arrive.

Rows can arrive weeks late and must still be counted, so a watermark can never safely evict state.
Each micro-batch accesses only the state it affects: its keys in Spark's state store, or its
partitions in a table. See ``streaming.job`` for how exactly-once processing is guaranteed.

Functions that take ``(spark, data_dir)`` replay the stored logs through a job and return its table.
"""
