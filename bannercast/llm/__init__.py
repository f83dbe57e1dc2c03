"""Operators that prepare a text corpus for training language models.

Spark partitions and shuffles the rows; within each task, NumPy processes small Arrow batches.
Nothing else in bannercast depends on this package.

Unless documented otherwise, an operator returns one output row per input row, including duplicates,
with its result columns added. Input columns with the same name as a result column are overwritten,
and all others pass through unchanged. Null text is treated as an empty string, invalid UTF-8 bytes
are decoded as U+FFFD, text is never truncated, and empty input produces an empty result.
"""
