"""A Bloom filter column expression for prefiltering a large table before aggregation or shuffle.

Spark's built-in runtime filters do not trace their keys through joins or unions. This is the
pattern-blocked filter of Putze et al. (WEA 2007): one hash selects a 64-bit word, and another
selects the bit pattern to set in it, so a probe is two array lookups in generated code.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_PATTERNS = np.bitwise_or.reduce(
    1 << np.random.default_rng(0).integers(0, 64, (5, 1024))
)


def needs_shuffle(keys: DataFrame) -> bool:
    """Return whether the size estimate exceeds the broadcast threshold, so a filter is worthwhile."""
    threshold = (
        keys.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        > threshold
    )


def might_be_in(
    keys: DataFrame, columns: Sequence[str], max_words: int = 1 << 20
) -> Column:
    """Build a predicate testing ``columns`` for membership in ``keys``, with about 1% false positives.

    The keys are read eagerly and must have the same types as the probed columns. The filter uses
    two to four bytes per key, up to ``max_words`` eight-byte words, which must be a power of two.
    Beyond that limit, the false positive rate increases.
    """
    spark = keys.sparkSession
    pattern = _broadcast_lookup(spark, _PATTERNS, F.hash(*columns))
    word_hash = F.xxhash64(*columns)
    word_rows = (
        keys.groupBy(word_hash.bitwiseAND(max_words - 1))
        .agg(F.bit_or(pattern))
        .collect()
    )
    # The key count is unknown up front, so shrink the filter based on the number of populated words.
    num_words = 1 << (len(word_rows) // _KEYS_PER_WORD).bit_length()
    words = np.zeros(
        max_words if 2 * len(word_rows) > max_words else num_words, np.int64
    )
    # Flatten first: NumPy would probe each Row for attributes, raising an exception on every miss.
    indices, bits = (
        np.fromiter(chain.from_iterable(word_rows), np.int64).reshape(-1, 2).T
    )
    np.bitwise_or.at(words, indices % len(words), bits)
    return _broadcast_lookup(spark, ~words, word_hash).bitwiseAND(pattern) == 0


def _broadcast_lookup(
    spark: SparkSession, table: np.ndarray, hash_value: Column
) -> Column:
    """Index ``table`` by hash using a scalar subquery, as a literal would be printed in every plan."""
    values = " ".join(map(str, table.tolist()))
    table_df = spark.sql("VALUES (CAST(split(?, ' ') AS array<bigint>))", [values])
    return F.get(table_df.scalar(), hash_value.bitwiseAND(len(table) - 1).cast("int"))
