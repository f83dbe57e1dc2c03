"""Helpers for handling data skew, where one key or one file holds a large share of the rows.

Use ``splittable_join`` for keys that repeat on one side, and ``fan_out_join`` for keys that repeat
on both. Both return the same rows as a plain join, and their plans do not depend on the data size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of salt buckets per key.
_MAX_SALTS = 4096


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition rows evenly, since one split of highly compressed text can take minutes to parse."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def splittable_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split skewed partitions.

    AQE uses the measured size of each partition, so it handles any number of hot keys, including
    the null key, and can split even identical rows.

    Spark splits a partition only if both sides come directly from a shuffle and no downstream step
    relies on the partitioning. An adjacent aggregation or window on the same keys prevents this.
    Adding a hash of the keys as an extra join key gives the join a partitioning of its own.
    """
    left, right = (side.withColumn("_hash", F.hash(*keys)) for side in (rows, lookup))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def fan_out_join(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], salts: int = 32
) -> DataFrame:
    """Perform a salted many-to-many join that distributes each key's output across tasks.

    AQE only considers input size, so it cannot detect skew caused by join fan-out. Instead, ``rows``
    is salted by row hash, and ``small_df``, the much smaller side, is replicated for every salt.
    """
    # The optimizer's size estimate ignores the replication, so it might otherwise broadcast this side.
    replicated = _replicate_per_salt(small_df, F.lit(salts)).hint("merge")
    return _add_salt(rows, salts).join(replicated, ["_salt", *keys]).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Keys must not be null.

    A window would process a whole group in one task. Instead, rows are salted by row hash, and each
    group's aggregates are replicated only for the salts present in that group.
    """
    salted = _add_salt(rows, _MAX_SALTS)
    aggregated = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    replicated = aggregated.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"]).select(*rows.columns, *aggregates)


def _add_salt(rows: DataFrame, salts: int) -> DataFrame:
    """Add a deterministic salt from each row's values, so task retries partition it the same way."""
    return rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), F.lit(salts)))


def _replicate_per_salt(rows: DataFrame, salts: Column) -> DataFrame:
    return rows.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
