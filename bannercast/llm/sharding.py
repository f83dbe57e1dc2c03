"""Shards of equal bytes, by the histogram sort of Kalé and Krishnan (ICPP 1993).

Every row has a position: a sort key, and its id to part equal keys. A round counts the exact bytes
and rows between some probes, and the next round probes only the bins in which a wanted boundary is
still too far from both edges. The rounds read a table of three numbers a row. The documents
themselves are exchanged once, when all splitters are known. Only built-in functions are used.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.windows import partition_by
from bannercast.llm.workers import get_shuffle_partitions, temp_column_name
from bannercast.storage.scratch import materialize, scratch_scope

# These bound what the driver holds: a few probes for each part, whatever the size of the table.
_MAX_PARTS = 1 << 16
_PROBES_PER_ROUND = 1 << 12
_LEAST_PROBES_PER_BIN = 4
# Parts only spread a shard over tasks and files, so their sizes may be rough.
_PART_TOLERANCE = 0.25

_HALF = 1 << 63
_POSITIONS = 1 << 128


class Splitter(NamedTuple):
    """A position, as a 128-bit number, with the exact rows and bytes below it."""

    rows: int
    size: int
    position: int


class _Bin(NamedTuple):
    start: Splitter
    end: Splitter


def assign_shards(
    docs: DataFrame,
    shards: int,
    text: str = "text",
    key: Column | None = None,
    tolerance: float = 0.001,
    part_bytes: int = 128 << 20,
) -> DataFrame:
    """Add ``size``, the ``shard`` from 0, and the ``slot`` in that shard, gapless from 0.

    A row's size is the UTF-8 bytes of its text plus one for a separator, so a null or empty text
    has size 1. Rows are ordered by the integer ``key`` and then by ``doc_id``, nulls first. The
    default key is a hash of the text, which shuffles the corpus and makes equal texts neighbours.

    Each boundary lies within ``tolerance`` of a shard's bytes from its ideal place or, where one
    text is too long for that, at the nearer end of that text. Equal keys are parted only if the
    tolerance demands it, and rows that also have the same id never are. With too few rows, some
    shards stay empty.

    A shard is sorted in parts of about ``part_bytes``, each a partition of the result.
    """
    if shards < 1 or not 0 <= tolerance < 0.5:
        raise ValueError("there must be a shard, and the tolerance must be in [0, 0.5)")
    high, low, part = (temp_column_name() for _ in range(3))
    rows = docs.withColumns(
        {
            high: _nulls_first(F.xxhash64(text) if key is None else key),
            low: _nulls_first(F.col("doc_id")),
            "size": F.zeroifnull(F.octet_length(text)).cast("long") + 1,
        }
    )
    with scratch_scope(docs.sparkSession):
        positions = materialize(
            rows.select(high, low, "size").toDF("key", "tie", "size")
        )
        shard_starts, parts = _plan_shards(positions, shards, tolerance, part_bytes)

    first_rows = [start.rows for start in shard_starts]
    shard_of = [bisect_right(first_rows, start.rows) - 1 for start in parts]
    first_slots = (
        start.rows - first_rows[shard] for start, shard in zip(parts, shard_of)
    )
    place = F.row_number().over(partition_by(part).orderBy(high, low)) - 1
    return (
        rows.withColumn(
            part, _find_bin_index([start.position for start in parts[1:]], high, low)
        )
        .repartitionById(len(parts), part)
        .withColumn("slot", F.get(_array_literal(first_slots), F.col(part)) + place)
        .withColumn("shard", F.get(_array_literal(shard_of), F.col(part)).cast("int"))
        .drop(high, low, part)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of ``assign_shards`` to a new folder, and read it from there.

    Each shard is a folder ``shard=<n>``. Its files, taken by name, hold its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _plan_shards(
    positions: DataFrame, shards: int, tolerance: float, part_bytes: int
) -> tuple[list[Splitter], list[Splitter]]:
    """Where each shard starts, and where each part with any rows does."""
    origin = Splitter(0, 0, 0)
    if not (everything := _histogram(positions, [])):
        return [origin], [origin]
    total = everything[0].end
    wanted = max(total.size / part_bytes, get_shuffle_partitions(positions))
    per_shard = ceil(min(wanted, _MAX_PARTS) / shards)
    part_size = total.size / (shards * per_shard)
    slack = {
        number
        * part_size: part_size
        * (_PART_TOLERANCE if number % per_shard else tolerance * per_shard)
        for number in range(1, shards * per_shard)
    }
    starts = [origin, *_refine_splitters(positions, everything, slack)]
    distinct = {start.rows: start for start in starts if start.rows < total.rows}
    return sorted(starts[::per_shard]), sorted(distinct.values())


def _refine_splitters(
    positions: DataFrame, bins: list[_Bin], slack: dict[float, float]
) -> list[Splitter]:
    """For each number of bytes, a splitter within its slack, or else the nearest that exists."""
    found: dict[float, Splitter] = {}
    while True:
        too_coarse = set()
        starts = [each.start.size for each in bins]
        for target in slack.keys() - found.keys():
            around = bins[bisect_right(starts, target) - 1]
            error, nearer = min((abs(edge.size - target), edge) for edge in around)
            if (
                error <= slack[target]
                or around.end.position - around.start.position == 1
            ):
                found[target] = nearer
            else:
                too_coarse.add(around)
        if not too_coarse:
            return [found[target] for target in slack]
        bins = _histogram(positions, _choose_probes(too_coarse))


def _choose_probes(bins: set[_Bin]) -> list[int]:
    steps = max(_PROBES_PER_ROUND // len(bins), _LEAST_PROBES_PER_BIN)
    probes = {
        start.position + (end.position - start.position) * step // steps
        for start, end in bins
        for step in range(steps + 1)
    }
    return sorted(probes - {_POSITIONS})


def _histogram(positions: DataFrame, probes: Sequence[int]) -> list[_Bin]:
    """The bins between the probes that have rows, each shrunk to the span of those rows.

    Shrinking skips the empty stretches of the key space, so a hot key costs only a round or two.
    """
    extremes = (
        extreme(column) for extreme in (F.min, F.max) for column in ("key", "tie")
    )
    counted = positions.groupBy(_find_bin_index(probes, "key", "tie").alias("bin")).agg(
        F.count("*"), F.sum("size"), *extremes
    )
    edges = [0, *probes, _POSITIONS]
    bins = []
    end = Splitter(0, 0, 0)
    for number, rows, size, *span in sorted(counted.collect()):
        start = end._replace(position=max(_pack_position(*span[:2]), edges[number]))
        beyond = min(_pack_position(*span[2:]) + 1, edges[number + 1])
        end = Splitter(start.rows + rows, start.size + size, beyond)
        bins.append(_Bin(start, end))
    return bins


def _find_bin_index(boundaries: Sequence[int], key: str, tie: str) -> Column:
    """How many of the sorted boundaries lie at or below a row's position, by binary search."""
    if not boundaries:
        return F.lit(0)
    keys = _array_literal((position >> 64) - _HALF for position in boundaries)
    ties = _array_literal(position % (1 << 64) - _HALF for position in boundaries)

    def advance(passed: Column, step: Column) -> Column:
        at_key, at_tie = (F.get(half, passed + step - 1) for half in (keys, ties))
        is_passed = (at_key < F.col(key)) | (
            (at_key == F.col(key)) & (at_tie <= F.col(tie))
        )
        return F.when(is_passed, passed + step).otherwise(passed)

    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _pack_position(key: int, tie: int) -> int:
    return (key + _HALF) << 64 | (tie + _HALF)


def _nulls_first(number: Column) -> Column:
    return F.coalesce(number.cast("long"), F.lit(-_HALF))


def _array_literal(numbers: Iterable[int]) -> Column:
    """An array that reaches the JVM as one literal, however long it is."""
    return F.split(F.lit(" ".join(map(str, numbers))), " ").cast("array<long>")
