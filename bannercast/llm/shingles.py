"""Word shingling and exact Jaccard similarity within candidate groups of any size."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.llm.arrays import (
    distinct,
    run_start_mask,
    hash_windows,
    lengths_to_offsets,
    row_numbers,
    to_lists,
)
from bannercast.llm.groups import UnionFind, map_work_units
from bannercast.llm.text import hash_whitespace_tokens
from bannercast.llm.workers import (
    Batches,
    chunks,
    to_struct_array,
    with_computed_fields,
)
from bannercast.operators.skew import splittable_join
from bannercast.storage.scratch import materialize

# Target text bytes per block. Short texts count as a minimum size to limit the rows per block.
_BLOCK_BYTES = 6 << 20
_LEAST_TEXT_BYTES = 4 << 10
_ANCHORS = 8
_MATRIX_CELLS = 1 << 20


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes.

    A text with fewer than ``words`` words is treated as a single shingle.
    """
    for chunk in chunks(texts):
        hashes, offsets = hash_whitespace_tokens(chunk)
        shingles = hash_windows(hashes, words)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            if end - start >= words:
                yield distinct(shingles[start : end - words + 1])
            else:
                yield hash_windows(hashes[start:end], max(end - start, 1))


def verify_candidate_groups(
    members: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return id pairs that span the connected components of near duplicates within each group.

    ``members`` must be materialized and have the columns ``group, id, text``.

    Groups are split into task-sized blocks. A few anchor texts are replicated to every block, so
    even a huge group of near duplicates collapses into one component, its core, in linear time.
    Further edges within the core are redundant. Non-core texts are compared across blocks only if
    they share enough shingles with other components, which excludes pages sharing only a template.
    """
    components = materialize(
        _compare(_build_anchored_blocks(members), words, threshold)
    )
    if not (split_group_components := components.filter("is_split")).isEmpty():
        candidates = _prune_candidates(
            _with_cores(members, split_group_components), words, threshold
        )
        components = components.union(
            _compare(_build_block_pairs(candidates), words, threshold)
        )
    return components.filter("id <> component").select("id", "component")


def _block_count(rows: Column) -> Column:
    size = F.greatest(F.octet_length("text"), F.lit(_LEAST_TEXT_BYTES))
    return F.ceil(F.sum(F.when(rows, size).otherwise(0)) / _BLOCK_BYTES)


def _build_anchored_blocks(members: DataFrame) -> DataFrame:
    anchor_bucket = F.pmod(F.hash("id"), F.lit(_ANCHORS))
    groups = members.groupBy("group").agg(
        _block_count(F.lit(True)).alias("blocks"),
        F.array(
            *(F.min(F.when(anchor_bucket == n, F.col("id"))) for n in range(_ANCHORS))
        ).alias("anchors"),
    )
    block_ids = F.when(
        F.array_contains("anchors", F.col("id")), F.expr("sequence(0, blocks - 1)")
    )
    block_ids = block_ids.otherwise(F.array(F.pmod(F.xxhash64("id", "text"), "blocks")))
    return (
        splittable_join(members, groups, ["group"])
        .withColumn("block", F.explode(block_ids))
        .withColumn("unit", F.xxhash64("group", "block"))
        .selectExpr("unit", "group", "id", "blocks > 1 AS is_split", "text")
    )


def _with_cores(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component groups, adding ``component`` and ``in_core``."""
    component_sizes = components.groupBy("group", "component").count()
    largest_component = F.max(F.struct("count", "component"))["component"]
    cores = component_sizes.groupBy("group").agg(
        largest_component.alias("core"), F.count("*").alias("components")
    )
    membership = (
        splittable_join(components, cores.filter("components > 1"), ["group"])
        .groupBy("group", "id", "core")
        .agg(
            F.expr("bool_or(component = core) AS in_core"),
            F.min("component").alias("least"),
        )
        .selectExpr("group", "id", "in_core", "if(in_core, core, least) AS component")
    )
    return materialize(members.join(membership, ["group", "id"]))


def _prune_candidates(rows: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Drop non-core texts that cannot reach the Jaccard threshold with any other component.

    The intersection is at most the number of shingles a text shares with all other components
    combined, and any match is at least as large as the smallest set containing one of them.
    """

    def compute_shingles(texts: pa.Array) -> pa.StructArray:
        sets = list(shingle_sets(texts, words))
        offsets = lengths_to_offsets(list(map(len, sets)))
        return to_struct_array(
            shingles=to_lists(np.concatenate(sets).view(np.int64), offsets)
        )

    if rows.isEmpty():
        return rows
    rows = rows.withColumn("row", F.xxhash64("id", "text"))
    exploded_shingles = with_computed_fields(
        rows, compute_shingles, F.col("text"), "shingles array<long>"
    ).withColumns(
        {"size": F.size("shingles").cast("long"), "shingle": F.explode("shingles")}
    )
    shared_shingles = materialize(
        exploded_shingles.groupBy("group", "shingle")
        .agg(
            F.min("size").alias("smallest"),
            F.expr("min(component) < max(component) AS spans"),
        )
        .filter("spans")
    )
    union_size = F.col("size") + F.greatest("smallest", "common") - F.col("common")
    candidates = (
        splittable_join(
            exploded_shingles.filter("NOT in_core"),
            shared_shingles,
            ["group", "shingle"],
        )
        .groupBy("group", "row", "size")
        .agg(F.count("*").alias("common"), F.min("smallest").alias("smallest"))
        .filter(
            F.col("common") * threshold.denominator >= union_size * threshold.numerator
        )
    )
    non_core_candidates = rows.filter("NOT in_core").join(
        materialize(candidates), ["group", "row"], "left_semi"
    )
    return rows.filter("in_core").unionByName(non_core_candidates)


def _build_block_pairs(rows: DataFrame) -> DataFrame:
    """Build a work unit for each pair of blocks in a group, skipping core-to-core pairs."""
    block_counts = rows.groupBy("group").agg(
        _block_count(~F.col("in_core")).alias("loose"),
        _block_count(F.col("in_core")).alias("core"),
    )
    row_hash = "xxhash64(id, text)"
    return (
        splittable_join(rows, block_counts.filter("loose > 0"), ["group"])
        .withColumn(
            "own",
            F.expr(
                f"if(in_core, loose + pmod({row_hash}, core), pmod({row_hash}, loose))"
            ),
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, loose + if(in_core, 0, core) - 1))")
        )
        .withColumn(
            "unit", F.expr("xxhash64(group, least(own, other), greatest(own, other))")
        )
        .selectExpr("unit", "group", "id", "true AS is_split", "text")
    )


def _compare(units: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Label each row with the smallest id in its connected component within its work unit."""

    def label_components(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
        sets = list(shingle_sets(batch["text"], words))
        roots = [
            start + _find_components(sets[start:end], threshold)
            for start, end in zip(offsets, offsets[1:])
        ]
        components = batch["id"].take(np.concatenate(roots))
        yield batch.select(["group", "id", "is_split"]).append_column(
            "component", components
        )

    schema = "group long, id long, is_split boolean, component long"
    return map_work_units(units, label_components, schema, order=("id",))


def _find_components(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return, for each set, the index of the first set in its connected component.

    Pairwise intersection sizes come from multiplying the incidence matrix of sets and shared
    shingles by its transpose.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = row_numbers(lengths_to_offsets(sizes))[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)

    intersection_matrix = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        np.add(
            intersection_matrix,
            incidence @ incidence.T,
            out=intersection_matrix,
            casting="unsafe",
        )

    components = UnionFind(len(sets))
    for start in range(0, len(sets), chunk_size):
        intersection_sizes = intersection_matrix[start : start + chunk_size].astype(
            np.int64
        )
        union_sizes = (
            sizes[start : start + chunk_size, None] + sizes - intersection_sizes
        )
        left_idx, right_idx = np.nonzero(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        components.union(start + left_idx, right_idx)
    return components.roots
