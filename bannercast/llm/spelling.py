"""Group spelling variants of a word under their most frequent form.

A single edit adds at most one letter to a word's letter counts and removes at most one. Words of
each length are therefore indexed by letter counts in a k-d tree, which is range-queried by words of
the same length and words one letter longer. The top levels of each tree partition the vocabulary
into task-sized cells, and a word is shuffled only to the cells whose bounding box overlaps its
query range. Each task builds the rest of its tree locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.llm.arrays import (
    HashTable,
    distinct,
    find_sorted_matches,
    mix64,
    row_sums,
)
from bannercast.llm.groups import map_work_units
from bannercast.llm.kd_tree import LETTER_BITS, NO_LETTER, Axes, KdTree, WordBatch
from bannercast.llm.workers import Batches, chunks, map_batches, get_shuffle_partitions
from bannercast.operators.skew import splittable_join
from bannercast.storage.scratch import leaves_only_result, materialize

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# The top-level trees are fitted on a sample, which affects only how balanced the cells are.
_MAX_SAMPLE_SIZE = 1 << 19
_MAX_SAMPLED_WORD_LENGTH = 64
_SAMPLES_PER_CELL = 32
_MIN_CELL_LETTERS = 1 << 12
_SEARCH_BATCH_BYTES = 32 << 10

# A word's role in a cell: indexed entry, query in its own cell, or query from another cell.
_RESIDENT, _AT_HOME, _VISITOR = range(3)
_CELL_ASSIGNMENT_SCHEMA = "word string, n long, cell long, role int"
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(
    docs: DataFrame,
    text: str = "text",
    letters: str = LATIN_LETTERS,
    min_length: int = 1,
) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of ``letters``, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    matches = F.regexp_extract_all(text, F.lit(f"[{letters}]{{{min_length:d},}}"), 0)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def count_words(occurrences: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Return ``word, n`` for non-null, non-empty words that meet the length and count minimums."""
    # A standalone length filter would be pushed down and evaluate each occurrence's word twice.
    count_if_long = F.when(F.length("word") >= max(min_length, 1), F.col("n"))
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(count_if_long >= min_count)


@leaves_only_result
def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    cell_letters: int = 1 << 18,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` given one row per occurrence of a ``word``.

    The result has one row per word of at least ``min_length`` code points with ``n >= min_count``
    occurrences. ``n_near`` counts its neighbors: those words that differ from it by one inserted,
    deleted or substituted code point. ``form`` is the most frequent neighbor (ties broken by
    code-point order) if it is at least ``ratio`` times as frequent as the word, and null otherwise.
    ``root`` is the word reached by following ``form`` transitively.

    Null and empty words are skipped, other columns are ignored, and empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError("the ratio must exceed 1, or forms could lead in a circle")
    words = materialize(count_words(occurrences, min_length, min_count))
    neighbors = materialize(find_one_edit_pairs(words, cell_letters)).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, form, form_n)"
    )
    best_form = F.min(F.struct((-F.col("form_n")).alias("rarity"), "form"))
    forms = materialize(
        neighbors.filter(F.col("form_n") >= ratio * F.col("n"))
        .groupBy("word")
        .agg(best_form["form"].alias("form"), (-best_form["rarity"]).alias("form_n"))
    )
    return (
        words.join(neighbors.groupBy("word").count(), "word", "left")
        .join(_resolve_roots(forms), "word", "left")
        .selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "coalesce(count, 0) AS n_near",
            "form_n",
        )
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer jumping.

    Few iterations are needed: each doubles the hops covered, and each hop multiplies the count.
    """
    resolved = forms.withColumn("root", F.col("form"))
    while True:
        next_hops = resolved.selectExpr("word AS root", "root AS further")
        resolved = materialize(splittable_join(resolved, next_hops, ["root"], "left"))
        if resolved.filter("further IS NOT NULL").isEmpty():
            return resolved.drop("further")
        resolved = resolved.withColumn("root", F.coalesce("further", "root")).drop(
            "further"
        )


def find_one_edit_pairs(words: DataFrame, cell_letters: int = 1 << 18) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once.

    ``words`` must hold materialized, distinct ``word, n`` rows. A cell holds up to about
    ``cell_letters`` letters in total. Skewed cells, with far more indexed words (e.g. many
    anagrams) or far more queries, are searched block by block.
    """
    trees = words.sparkSession.sparkContext.broadcast(
        _fit_top_level_trees(words, cell_letters)
    )

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.utf8_length(batch["word"]).to_numpy()
            for length in distinct(lengths).tolist():
                yield from _route_to_cells(
                    batch.filter(lengths == length), length, trees.value
                )

    assignments = materialize(
        map_batches(words.select("word", "n"), route_batches, _CELL_ASSIGNMENT_SCHEMA)
    )
    return map_work_units(
        _build_work_units(assignments, cell_letters),
        _search_work_units,
        _PAIRS_SCHEMA,
        order=("role",),
    )


@dataclass(frozen=True)
class _TopLevelTree:
    """The top levels of the k-d tree for one word length. Each leaf is a cell."""

    axes: Axes
    tree: KdTree


def _fit_top_level_trees(
    words: DataFrame, cell_letters: int
) -> dict[int, _TopLevelTree]:
    """Fit one tree per sampled word length. An unsampled length has no tree and forms one cell."""
    n_words, n_letters = words.agg(F.count("*"), F.sum(F.length("word"))).first()
    if not n_words:
        return {}
    cell_size = min(
        cell_letters,
        max(n_letters / get_shuffle_partitions(words) / 2, _MIN_CELL_LETTERS),
    )
    fraction = min(
        1, min(_SAMPLES_PER_CELL * n_letters / cell_size, _MAX_SAMPLE_SIZE) / n_words
    )
    is_sampled = F.pmod(F.xxhash64("word"), F.lit(1 << 40)) < fraction * (1 << 40)
    sample_df = words.filter(
        is_sampled & (F.length("word") <= _MAX_SAMPLED_WORD_LENGTH)
    ).select("word")
    sample = sample_df.toArrow()["word"]
    lengths = pc.utf8_length(sample).to_numpy()
    trees = {}
    for length in distinct(lengths).tolist():
        word_batch = WordBatch(sample.filter(lengths == length))
        axes = Axes(word_batch)
        leaf_size = ceil(cell_size / length * fraction)
        trees[length] = _TopLevelTree(
            axes, KdTree(axes.vectors(word_batch), leaf_size, covers_space=True)
        )
    return trees


def _route_to_cells(
    batch: pa.RecordBatch, length: int, trees: dict[int, _TopLevelTree]
) -> Batches:
    """Assign words of one length to every cell that indexes them or that they must query.

    Between two cells of that length, only the one with the lower ID queries the other.
    """
    words = WordBatch(batch["word"])
    all_rows = np.arange(len(batch))

    def find_cells(
        word_length: int, surplus: int, deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, leaves = all_rows, np.zeros_like(all_rows)
        if top_level := trees.get(word_length):
            rows, leaves = top_level.tree.search(
                top_level.axes.vectors(words), surplus, deficit
            )
        return rows, word_length << 32 | leaves

    def build_assignments(
        role: int, rows: np.ndarray, cell_ids: np.ndarray
    ) -> pa.RecordBatch:
        roles = np.full(len(rows), role, np.int32)
        return (
            batch.take(rows)
            .append_column("cell", cell_ids)
            .append_column("role", roles)
        )

    rows, index_cells = find_cells(length, 0, 0)
    index_cells = index_cells[np.argsort(rows)]
    rows, query_cells = find_cells(length, 1, 1)
    has_higher_id = query_cells > index_cells[rows]
    yield build_assignments(_RESIDENT, all_rows, index_cells)
    yield build_assignments(_AT_HOME, all_rows, index_cells)
    yield build_assignments(_VISITOR, rows[has_higher_id], query_cells[has_higher_id])
    yield build_assignments(_VISITOR, *find_cells(length - 1, 1, 0))


def _build_work_units(assignments: DataFrame, cell_letters: int) -> DataFrame:
    """Build one work unit per (indexed block, query block) pair in each cell."""
    is_indexed = F.col("role") == _RESIDENT

    def count_blocks(name: str, indexed: bool, cells_per_block: int) -> Column:
        n_letters = F.sum(F.when(is_indexed == indexed, F.length("word")))
        return F.ceil(n_letters / (cells_per_block * cell_letters)).alias(name)

    grid_sizes = assignments.groupBy("cell").agg(
        count_blocks("rows", True, 2), count_blocks("columns", False, 4)
    )
    block = F.pmod(
        F.xxhash64("word"),
        F.when(is_indexed, F.col("rows")).otherwise(F.col("columns")),
    )
    n_replicas = F.when(is_indexed, F.col("columns")).otherwise(F.col("rows"))
    block_pair = F.when(is_indexed, F.array(block, "other")).otherwise(
        F.array("other", block)
    )
    return (
        splittable_join(assignments, materialize(grid_sizes.dropna()), ["cell"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .select(F.xxhash64("cell", block_pair).alias("unit"), "role", "word", "n")
    )


def _search_work_units(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
    roles = batch["role"].to_numpy()
    for start, end in zip(offsets, offsets[1:]):
        query_start = start + np.searchsorted(roles[start:end], _AT_HOME)
        indexed = batch[start:query_start]
        queries = batch[query_start:end]
        if len(indexed) and len(queries):
            is_local = roles[query_start:end] == _AT_HOME
            for query_rows, index_rows in _CellIndex(
                indexed["word"], queries["word"]
            ).pairs(is_local):
                sides = queries.take(query_rows), indexed.take(index_rows)
                columns = [side[name] for side in sides for name in ("word", "n")]
                yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


class _CellIndex:
    """A k-d tree over the distinct vectors of equal-length words, plus the words that query it."""

    def __init__(self, indexed_words: pa.Array, query_words: pa.Array):
        self._residents = WordBatch(indexed_words)
        self._searchers = query_words
        query_batch = WordBatch(query_words)
        self._axes = Axes(self._residents, query_batch)
        self._vectors, _ = _distinct_rows(self._axes.vectors(self._residents))
        self._tree = KdTree(self._vectors)
        self._queries, self._query_of = _distinct_rows(self._axes.vectors(query_batch))
        self._is_longer = query_batch.lengths > self._residents.lengths[0]
        terms = _terms(self._residents.letters, self._residents.places)
        hashes = row_sums(terms, self._residents.offsets, np.uint64)
        self._spellings = HashTable(hashes, np.arange(len(hashes)))

    def pairs(self, is_local: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query rows and index rows at edit distance 1. Anagrams share a tree search."""
        order = np.argsort(self._query_of)
        for is_longer in (False, True):
            rows = order[self._is_longer[order] == is_longer]
            for chunk in chunks(self._searchers.take(rows), _SEARCH_BATCH_BYTES):
                chunk_rows, rows = np.split(rows, [len(chunk)])
                query_ids = self._query_of[chunk_rows]
                query_rows, index_rows = self._search(
                    WordBatch(chunk), query_ids, is_local[chunk_rows], is_longer
                )
                yield chunk_rows[query_rows], index_rows

    def _search(
        self,
        words: WordBatch,
        query_ids: np.ndarray,
        is_local: np.ndarray,
        is_longer: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the indexed words at edit distance 1 from a chunk of query words.

        Two vectors in range determine which letter to remove and which to add, but not where, so
        the edit is tried at every position of the removed letter. This avoids a cross join of the
        anagrams that share those vectors.
        """
        unique_ids, query_ids = np.unique(query_ids, return_inverse=True)
        queries = self._queries[unique_ids]
        hit_ids, leaves = self._tree.search(
            queries, surplus=1, deficit=int(not is_longer)
        )
        query_vecs = queries[hit_ids]
        index_vecs = self._vectors[self._tree.first_vector[leaves]]
        removed = self._axes.letter_of(query_vecs & ~index_vecs)
        added = self._axes.letter_of(index_vecs & ~query_vecs)

        join_keys = query_ids[words.rows] << LETTER_BITS | words.letters
        order = np.argsort(join_keys)
        matches, counts = find_sorted_matches(
            join_keys[order], hit_ids << LETTER_BITS | removed
        )
        edit_indices = order[matches]
        added = np.repeat(added, counts)
        # Two words in the same cell find each other, so emit the pair from one side only.
        should_emit = ~is_local[words.rows[edit_indices]] | (
            words.letters[edit_indices] < added
        )
        return self._in_order(
            words, edit_indices[should_emit], added[should_emit], is_longer
        )

    def _in_order(
        self,
        words: WordBatch,
        edit_indices: np.ndarray,
        added: np.ndarray,
        is_longer: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match edited words to indexed words by hash, then verify them letter by letter."""
        index_rows = self._spellings.get(
            _edited_hashes(words, edit_indices, added, is_longer)
        )
        hits = np.flatnonzero(index_rows != HashTable.ABSENT)
        # Deduplicate: every deletion within a run of the same letter gives the same word.
        hits = hits[
            np.unique(
                words.rows[edit_indices[hits]] << 32 | index_rows[hits],
                return_index=True,
            )[1]
        ]
        edit_indices = edit_indices[hits]
        added = added[hits]
        index_rows = index_rows[hits]

        query_rows = words.rows[edit_indices]
        length = self._residents.lengths[0]
        candidates = words.letters.reshape(len(words), -1)[query_rows]
        candidates[np.arange(len(query_rows)), words.places[edit_indices]] = added
        candidates = candidates[candidates != NO_LETTER].reshape(-1, length)
        is_equal = (
            candidates == self._residents.letters.reshape(-1, length)[index_rows]
        ).all(axis=1)
        return query_rows[is_equal], index_rows[is_equal]


def _terms(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return per-letter hash terms. A word's hash is their sum, so an edit updates it in O(1)."""
    return mix64(((positions + 1) << LETTER_BITS | letters).view(np.uint64))


def _edited_hashes(
    words: WordBatch, edit_indices: np.ndarray, added: np.ndarray, is_deletion: bool
) -> np.ndarray:
    terms = _terms(words.letters, words.places)
    sums = np.cumsum(terms) - terms
    prefix_hashes = sums - sums[words.offsets[words.rows]]
    sums = np.cumsum(_terms(words.letters, words.places - is_deletion))
    suffix_hashes = sums[words.offsets[words.rows + 1] - 1] - sums
    base_hashes = (prefix_hashes + suffix_hashes)[edit_indices]
    return (
        base_hashes
        if is_deletion
        else base_hashes + _terms(added, words.places[edit_indices])
    )


def _distinct_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vectors and the index of each input vector among them."""
    order = np.lexsort(vectors.T)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return vectors[order[is_first]], inverse
