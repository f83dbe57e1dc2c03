"""Detect training documents that leak benchmark items.

Items are indexed with BM25 over word n-grams, since single words match by chance. Each passage of
each document queries the index, and each candidate item is then verified by measuring how much of
its question and answer appears in the document.
"""

from collections import defaultdict
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannercast.llm.arrays import (
    HashTable,
    distinct,
    find_sorted_matches,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    to_lists,
)
from bannercast.llm.groups import content_key
from bannercast.llm.text import hash_alphanumeric_tokens
from bannercast.llm.wand import CollectionStats, InvertedIndex, bm25_weights
from bannercast.llm.workers import (
    map_chunks,
    to_struct_array,
    temp_column_name,
    sanitize_text,
    with_computed_fields,
)
from bannercast.operators.combine import union_all
from bannercast.storage.scratch import materialize, scratch_scope

_EVIDENCE_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "shares_run": pa.bool_(),
    }
)
_MATCHES_TYPE_TEMPLATE = (
    "array<struct<item_id: {}, score: double, question_overlap: double, answer_overlap: double, "
    "shares_run: boolean>>"
)

_ItemParts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for detecting a leak. Words are case-insensitive alphanumeric tokens.

    A document leaks an item if it contains ``run_words`` consecutive words of the question or
    answer, or if shared n-grams of size ``gram_words`` cover ``min_overlap`` of both the question
    and the answer (if any). A part shorter than ``gram_words`` must match in full, near the other
    part. Items shorter than ``min_item_words`` are skipped because they could match by chance.

    An item's retrieval threshold is ``min_score_share`` times a lower bound on the score of a
    leak's best passage. Passages overlap enough that every run fits in one, so no leak is missed,
    regardless of where its fragments appear.
    """

    run_words: int = 13
    gram_words: int = 4
    min_overlap: float = 0.7
    min_item_words: int = 5
    min_score_share: float = 0.9
    passage_words: int = 40
    passage_step: int = 26

    def __post_init__(self):
        if not 0 < self.passage_step <= self.passage_words - self.run_words + 1:
            raise ValueError(
                "passages must overlap so that each run lies wholly in one"
            )

    def gram_width(self, parts: _ItemParts) -> int:
        """Return the n-gram size for an item, capped at the length of its longer part."""
        return min(self.gram_words, self.run_words, max(map(len, parts)))

    def grams(self, parts: _ItemParts) -> list[np.ndarray]:
        """Return each part's hashed n-grams, or empty arrays if the item is too short to index."""
        if sum(map(len, parts)) < max(self.min_item_words, 1):
            return [part[:0] for part in parts]
        return [hash_windows(part, self.gram_width(parts)) for part in parts]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    question: str = "text",
    answer: str | None = None,
    rules: ContaminationRules = ContaminationRules(),
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaked_items``, with each leak's ``item_id`` and evidence.

    The evidence is the best passage's BM25 score, the question and answer coverage ratios (null
    for a part with no words), and whether a full run matches. Null and empty texts are not
    contaminated, null and empty items match nothing, and items are deduplicated.

    If the items fit in ``index_bytes``, their index is broadcast and the documents are not
    shuffled. Otherwise the items are sharded and the documents are scanned once per shard, so no
    process holds more than one index; matches from all passes are then joined to the documents.
    Term weights are computed over all items, so results do not depend on the number of passes.
    """
    unique_items = items.select(
        "item_id",
        sanitize_text(question).alias("question"),
        sanitize_text(answer or F.lit("")).alias("answer"),
    ).distinct()
    (total_bytes,) = unique_items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer"))
    ).first()
    num_passes = ceil((total_bytes or 0) / index_bytes)
    matches_type = _MATCHES_TYPE_TEMPLATE.format(
        unique_items.schema["item_id"].dataType.simpleString()
    )
    if num_passes <= 1:
        annotated = _with_leaks(
            docs, text, _broadcast_index(unique_items, rules), matches_type
        )
    else:
        annotated = _with_leaks_in_passes(
            docs, text, unique_items, num_passes, rules, matches_type
        )
    leaks = F.sort_array(F.coalesce("leaked_items", F.array()))
    return annotated.withColumns(
        {"leaked_items": leaks, "contaminated": F.size(leaks) > 0}
    )


def _broadcast_index(
    items: DataFrame, rules: ContaminationRules, stats: CollectionStats | None = None
) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), rules, stats)
    )


def _extract_item_ngrams(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return each item's hashed n-grams as ``grams``, dropping items that have none."""

    def extract_ngrams(batch: pa.StructArray) -> pa.StructArray:
        ngrams = [
            np.concatenate(rules.grams(parts))
            for parts in _tokenize_items(*batch.flatten())
        ]
        offsets = lengths_to_offsets(list(map(len, ngrams)))
        return to_struct_array(
            grams=to_lists(np.concatenate(ngrams).view(np.int64), offsets)
        )

    item_ngrams = with_computed_fields(
        items, extract_ngrams, F.struct("question", "answer"), "grams array<long>"
    )
    return item_ngrams.select("grams").filter(F.size("grams") > 0)


def _explode_distinct_ngrams(item_ngrams: DataFrame) -> DataFrame:
    return item_ngrams.select(F.explode(F.array_distinct("grams")).alias("gram"))


def _get_document_frequencies(
    item_ngrams: DataFrame, doc_freqs: DataFrame
) -> np.ndarray:
    """Return document frequencies for these items' n-grams, in index term order (unsigned hash)."""
    matched = doc_freqs.join(
        _explode_distinct_ngrams(item_ngrams), "gram", "left_semi"
    ).toArrow()
    return matched["count"].to_numpy()[
        np.argsort(matched["gram"].to_numpy().view(np.uint64))
    ]


def _with_leaks(
    docs: DataFrame, text: str, index: Broadcast, matches_type: str
) -> DataFrame:
    def find_leaks(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(leaked_items=map_chunks(index.value.leaks, texts))

    return with_computed_fields(
        docs, find_leaks, sanitize_text(text), f"leaked_items {matches_type}"
    )


def _with_leaks_in_passes(
    docs: DataFrame,
    text: str,
    items: DataFrame,
    num_passes: int,
    rules: ContaminationRules,
    matches_type: str,
) -> DataFrame:
    """Add ``leaked_items`` in one pass per shard, deduplicating by text to bound group size."""
    texts = docs.select(content_key(text).alias("key"), F.col(text).alias("text"))
    with scratch_scope(docs.sparkSession) as persist_result:
        materialized_items = materialize(items)
        pass_results = []
        item_ngrams = materialize(_extract_item_ngrams(materialized_items, rules))
        totals = item_ngrams.agg(F.count("*"), F.sum(F.size("grams"))).first()
        doc_freqs = materialize(
            _explode_distinct_ngrams(item_ngrams).groupBy("gram").count()
        )
        for shard_id in range(num_passes):
            shard = materialized_items.filter(
                F.pmod(F.xxhash64(*items.columns), F.lit(num_passes)) == shard_id
            )
            stats = CollectionStats(
                *totals,
                _get_document_frequencies(
                    _extract_item_ngrams(shard, rules), doc_freqs
                ),
            )
            index = _broadcast_index(shard, rules, stats)
            annotated = _with_leaks(texts, "text", index, matches_type)
            exploded = annotated.selectExpr(
                "key", "posexplode(leaked_items) AS (place, leak)"
            )
            pass_results.append(materialize(exploded.dropDuplicates(["key", "place"])))
            index.destroy()
        leaks_by_text = persist_result(
            union_all(pass_results)
            .groupBy("key")
            .agg(F.collect_list("leak").alias("leaks"))
        )
    key_col = temp_column_name()
    leaks_col = temp_column_name()
    joined = docs.join(
        leaks_by_text.toDF(key_col, leaks_col),
        content_key(text) == F.col(key_col),
        "left",
    )
    return joined.withColumn("leaked_items", F.col(leaks_col)).drop(key_col, leaks_col)


class BenchmarkIndex:
    """BM25 index over a table of benchmark items with columns ``item_id, question, answer``."""

    def __init__(
        self,
        items: pa.Table,
        rules: ContaminationRules,
        stats: CollectionStats | None = None,
    ):
        tokenized_items = _tokenize_items(items["question"], items["answer"])
        ngrams = [np.concatenate(rules.grams(parts)) for parts in tokenized_items]
        indexable = np.flatnonzero(list(map(len, ngrams)))
        self._rules = rules
        self._ids = items["item_id"].combine_chunks().take(indexable)
        self._parts = [tokenized_items[item] for item in indexable]
        if not self._parts:
            return

        offsets = lengths_to_offsets([len(ngrams[item]) for item in indexable])
        vocabulary, terms = np.unique(np.concatenate(ngrams), return_inverse=True)
        weights = bm25_weights(terms, offsets, stats)
        min_scores = list(
            map(self._least_score, self._parts, np.split(weights, offsets[1:-1]))
        )
        thresholds = rules.min_score_share * np.array(min_scores)
        self._dictionary = HashTable(vocabulary, np.arange(len(vocabulary)))
        self._index = InvertedIndex(terms, offsets, weights, thresholds)
        self._terms, self._term_offsets = terms, offsets
        self._gram_widths = sorted(set(map(rules.gram_width, self._parts)))

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        rows, items, findings = [], [], []
        if self._parts:
            tokens, offsets = hash_alphanumeric_tokens(texts)
            for (row, item), passage_scores in sorted(
                self._retrieve(tokens, offsets).items()
            ):
                if finding := self._verify(
                    tokens[offsets[row] : offsets[row + 1]], item, passage_scores
                ):
                    rows.append(row)
                    items.append(item)
                    findings.append(finding)
        evidence = dict(
            zip(_EVIDENCE_TYPE.names, pa.array(findings, _EVIDENCE_TYPE).flatten())
        )
        matches = to_struct_array(
            item_id=self._ids.take(np.array(items, np.int64)), **evidence
        )
        return to_lists(matches, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def _least_score(self, parts: _ItemParts, weights: np.ndarray) -> float:
        """Return a lower bound on the best passage score of any leak, by run or by coverage."""
        ngrams = self._rules.grams(parts)
        ngram_size = self._rules.gram_width(parts)
        ngrams_per_run = self._rules.run_words - ngram_size + 1
        min_overlap = self._rules.min_overlap
        weights = np.split(weights, [len(ngrams[0])])
        coverage_score = max(
            _min_coverage_score(w, ngram_size, min_overlap) for w in weights if len(w)
        )
        run_scores = [
            _run_scores(*part, ngrams_per_run).min()
            for part in zip(ngrams, weights)
            if len(part[0]) >= ngrams_per_run
        ]
        return min([coverage_score, *run_scores])

    def _retrieve(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, dict[int, float]]:
        """Map each candidate ``(row, item)`` to its passage scores, keyed by start position.

        Every passage sharing a term with the item is included; those below the threshold score 0.
        """
        size = self._rules.passage_words
        step = self._rules.passage_step
        counts = np.maximum(np.diff(offsets) - size + step - 1, 0) // step + 1
        rows = row_numbers(lengths_to_offsets(counts))
        starts = concat_ranges(0, counts) * step
        lengths = np.minimum(np.diff(offsets)[rows] - starts, size)
        passages, terms = self._queries(tokens, offsets[rows] + starts, lengths)
        candidates = defaultdict(dict)
        for passage, item, score in zip(*self._index.search(passages, terms)):
            candidates[rows[passage], item][starts[passage]] = score

        matched_passages = passages[terms >= 0]
        terms = terms[terms >= 0]
        keys = rows[matched_passages] << 32 | terms
        order = np.argsort(keys)
        keys = keys[order]
        starts = starts[matched_passages[order]]
        for (row, item), passage_scores in candidates.items():
            item_terms = self._terms[
                self._term_offsets[item] : self._term_offsets[item + 1]
            ]
            positions, _ = find_sorted_matches(keys, row << 32 | distinct(item_terms))
            candidates[row, item] = (
                dict.fromkeys(distinct(starts[positions]), 0.0) | passage_scores
            )
        return candidates

    def _queries(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and term ID of every n-gram in every passage."""
        passages, terms = [], []
        for ngram_size in self._gram_widths:
            counts = np.maximum(lengths - ngram_size + 1, 0)
            passages.append(row_numbers(lengths_to_offsets(counts)))
            terms.append(
                self._dictionary.get(hash_windows(tokens, ngram_size))[
                    concat_ranges(starts, counts)
                ]
            )
        return np.concatenate(passages), np.concatenate(terms)

    def _verify(
        self, tokens: np.ndarray, item: int, passage_scores: dict[int, float]
    ) -> tuple | None:
        """Check an item against matching passages and their context; return evidence or None."""
        rules, parts = self._rules, self._parts[item]
        margin = sum(map(len, parts))
        starts = np.array(list(passage_scores)) - margin
        positions = distinct(
            concat_ranges(
                starts, np.full(len(starts), rules.passage_words + 2 * margin)
            )
        )
        positions = positions[(positions >= 0) & (positions < len(tokens))]
        context = np.insert(
            tokens[positions], np.flatnonzero(np.diff(positions) > 1) + 1, 0
        )

        overlaps = [_coverage_ratio(part, context, rules.gram_words) for part in parts]
        shares_run = any(
            _shared_ngram_mask(part, context, rules.run_words).any() for part in parts
        )
        if shares_run or all(
            overlap is None or overlap >= rules.min_overlap for overlap in overlaps
        ):
            return max(passage_scores.values()), *overlaps, shares_run
        return None


def _tokenize_items(questions: pa.Array, answers: pa.Array) -> list[_ItemParts]:
    def tokenize(texts: pa.Array) -> list[np.ndarray]:
        tokens, offsets = hash_alphanumeric_tokens(texts)
        return [tokens[start:end] for start, end in zip(offsets, offsets[1:])]

    return list(zip(tokenize(questions), tokenize(answers)))


def _run_scores(
    ngrams: np.ndarray, weights: np.ndarray, ngrams_per_run: int
) -> np.ndarray:
    """Score each run, counting repeated n-grams once to match query scoring."""
    runs, weights = (
        sliding_window_view(array, ngrams_per_run) for array in (ngrams, weights)
    )
    is_duplicate = np.tril(runs[:, :, None] == runs[:, None, :], -1).any(axis=2)
    return (weights * ~is_duplicate).sum(axis=1)


def _min_coverage_score(
    weights: np.ndarray, ngram_size: int, min_overlap: float
) -> float:
    """Return a lower bound on the top weight among n-grams covering ``min_overlap`` of the words.

    Edits can move each n-gram into a separate passage, so the bound can rely on only one n-gram.
    """
    padded = np.pad(weights, ngram_size - 1, constant_values=np.inf)
    min_weights = np.sort(sliding_window_view(padded, ngram_size).min(axis=1))
    return min_weights[
        np.searchsorted(np.arange(1, len(min_weights)) / len(min_weights), min_overlap)
    ]


def _shared_ngram_mask(
    part: np.ndarray, tokens: np.ndarray, ngram_size: int
) -> np.ndarray:
    return np.isin(hash_windows(part, ngram_size), hash_windows(tokens, ngram_size))


def _coverage_ratio(
    part: np.ndarray, tokens: np.ndarray, ngram_size: int
) -> float | None:
    if not (ngram_size := min(ngram_size, len(part))):
        return None
    return np.mean(
        np.convolve(_shared_ngram_mask(part, tokens, ngram_size), np.ones(ngram_size))
        > 0
    )
