"""Align two tokenizers over a corpus to transfer logits or embeddings between them.

Documents are deduplicated by full text, so each distinct text is tokenized and aligned once. Its
token ID pairs are weighted by its number of copies, and its metrics are joined back to every copy.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.llm.arrays import (
    HashTable,
    from_lists,
    mix64,
    lengths_to_offsets,
    row_sums,
    to_lists,
)
from bannercast.llm.token_groups import ALIGNMENT_SCHEMA, ID_BITS, TokenizerPair
from bannercast.llm.workers import (
    Batches,
    chunks,
    map_batches,
    temp_column_name,
    sanitize_text,
)
from bannercast.operators.skew import splittable_join
from bannercast.storage.scratch import materialize, scratch_scope

_OWN = ["n_a", "n_b", "n_groups", "groups"]
_MEASURES = ["n_links", "n_best", "count_sum"]


class Alignment(NamedTuple):
    """``documents`` with alignment metrics, and ``pairs``: ``a_id, b_id, documents, is_best``."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    piece_model_path: str,
    text: str = "text",
    keep_of_groups: Callable[[Column], Column] = lambda groups: groups,
    broadcast_pairs: int = 1 << 20,
    cache_bytes: int = 128 << 20,
) -> Alignment:
    """Add ``n_a, n_b, n_groups, groups, n_links, n_best, count_sum`` and count token ID pairs.

    Tokenizer A (byte-level) encodes the text with a leading space; tokenizer B (SentencePiece) adds
    that space itself. Special token strings are treated as plain text. Tokens are split into
    ``groups`` at the byte boundaries both tokenizers share, serialized as ``a1,a2|b1;a3|b2,b3``.
    This is several times longer than the text, so ``keep_of_groups`` can reduce it to another
    string before it is materialized.

    Every A token is linked to every B token in its group. For each ID pair, ``documents`` is its
    document frequency, and ``is_best`` marks the most frequent pairs per A ID, including ties.
    For each document, ``n_best`` counts the links with a best pair, and ``count_sum`` is the sum
    of the document frequencies of all its links.

    Null or empty texts, and texts whose bytes a tokenizer does not preserve, have no tokens: their
    metrics are 0 and their groups are empty. Duplicate rows count as separate documents.

    Up to ``broadcast_pairs`` of the most frequent pairs are broadcast; the rest are joined.
    ``cache_bytes`` limits the size of each worker's cache of tokenized words.
    """
    model_bytes = (
        Path(byte_level_path).read_bytes(),
        Path(piece_model_path).read_bytes(),
    )
    texts = docs.groupBy(sanitize_text(text).alias("text")).agg(
        F.count("*").alias("copies")
    )
    with scratch_scope(docs.sparkSession) as retain:
        aligned = _align(texts, _TokenizerPair(*model_bytes, cache_bytes))
        aligned = materialize(
            aligned.withColumn("groups", keep_of_groups(F.col("groups")))
        )
        pairs = retain(_count_pairs(aligned))
        metrics = retain(_compute_alignment_metrics(aligned, pairs, broadcast_pairs))

    key_col = temp_column_name()
    metrics_col = temp_column_name()
    by_text = metrics.select(
        F.col("key").alias(key_col), F.struct(*_OWN, *_MEASURES).alias(metrics_col)
    )
    documents = (
        docs.withColumn(key_col, _text_key(sanitize_text(text)))
        .join(by_text, key_col, "left")
        .withColumns({name: F.col(metrics_col)[name] for name in _OWN + _MEASURES})
        .drop(key_col, metrics_col)
    )
    return Alignment(documents, pairs.select("a_id", "b_id", "documents", "is_best"))


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@dataclass
class _TokenizerPair:
    """Tokenizer models, broadcast so each worker loads them once and caches across tasks."""

    byte_level: bytes
    pieces: bytes
    cache_bytes: int

    @cached_property
    def loaded(self) -> TokenizerPair:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return TokenizerPair(self.byte_level, self.pieces, self.cache_bytes)


def _align(texts: DataFrame, models: _TokenizerPair) -> DataFrame:
    models_bc = texts.sparkSession.sparkContext.broadcast(models)

    def align_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                rows = batch[: len(chunk)]
                batch = batch[len(chunk) :]
                results = models_bc.value.loaded.align(chunk)
                columns = ["key", "copies", *results.type.names]
                yield pa.record_batch(
                    [rows["key"], rows["copies"], *results.flatten()], columns
                )

    keyed = texts.withColumn("key", _text_key(F.col("text")))
    return map_batches(
        keyed, align_batches, f"key binary, copies long, {ALIGNMENT_SCHEMA}"
    )


def _count_pairs(aligned: DataFrame) -> DataFrame:
    """Count documents per token ID pair and flag the most frequent pairs for each A ID.

    Each window partition holds the pairs of one A ID, so it is bounded by B's vocabulary size.
    """
    return (
        aligned.select(F.explode("pairs").alias("pair"), "copies")
        .groupBy("pair")
        .agg(F.sum("copies").alias("documents"))
        .withColumn("a_id", F.shiftright("pair", ID_BITS).cast("int"))
        .withColumn("b_id", (F.col("pair") % (1 << ID_BITS)).cast("int"))
        .withColumn(
            "is_best", F.expr("documents = max(documents) OVER (PARTITION BY a_id)")
        )
    )


def _compute_alignment_metrics(
    aligned: DataFrame, pairs: DataFrame, broadcast_pairs: int
) -> DataFrame:
    """Compute per-text metrics, broadcasting frequent pairs so only rare ones are shuffled."""
    frequent_bc = aligned.sparkSession.sparkContext.broadcast(
        _collect_frequent_pairs(pairs, broadcast_pairs)
    )

    def add_metrics(batches: Batches) -> Batches:
        return map(frequent_bc.value.measure, batches)

    schema = (
        f"key binary, {ALIGNMENT_SCHEMA}, n_links long, n_best long, count_sum long"
    )
    partial_metrics = materialize(
        map_batches(aligned.drop("copies"), add_metrics, schema)
    )
    rare_pairs = partial_metrics.selectExpr(
        "key", "inline(arrays_zip(pairs, links)) AS (pair, links)"
    )
    rare_metrics = (
        splittable_join(rare_pairs, pairs, ["pair"])
        .groupBy("key")
        .agg(
            F.expr("sum(if(is_best, links, 0)) AS rare_best"),
            F.expr("sum(links * documents) AS rare_sum"),
        )
    )
    return partial_metrics.join(rare_metrics, "key", "left").selectExpr(
        "key",
        *_OWN,
        "n_links",
        "n_best + coalesce(rare_best, 0) AS n_best",
        "count_sum + coalesce(rare_sum, 0) AS count_sum",
    )


def _collect_frequent_pairs(pairs: DataFrame, limit: int) -> "_PairTable":
    """Collect up to ``limit`` of the most frequent pairs, in whole power-of-two count buckets."""
    bucket = F.length(F.bin("documents"))
    selected_buckets = []
    for bit_length, count in sorted(
        pairs.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - count) >= 0:
            selected_buckets.append(bit_length)
    frequent_pairs = pairs.filter(bucket.isin(selected_buckets))
    return _PairTable(frequent_pairs.select("pair", "documents", "is_best").toArrow())


class _PairTable:
    """Lookup table of pair counts. Missing pairs resolve to a zero sentinel in the last entry."""

    def __init__(self, pairs: pa.Table):
        keys = mix64(pairs["pair"].to_numpy().view(np.uint64))
        self._numbers = HashTable(keys, np.arange(len(keys)))
        self._documents = np.append(pairs["documents"].to_numpy(), 0)
        self._is_best = np.append(pairs["is_best"].to_numpy(), False)

    def measure(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """Add partial metrics, leaving only unmatched pairs in ``pairs`` and ``links``."""
        (pairs, offsets), (links, _) = from_lists(texts["pairs"]), from_lists(
            texts["links"]
        )
        indices = self._numbers.get(mix64(pairs.view(np.uint64)))
        is_unmatched = indices == HashTable.ABSENT
        unmatched_offsets = lengths_to_offsets(row_sums(is_unmatched, offsets))
        results = {
            "pairs": to_lists(pairs[is_unmatched], unmatched_offsets),
            "links": to_lists(links[is_unmatched], unmatched_offsets),
            "n_links": row_sums(links, offsets),
            "n_best": row_sums(links * self._is_best[indices], offsets),
            "count_sum": row_sums(links * self._documents[indices], offsets),
        }
        return pa.record_batch({name: texts[name] for name in ["key", *_OWN]} | results)
