"""Exact token counts without a shuffle, and without running the tokenizer on most of the text.

A tokenizer splits a text into pre-tokens and encodes each by itself, so a count is a sum over
pre-tokens. The frequent ones are looked up in a broadcast hash table. The others are looked up in
the worker's cache, and go to the tokenizer only if that misses too.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bannercast.llm.arrays import (
    HashTable,
    from_strings,
    hash_spans,
    row_sums,
    to_binary,
)
from bannercast.llm.pieces import PieceModel
from bannercast.llm.text import (
    ASCII_WHITESPACE,
    WHITESPACE_LEAD_BYTE_MASK,
    PRETOKENIZER_PROBE_TEXT,
)
from bannercast.llm.workers import (
    Batches,
    map_chunks,
    to_struct_array,
    map_batches,
    sanitize_text,
    with_computed_fields,
)

_LETTERS = list(string.ascii_letters.encode())
_DIGITS_AND_PUNCTUATION = list((string.digits + string.punctuation).encode())
_ENCODE_BATCH_SIZE = 4096


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    table_size: int = 1 << 18,
    cache_size: int = 1 << 19,
    sample_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``n_tokens``, the count that the tokenizer's own library gives for the whole text.

    That is sentencepiece for a ``.model`` file, and else tokenizers, which takes the string of a
    special token in a text for that token. No special tokens are added. A null or empty text has 0.
    A tokenizer that cannot encode the parts of a text apart is refused.

    The table holds the ``table_size`` most frequent pre-tokens in a random sample of about
    ``sample_bytes`` of text, and each worker remembers up to ``cache_size`` others. These three
    affect only the speed: every pre-token of every text is counted exactly.
    """
    file = Path(tokenizer_path)
    tokenizer = (PieceModel if file.suffix == ".model" else WordTokenizer)(
        file.read_bytes()
    )
    counter = TokenCounter(tokenizer, cache_size)
    texts = docs.select(sanitize_text(text).alias("text"))
    counter.fill_table(
        _find_frequent_pretokens(texts, tokenizer.split, table_size, sample_bytes)
    )
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def count(batch: pa.Array) -> pa.StructArray:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return to_struct_array(n_tokens=map_chunks(shared.value.count, batch))

    return with_computed_fields(docs, count, sanitize_text(text), "n_tokens long")


class PretokenSplitter:
    """Cuts texts where word-level and byte-level pre-tokenizers are both sure to split.

    That is before white space and after a run of letters, as far as ASCII shows it. Elsewhere a
    part may hold several pre-tokens, which is just as exact, since the tokenizer measures it.
    """

    def __init__(self, special_tokens: list[str]):
        self._cut_between = np.zeros((256, 256), bool)
        self._cut_between[
            np.ix_(_LETTERS + _DIGITS_AND_PUNCTUATION, list(ASCII_WHITESPACE))
        ] = True
        self._cut_between[np.ix_(_LETTERS, _DIGITS_AND_PUNCTUATION)] = True
        for token in map(str.encode, special_tokens):
            self._cut_between[list(token[:-1]), list(token[1:])] = False

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts, and the offsets of each text's parts."""
        data, offsets = from_strings(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = self._cut_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_cut[:-2] |= (data[:-1] == ord(" ")) & ~WHITESPACE_LEAD_BYTE_MASK.take(
            data[1:]
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        return to_binary(data, cuts), np.searchsorted(cuts, offsets)


class WordTokenizer:
    """A tokenizer from the JSON of the tokenizers library. It must split at the ends of words."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.split = PretokenSplitter(special).split
        probes = pa.array(
            [PRETOKENIZER_PROBE_TEXT, *(f"a {token} b{token}c" for token in special)]
        )
        parts, offsets = self.split(probes)
        if row_sums(np.array(self.lengths(parts)), offsets).tolist() != self.lengths(
            probes
        ):
            raise ValueError("this tokenizer does not split at the ends of words")

    def lengths(self, parts: pa.Array) -> list[int]:
        texts = parts.cast(pa.large_string()).to_numpy(False).tolist()
        encode = self._tokenizer.encode_batch_fast
        return [
            len(tokens)
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for tokens in encode(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        ]


class TokenCounter:
    """A tokenizer behind two tiers of known lengths. Each worker's copy fills its own cache."""

    def __init__(self, tokenizer: WordTokenizer | PieceModel, cache_size: int):
        self._tokenizer = tokenizer
        self._cache: dict[int, int] = {}
        self._cache_size = cache_size
        self.fill_table(pa.array([], pa.large_binary()))

    def fill_table(self, pretokens: pa.Array) -> None:
        lengths = np.array(self._tokenizer.lengths(pretokens), np.int32)
        self._table = HashTable(_hash_pretokens(pretokens), lengths)

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets = self._tokenizer.split(texts)
        hashes = _hash_pretokens(pretokens)
        lengths = self._table.get(hashes)
        missed = np.flatnonzero(lengths == HashTable.ABSENT)
        keys, first, repeats = np.unique(
            hashes[missed], return_index=True, return_inverse=True
        )
        lengths[missed] = self._through_cache(keys, pretokens.take(missed[first]))[
            repeats
        ]
        return pa.array(row_sums(lengths, offsets))

    def _through_cache(self, keys: np.ndarray, pretokens: pa.Array) -> np.ndarray:
        known = self._cache.get
        lengths = np.array(
            [known(key, HashTable.ABSENT) for key in keys.tolist()], np.int32
        )
        new = np.flatnonzero(lengths == HashTable.ABSENT)
        lengths[new] = measured = self._tokenizer.lengths(pretokens.take(new))
        self._cache.update(zip(keys[new].tolist(), measured))
        if len(self._cache) > self._cache_size:
            self._cache.clear()
        return lengths


def _hash_pretokens(pretokens: pa.Array) -> np.ndarray:
    data, offsets = from_strings(pretokens)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _find_frequent_pretokens(
    texts: DataFrame, split: Callable[[pa.Array], tuple], size: int, sample_bytes: int
) -> pa.Array:
    """The tallies of the sample's batches are bounded by the sample, so they need no shuffle."""

    def tally(batches: Batches) -> Batches:
        for batch in batches:
            counts = pc.value_counts(split(batch["text"])[0].cast(pa.binary()))
            yield pa.RecordBatch.from_struct_array(
                counts.sort("descending", "counts")[:size]
            )

    (total,) = texts.agg(F.sum(F.octet_length("text"))).first()
    sample = texts.sample(min(1.0, sample_bytes / (total or 1)), seed=0)
    tallies = map_batches(sample, tally, "values binary, counts long").toArrow()
    counts = tallies.group_by("values", use_threads=False).aggregate(
        [("counts", "sum")]
    )
    return counts.sort_by([("counts_sum", "descending")])["values"][
        :size
    ].combine_chunks()
