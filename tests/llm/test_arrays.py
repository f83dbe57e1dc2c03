"""Tests for the NumPy primitives against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bannercast.llm.arrays import HashTable, from_strings, hash_spans, mix64, row_sums
from bannercast.llm.groups import UnionFind, find_connected_components
from bannercast.llm.text import (
    hash_char_ngrams,
    hash_alphanumeric_tokens,
    hash_whitespace_tokens,
)
from bannercast.llm.workers import chunks
from tests.support import make_df

hypothesis_settings = settings(deadline=None, database=None)
texts = st.lists(st.text("aAbéÉ1,. \t\n ", max_size=30), min_size=1, max_size=6)


def assert_hashes_one_to_one(
    hashed: tuple[np.ndarray, np.ndarray], rows: list[list]
) -> None:
    hashes, offsets = hashed
    values = [value for row in rows for value in row]
    assert np.diff(offsets).tolist() == list(map(len, rows))
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@hypothesis_settings
@given(
    st.lists(st.binary(max_size=3).flatmap(lambda b: st.integers(0, 40).map(b.__mul__)))
)
def test_span_hashes_match_only_for_equal_spans(spans):
    data, offsets = from_strings(pa.array([b"sliced off", *spans])[1:])
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    assert_hashes_one_to_one((hashes, np.array([0, len(spans)])), [spans])


@hypothesis_settings
@given(texts)
def test_token_hashes_match_reference(batch):
    whitespace_tokens = [text.encode().lower().split() for text in batch]
    assert_hashes_one_to_one(hash_whitespace_tokens(pa.array(batch)), whitespace_tokens)
    alphanumeric_tokens = [re.findall(r"\w+", text.lower()) for text in batch]
    assert_hashes_one_to_one(
        hash_alphanumeric_tokens(pa.array(batch)), alphanumeric_tokens
    )


@hypothesis_settings
@given(texts)
def test_char_ngram_hashes_match_reference(batch):
    words = [
        [f" {word} " for word in re.findall("[abé]+", text.lower())] for text in batch
    ]
    for size, hashed in enumerate(hash_char_ngrams(pa.array(batch), range(1, 7)), 1):
        ngrams = [
            [w[i : i + size] for w in row for i in range(len(w) - size + 1)]
            for row in words
        ]
        assert_hashes_one_to_one(
            hashed, [[ngram for ngram in row if ngram != " "] for row in ngrams]
        )


def test_sums_of_empty_rows_are_zero():
    assert row_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_chunks_do_not_split_texts():
    batch = pa.array(["", "a" * 25, "b", "", "c" * 9, "d" * 9])
    assert pa.concat_arrays(list(chunks(batch, 10))) == batch


def test_hash_table_handles_collisions():
    numbers = np.arange(1, 3000, dtype=np.uint64)
    keys = np.concatenate([mix64(numbers), numbers[:99] << 40])
    table = HashTable(keys[::2], np.arange(len(keys))[::2])
    assert table.get(keys).tolist() == [-1 if n % 2 else n for n in range(len(keys))]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_find(edges):
    expected = list(range(20))
    for edge in edges:
        low, high = sorted(expected[node] for node in edge)
        expected = [low if root == high else root for root in expected]
    union_find = UnionFind(20)
    union_find.union(*np.array(edges, int).reshape(-1, 2).T)
    assert union_find.roots.tolist() == expected


def test_chain_across_partitions_is_one_connected_component(spark, monkeypatch):
    monkeypatch.setattr("bannercast.llm.groups._LINKS_PER_TASK", 4)
    edges = make_df(
        spark, [(n, n + 1) for n in range(11)], "a long, b long"
    ).repartition(3)
    assert sorted(find_connected_components(edges).collect()) == [
        (n, 0) for n in range(1, 12)
    ]
