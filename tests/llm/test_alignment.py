"""Tests for tokenizer alignment, using each library's whole-text encoding as the reference."""

from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bannercast.llm import alignment
from bannercast.llm.alignment import align_tokenizers
from bannercast.llm.cache import ByteCache
from bannercast.llm.queries import tokenizer_alignment
from bannercast.llm.tables import (
    BYTE_TOKENIZER,
    SENTENCEPIECE_MODEL,
    resolve_tokenizer_path,
)
from bannercast.llm.token_groups import TokenizerPair
from tests.llm.support import (
    assert_extra_columns_survive,
    edge_case_rows,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

COLUMNS = "doc_id n_a n_b n_groups n_links n_best count_sum groups".split()
FRAGMENTS = [
    *" \n\t\r\xa0 　\x85\x1c'.-1é한あ🙂▁",
    "  ",
    "the",
    "ing",
    "'s",
    "<s>",
    "zz",
]


def tokenizer_paths() -> tuple[str, str]:
    return resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(
        SENTENCEPIECE_MODEL
    )


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, dict[str, int]]:
    a = Tokenizer.from_file(tokenizer_paths()[0])
    b = SentencePieceProcessor(model_file=tokenizer_paths()[1])
    a.encode_special_tokens = True
    alphabet = sorted(ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    return (
        a,
        b,
        dict(zip(alphabet, [*printable, *sorted(set(range(256)) - set(printable))])),
    )


@cache
def pair() -> TokenizerPair:
    return TokenizerPair(
        *(Path(path).read_bytes() for path in tokenizer_paths()), cache_bytes=20_000
    )


def alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a, b, char_to_byte = libraries()

    def decode_piece(token_id: int) -> bytes:
        piece = b.id_to_piece(token_id)
        is_byte = b.is_byte(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    encoded = a.encode(f" {text}", add_special_tokens=False)
    a_tokens = [
        (n, bytes(map(char_to_byte.get, token)))
        for n, token in zip(encoded.ids, encoded.tokens)
    ]
    b_tokens = [(token_id, decode_piece(token_id)) for token_id in b.encode(text or "")]
    if any(
        b"".join(raw for _, raw in side) != f" {text}".encode()
        for side in (a_tokens, b_tokens)
    ):
        return []
    groups = []
    offset_diff = 0
    iterators = (iter(a_tokens), iter(b_tokens))
    while token := next(iterators[offset_diff > 0], None):
        if not offset_diff:
            groups.append(([], []))
        groups[-1][offset_diff > 0].append(token[0])
        offset_diff += -len(token[1]) if offset_diff > 0 else len(token[1])
    return groups


def serialize_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def brute_force_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    doc_groups = [(doc_id, alignment_groups(text)) for doc_id, text in rows]
    doc_links = [
        Counter(link for group in groups for link in product(*group))
        for _, groups in doc_groups
    ]
    doc_freq = Counter(link for links in doc_links for link in links)
    max_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_freq[a_id] = max(max_freq[a_id], count)
    doc_metrics = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(n for link, n in links.items() if doc_freq[link] == max_freq[link[0]]),
            sum(n * doc_freq[link] for link, n in links.items()),
            serialize_groups(groups),
        )
        for (doc_id, groups), links in zip(doc_groups, doc_links)
    ]
    return doc_metrics, [
        (*link, n, n == max_freq[link[0]]) for link, n in doc_freq.items()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_alignment_matches_whole_text_alignment(texts):
    aligned = pair().align(pa.array(texts))
    assert aligned.field("groups").to_pylist() == [
        serialize_groups(alignment_groups(text)) for text in texts
    ]


def test_large_group_is_counted_without_materializing_links():
    (aligned,) = pair().align(pa.array(["z" * 300_000])).to_pylist()
    link_count = sum(
        len(a_ids) * len(b_ids) for a_ids, b_ids in alignment_groups("z" * 300_000)
    )
    assert sum(aligned["links"]) == link_count and len(aligned["pairs"]) < 20


def test_cache_retains_hot_keys_and_respects_byte_limit():
    misses = []
    byte_cache = ByteCache(
        lambda keys: misses.extend(keys) or [k * 2 for k in keys], 5000
    )
    for i in range(300):
        assert byte_cache.get_all([b"hot", b"%d" % i]) == [b"hothot", b"%d" % i * 2]
    byte_cache.get_all([b"0", b"x" * 9000])
    byte_cache.get_all([b"x" * 9000])
    assert [misses.count(key) for key in (b"hot", b"0", b"x" * 9000)] == [1, 2, 2]


@pytest.mark.parametrize("broadcast_pairs", [0, 300, 1 << 20])
def test_edge_cases_match_reference_at_any_broadcast_limit(spark, broadcast_pairs):
    rows = [*edge_case_rows(), *((n, "one text, many copies") for n in range(100, 130))]
    docs = add_conflicting_columns(
        documents(spark, rows), "groups", "n_a", "copies", "pairs"
    )
    result = align_tokenizers(docs, *tokenizer_paths(), broadcast_pairs=broadcast_pairs)
    expected_docs, expected_pairs = brute_force_alignment(rows)
    assert_same_rows(result.documents.select(COLUMNS), expected_docs)
    assert_same_rows(result.pairs, expected_pairs)
    assert_extra_columns_survive(result.documents)


def test_each_distinct_text_is_aligned_once(spark, monkeypatch):
    inputs, align = [], alignment._align
    monkeypatch.setattr(
        alignment, "_align", lambda *args: inputs.append(args[0]) or align(*args)
    )
    rows = [(n, f"text {n % 3}") for n in range(900)]
    result = align_tokenizers(documents(spark, rows), *tokenizer_paths())
    assert [df.count() for df in inputs] == [3]
    assert result.pairs.agg(F.min("documents"), F.max("documents")).first()[:] == (
        300,
        900,
    )


def test_empty_input_returns_no_rows(spark):
    result = align_tokenizers(documents(spark, []), *tokenizer_paths())
    assert result.documents.collect() == result.pairs.collect() == []


def test_tokenizer_alignment(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    doc_metrics, _ = brute_force_alignment(
        [(row["doc_id"], row["text"]) for row in rows]
    )
    expected = [
        (*row, text and sha256(text.encode()).hexdigest()) for *row, text in doc_metrics
    ]
    assert_same_rows(tokenizer_alignment(spark, small_dir), expected)
