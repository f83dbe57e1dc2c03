"""Tests for line deduplication and the minimal perfect hash it uses."""

import pickle

import numpy as np
import pytest

from bannercast.llm.line_dedup import build_line_index, drop_repeated_lines
from bannercast.llm.perfect_hash import PerfectHash
from bannercast.llm.queries import repeated_line_removal
from bannercast.llm.sql import REPEATED_LINE_REMOVAL
from tests.llm.support import (
    assert_extra_columns_survive,
    assert_matches_corpus_sql,
    edge_case_rows,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

FOOTER = "all rights reserved by nobody, anywhere."
INFREQUENT_LINE = "this line is long enough but in only four documents"
SHORT_LINE = "é" * 39
ACCENTED_LINE = "é" * 40


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_perfect_hash_maps_keys_to_contiguous_indices(size):
    high, low = np.random.default_rng(size).integers(-(2**63), 2**63, (2, size))
    high[: size // 2] = 7
    perfect_hash = PerfectHash(high, low)
    assert sorted(perfect_hash.numbers(high, low)) == list(range(size))
    assert perfect_hash.numbers(low, high).max(initial=-1) < size
    assert 8 * len(pickle.dumps(perfect_hash)) < 6 * size + 8000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.array([1, 1, 2]), np.array([5, 5, 5]))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_repeated_lines_and_keeps_short_or_infrequent_lines(
    spark, broadcast_bytes
):
    unchanged = [
        *edge_case_rows(),
        (105, f"{FOOTER}\n{FOOTER}\n{SHORT_LINE}\n{ACCENTED_LINE}"),
        (106, ACCENTED_LINE.upper()),
        *[(107, INFREQUENT_LINE)] * 3,
    ]
    unnormalized_footer = f"\t {FOOTER.upper()}\r"
    changed = [
        (
            101,
            f"a\n{FOOTER}\n\n{FOOTER}\n{SHORT_LINE}\n{ACCENTED_LINE}",
            f"a\n\n{SHORT_LINE}",
            6,
            3,
        ),
        (
            102,
            f"{unnormalized_footer}\n{SHORT_LINE}\n{ACCENTED_LINE}\n{INFREQUENT_LINE}",
            f"{SHORT_LINE}\n{INFREQUENT_LINE}",
            4,
            2,
        ),
        (
            103,
            f"{INFREQUENT_LINE}\n{SHORT_LINE}\n{ACCENTED_LINE}\n{FOOTER}\n",
            f"{INFREQUENT_LINE}\n{SHORT_LINE}\n",
            5,
            2,
        ),
        (
            104,
            f"{SHORT_LINE}\n{ACCENTED_LINE}\n{INFREQUENT_LINE}",
            f"{SHORT_LINE}\n{INFREQUENT_LINE}",
            3,
            1,
        ),
        *[(104, FOOTER, "", 1, 1)] * 2,
        (None, f"{FOOTER}\nb", "b", 2, 1),
    ]
    docs = add_conflicting_columns(
        documents(spark, unchanged + [row[:2] for row in changed]), "n_lines"
    )
    index = build_line_index(docs, lines_per_shard=1)
    result = drop_repeated_lines(
        docs, index, broadcast_bytes=broadcast_bytes, probes_per_task=3
    )
    expected_unchanged = [
        (n, text, text or "", (text or "").count("\n") + 1, 0) for n, text in unchanged
    ]
    actual = result.select("doc_id", "text", "kept_text", "n_lines", "n_dropped")
    assert_same_rows(actual, expected_unchanged + changed)
    assert_extra_columns_survive(result)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert drop_repeated_lines(docs, build_line_index(docs)).collect() == []


def test_repeated_line_removal(spark, large_dir):
    result = repeated_line_removal(spark, large_dir)
    assert "Exchange" not in physical_plan(result)
    assert_matches_corpus_sql(result, REPEATED_LINE_REMOVAL, large_dir)
