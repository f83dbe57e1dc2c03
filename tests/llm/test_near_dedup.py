"""Tests for near-duplicate document detection against a brute-force reference."""

from random import Random

import numpy as np
import pytest

from bannercast.llm import shingles
from bannercast.llm.chosen_path import (
    NUM_MINHASHES,
    ForestConfig,
    compute_minhash_signature,
)
from bannercast.llm.near_dedup import keep_one_of_each, find_near_duplicates
from bannercast.llm.queries import near_duplicate_groups
from bannercast.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    LONG_TEXT,
    assert_matches_corpus_sql,
    documents,
    random_text,
    add_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    edited = list(words)
    for position, word in zip(
        Random(seed).sample(range(len(words)), num_edits), random_words(seed, num_edits)
    ):
        edited[position] = word
    return " ".join(edited)


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_forest_meets_recall_target_at_similarity_threshold(recall):
    forest = ForestConfig.for_recall(0.8, recall, 3, 256)
    rng = np.random.default_rng(0)
    num_pairs = 3000
    elements = rng.integers(0, 2**64, (num_pairs, 100), np.uint64)
    roots = rng.integers(0, 2**64, num_pairs * forest.trees, np.uint64)
    leaves, sketches = [], []
    for sets in (elements[:, :90], elements[:, 10:]):
        sketches.append(
            np.array(
                [
                    list(compute_minhash_signature(hashes)[:NUM_MINHASHES])
                    for hashes in sets
                ],
                np.uint8,
            )
        )
        paths = np.repeat(np.arange(num_pairs), forest.trees), roots
        for _ in range(forest.descents):
            paths = forest.descend(sketches[-1], *paths)
        leaves.append(set(zip(*paths)))
    within_max_distance = (sketches[0] != sketches[1]).sum(axis=1) <= forest.reach
    retrieved_pairs = {
        pair for pair, _ in leaves[0] & leaves[1] if within_max_distance[pair]
    }
    assert len(retrieved_pairs) / num_pairs >= recall - 3 * np.sqrt(
        recall * (1 - recall) / num_pairs
    )


def test_groups_near_duplicates_and_keeps_one_document_per_group(spark):
    words = random_words(1, 60)
    rows = [
        # 45 shingles each. Jaccard similarity is 40/50 for adjacent rows, but 35/55 for the outer pair.
        (12, " ".join(words[:49]), 45, 10),
        (11, " ".join(words[5:54]), 45, 10),
        (10, " ".join(words[10:59]), 45, 10),
        # A Jaccard similarity of 79/100 is just below the threshold.
        (20, random_text(2, 104), 100, 20),
        (21, random_text(2, 83), 79, 21),
        (30, "Two\t words", 1, 30),
        (31, " two WORDS\n", 1, 30),
        (32, "words two", 1, 32),
        (33, "école", 1, 33),
        (34, "École", 1, 34),
        (40, None, 0, 40),
        (41, "", 0, 41),
        (42, " \n", 0, 42),
        (None, "two words", 1, None),
        (50, LONG_TEXT, 59_996, 50),
        (51, f"{random_text(3, 3000)} {LONG_TEXT}", 62_996, 50),
        *[(60, "la " * 50, 1, 60)] * 3,
        (60, "one id on two texts", 1, 60),
        (61, "one id on two texts", 1, 60),
    ]
    docs = add_conflicting_columns(
        documents(spark, [row[:2] for row in rows]), "kept", "component_id", "row"
    )
    groups = find_near_duplicates(docs)
    assert_same_rows(
        groups,
        [
            (n, num_shingles, component_id, n == component_id)
            for n, _, num_shingles, component_id in rows
        ],
    )
    deduplicated = keep_one_of_each(docs, groups)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), list({(row[3],) for row in rows}))


def test_handles_groups_exceeding_node_and_block_sizes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("bannercast.llm.shingles._BLOCK_BYTES", 30 << 12)
    monkeypatch.setattr("bannercast.llm.chosen_path._SETS_PER_UNIT", 45)
    dense_base = random_words(1, 150)
    sparse_base = random_words(2, 150)
    template = random_text(3, 100)
    texts = [
        *(
            apply_random_edits(dense_base, 100 + n, 1 + 5 * (n % 10 == 0))
            for n in range(120)
        ),
        *(apply_random_edits(sparse_base, 300 + n, 2 + n % 4) for n in range(120)),
        *(f"{template} {random_text(500 + n // 2, 50)} {n}" for n in range(120)),
    ]
    Random(0).shuffle(texts)
    docs = documents(spark, enumerate(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    groups = find_near_duplicates(docs, shingle_words=4, descents=2, small_node=8)
    assert_matches_corpus_sql(groups, NEAR_DUPLICATE_GROUPS, tmp_path)


@pytest.mark.parametrize("own_words, most_compared", [(40, 0.1), (16, 1.1)])
def test_templated_pages_below_threshold_are_not_paired(
    spark, monkeypatch, own_words, most_compared
):
    """Page similarity is 0.55 (separated by tree branching) or 0.75 (too close for sketches to reject)."""
    unit_counts = []
    original_compare = shingles._compare

    def compare_spy(units, *args):
        unit_counts.append(units.count())
        return original_compare(units, *args)

    monkeypatch.setattr(shingles, "_compare", compare_spy)
    template, num_pages = random_text(0, 100), 12_000
    rows = [
        (n, f"{template} {random_text(n + 1, own_words)}", n) for n in range(num_pages)
    ]
    rows += [
        (num_pages + n, f"{rows[n][1]} edited", n) for n in range(0, num_pages, 400)
    ]
    # The template alone makes these near-duplicates: they share 97 of 117 shingles.
    rows += [
        (-n, f"{template} {random_text(num_pages + n, 10)}", -5) for n in range(1, 6)
    ]
    groups = find_near_duplicates(
        documents(spark, [row[:2] for row in rows]), shingle_words=4
    )
    assert_same_rows(
        groups.select("doc_id", "component_id"), [row[::2] for row in rows]
    )
    assert sum(unit_counts) < most_compared * num_pages


def test_clusters_sharing_doc_ids_merge_into_one_component(spark, monkeypatch):
    monkeypatch.setattr("bannercast.llm.chosen_path._SETS_PER_UNIT", 45)
    rows = [
        (n, apply_random_edits(random_words(seed, 150), 100 + n, 1))
        for n in range(100)
        for seed in (1, 2)
    ]
    groups = find_near_duplicates(documents(spark, rows), small_node=8)
    assert groups.select("component_id").distinct().collect() == [(0,)]


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_tables(spark, shared):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    assert len(list(shared.glob("scratch-*"))) == 1


def test_near_duplicate_groups(spark, medium_dir):
    result = near_duplicate_groups(spark, medium_dir)
    assert_matches_corpus_sql(result, NEAR_DUPLICATE_GROUPS, medium_dir)
