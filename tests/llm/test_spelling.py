"""Spelling variants, against brute force. The words and their typos are made up for the tests."""

import re
from collections import Counter
from itertools import permutations, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bannercast.llm.kd_tree import Axes, KdTree, WordBatch
from bannercast.llm.queries import spelling_variants
from bannercast.llm.spelling import count_words, group_spellings, extract_words
from tests.llm.support import (
    edge_case_rows,
    documents,
    add_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, make_df, physical_plan


def brute_force_corrections(
    counts: Counter, min_length: int = 7, min_count: int = 2
) -> list[tuple]:
    """Compute expected corrections by trying every single-character edit of every word."""
    counts = {
        w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count
    }
    alphabet = {letter for word in counts for letter in word}
    neighbors = {word: set() for word in counts}
    for word in counts:
        for position, letter in product(range(len(word)), ["", *alphabet]):
            candidate = word[:position] + letter + word[position + 1 :]
            if candidate != word and candidate in counts:
                neighbors[word].add(candidate)
                neighbors[candidate].add(word)
    best_neighbors = {
        w: min(candidates, key=lambda c: (-counts[c], c))
        for w, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in best_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def count_runs(texts) -> Counter:
    words = (word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return Counter(word.encode().lower().decode() for word in words)


def make_occurrences_df(spark, counts: dict):
    counts_df = make_df(spark, list(counts.items()), "word string, times int")
    return counts_df.selectExpr("word", "explode(sequence(1, times)) AS n")


@pytest.mark.parametrize("surplus, deficit", [(0, 0), (1, 0), (1, 1)])
def test_range_search_matches_brute_force(surplus, deficit):
    rng = Random(0)
    sampled_words = {
        "".join(sorted(rng.choices("abcdeé한", k=rng.randint(5, 6))))
        for _ in range(400)
    }
    # The two long words need more bits than fit in a single integer.
    words = [*sorted(sampled_words), "z" * 150, "z" * 149 + "a"]
    batch = WordBatch(pa.array(words))
    vectors = Axes(batch).vectors(batch)
    tree = KdTree(vectors)
    queries, leaves = tree.search(vectors, surplus, deficit)
    letter_counts = list(enumerate(map(Counter, words)))
    assert sorted(zip(queries, tree.first_vector[leaves])) == [
        (query, candidate)
        for (query, query_counts), (candidate, candidate_counts) in product(
            letter_counts, letter_counts
        )
        if (query_counts - candidate_counts).total() <= surplus
        and (candidate_counts - query_counts).total() <= deficit
    ]


def test_space_covering_tree_maps_unseen_words_to_one_leaf_with_few_neighbors():
    sample = WordBatch(pa.array(random_words(0, 8000)))
    unseen = WordBatch(pa.array([*random_words(1, 500), "ÿÿÿ한"]))
    axes = Axes(sample)
    tree = KdTree(axes.vectors(sample), leaf_size=8, covers_space=True)
    rows, _ = tree.search(axes.vectors(unseen), 0, 0)
    assert np.array_equal(np.sort(rows), np.arange(len(unseen)))
    assert len(tree.search(axes.vectors(unseen), 1, 1)[0]) < 60 * len(unseen)


def test_maps_misspellings_to_canonical_forms(spark):
    counts = {
        "separate": 300,
        "seperate": 30,
        "seperat": 3,
        "seperatee": 4,
        "separxte": 1,
    }
    counts |= {"capitol": 20, "capital": 20, "capitel": 2, "shorty": 90, "shortyy": 2}
    counts |= {"recieve": 2, "receive": 50, None: 5, "": 5}
    assert_same_rows(
        group_spellings(
            add_conflicting_columns(make_occurrences_df(spark, counts), "form", "root")
        ),
        [
            ("separate", None, "separate", 300, 1, None),
            ("seperate", "separate", "separate", 30, 3, 300),
            ("seperat", "seperate", "separate", 3, 1, 30),
            ("seperatee", None, "seperatee", 4, 1, None),
            ("capitol", None, "capitol", 20, 2, None),
            ("capital", None, "capital", 20, 2, None),
            ("capitel", "capital", "capital", 2, 2, 20),
            ("shortyy", None, "shortyy", 2, 0, None),
            # A transposition counts as two edits.
            ("recieve", None, "recieve", 2, 0, None),
            ("receive", None, "receive", 50, 0, None),
        ],
    )


@pytest.mark.parametrize("cell_letters", [400, 1 << 18])
def test_handles_dense_vocabulary_and_anagrams_exceeding_cell_capacity(
    spark, cell_letters
):
    rng = Random(1)
    words = ["".join(rng.choices("abcé🙂", k=rng.randint(1, 7))) for _ in range(4000)]
    words += map("".join, permutations("abcé🙂x"))
    words += ["z" * 300, "z" * 299, "z" * 150 + "a" + "z" * 149]
    counts = Counter({word: int(rng.paretovariate(0.7)) % 500 + 1 for word in words})
    result = group_spellings(
        make_occurrences_df(spark, counts), 1, 1, cell_letters=cell_letters
    )
    assert_same_rows(result, brute_force_corrections(counts, 1, 1))


def test_group_spellings_handles_edge_cases(spark):
    rows = [
        *edge_case_rows() * 2,
        (90, "ÉCOLIERS Écoliers écoliers,écoliers " + "Z" * 4999),
    ] * 2
    words = extract_words(add_conflicting_columns(documents(spark, rows), "word"))
    assert_same_rows(
        group_spellings(words),
        brute_force_corrections(count_runs(text for _, text in rows)),
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_tables(spark, shared):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []
    assert len(list(shared.glob("scratch-*"))) == 1


def test_spelling_variants(spark, medium_dir):
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()
    assert_same_rows(
        spelling_variants(spark, medium_dir), brute_force_corrections(count_runs(texts))
    )


def test_word_normalization_is_evaluated_once(spark):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "repeat('Spelling bee ', id) AS text"
    )
    counts = count_words(extract_words(docs), min_length=7, min_count=2)
    assert physical_plan(counts).count("translate(") == 1
    assert_same_rows(counts, [("spelling", 3)])
