"""Tests for block-max WAND against exhaustive scoring, and for detecting injected benchmark leaks."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bannercast.llm.arrays import lengths_to_offsets, row_numbers
from bannercast.llm.decontamination import (
    BenchmarkIndex,
    ContaminationRules,
    find_contamination,
)
from bannercast.llm.queries import benchmark_contamination
from bannercast.llm.text import hash_alphanumeric_tokens
from bannercast.llm.wand import InvertedIndex, bm25_weights
from tests.llm.support import (
    assert_extra_columns_survive,
    edge_case_rows,
    documents,
    random_text,
    add_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, make_df, physical_plan

# Synthetic benchmark items.
QUESTION = "Which river runs through the old town?"
BENCHMARK_ITEMS = [
    (1, random_text(1, 40), ""),
    (2, QUESTION, "the Blue Wend"),
    (3, "Yes or no?", ""),
    (4, "", ""),
]


def find_leaks(*texts: str) -> list[list[dict]]:
    items = pa.table(list(zip(*BENCHMARK_ITEMS)), ["item_id", "question", "answer"])
    return (
        BenchmarkIndex(items, ContaminationRules()).leaks(pa.array(texts)).to_pylist()
    )


def test_bm25_weights_match_manual_calculation():
    weights = bm25_weights(np.array([0, 0, 1, 1]), np.array([0, 3, 4]))
    assert weights[0] == pytest.approx(
        np.log(2) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    )
    assert weights[3] == pytest.approx(
        np.log(1.2) * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 2))
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_wand_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(block_size)
    offsets = lengths_to_offsets(rng.integers(1, 30, 150))
    terms = np.unique(rng.zipf(1.3, offsets[-1]) % 300, return_inverse=True)[1]
    weights = bm25_weights(terms, offsets)
    thresholds = rng.uniform(3, 12, 150)
    matrix = np.zeros((terms.max() + 1, 150))
    matrix[terms, row_numbers(offsets)] = weights
    queries = rng.random((200, len(matrix))) < rng.uniform(0, 0.3, (200, 1))

    index = InvertedIndex(terms, offsets, weights, thresholds, block_size)
    actual = list(
        zip(*(column.tolist() for column in index.search(*np.nonzero(queries))))
    )
    scores = queries @ matrix
    expected = [
        (q, i, float(scores[q, i]))
        for q, i in np.argwhere(scores >= thresholds).tolist()
    ]
    assert 100 < len(expected) < scores.size / 2
    assert_same_rows(actual, expected)


def test_all_passages_are_queried_and_only_retrieved_items_are_reported(monkeypatch):
    query_term_counts = []

    def fake_empty_search(index, queries, terms):
        query_term_counts.append(np.bincount(queries).tolist())
        return [], [], []

    monkeypatch.setattr(InvertedIndex, "search", fake_empty_search)
    assert find_leaks(random_text(7, 100), random_text(8, 10), random_text(1, 40)) == [
        [],
        [],
        [],
    ]
    # Passages are 40-word windows with a stride of 26, and n words yield n - 3 four-grams.
    assert query_term_counts == [[37, 37, 37, 19, 7, 37]]


def test_detects_13_word_overlap_at_any_offset_but_not_12_word_overlap():
    item = random_words(1, 40)
    for length, expected in ((13, [1]), (12, [])):
        ngrams = [" ".join(item[n % 28 : n % 28 + length]) for n in range(90)]
        texts = [
            f"{random_text(7, n)} {ngram} {random_text(8, n % 3 * 30)}"
            for n, ngram in enumerate(ngrams)
        ]
        actual = [[leak["item_id"] for leak in leaks] for leaks in find_leaks(*texts)]
        assert actual == [expected] * 90


def test_detects_edited_and_reformatted_copies_but_not_reordered_words():
    item = random_words(1, 40)
    edited = " ".join("other" if n % 10 == 9 else word for n, word in enumerate(item))
    (partial_leak,), (full_leak,), reordered_leaks = find_leaks(
        edited, ",\n".join(item).upper(), " ".join(reversed(item))
    )
    assert (partial_leak["question_overlap"], partial_leak["shares_run"]) == (
        0.9,
        False,
    )
    assert (
        full_leak["question_overlap"],
        full_leak["answer_overlap"],
        reordered_leaks,
    ) == (1, None, [])


@pytest.mark.parametrize(
    "sizes", [*((size, 0) for size in range(8, 19)), (60, 0), (10, 6), (5, 20)], ids=str
)
def test_retrieval_finds_every_edited_copy_that_passes_verification(sizes):
    # Generate items from common and rare words, then copies with substitutions, deletions or insertions.
    rng = Random(str(sizes))
    common_words = random_words(0, 6)
    items = [
        [
            rng.choice([word, rng.choice(common_words)])
            for word in random_words(n + 1, sum(sizes))
        ]
        for n in range(20)
    ]
    rows = [
        (n, " ".join(w[: sizes[0]]), " ".join(w[sizes[0] :]))
        for n, w in enumerate(items)
    ]
    table = pa.table(list(zip(*rows)), ["item_id", "question", "answer"])
    rules = ContaminationRules()
    benchmark = BenchmarkIndex(table, rules)
    texts = []
    for n in range(400):
        edited = list(items[n % 20])
        for position in rng.sample(
            range(len(edited)), rng.randint(1, 1 + len(edited) // 8)
        ):
            edited[position] = rng.choice(
                ["other", "", f"{edited[position]} {random_text(99, n % 97)}"]
            )
        texts.append(
            " ".join([random_text(98, n % 53), *edited, random_text(97, n % 3 * 30)])
        )

    actual, expected = {}, {}
    for n, leaks in enumerate(benchmark.leaks(pa.array(texts)).to_pylist()):
        actual |= {
            n: tuple(leak.values())[2:] for leak in leaks if leak["item_id"] == n % 20
        }
        token_hashes, _ = hash_alphanumeric_tokens(pa.array([texts[n]]))
        all_passages = dict.fromkeys(
            range(0, len(token_hashes), rules.passage_step), 0.0
        )
        if verified_leak := benchmark._verify(token_hashes, n % 20, all_passages):
            expected[n] = verified_leak[1:]
    assert len(expected) > 50
    assert actual == expected


@pytest.mark.parametrize("sizes", [(3, 2), (2, 3), (3, 3), (1, 6), (0, 5)], ids=str)
def test_detects_question_or_answer_shorter_than_ngram_at_any_offset(sizes):
    question = random_text(1, sizes[0])
    answer = random_text(2, sizes[1])
    items = pa.table(
        {"item_id": [1, 2], "question": [question, QUESTION], "answer": [answer, ""]}
    )
    texts = [
        f"{random_text(7, n)} {question} is {answer} {random_text(8, n % 2 * 30)}"
        for n in range(90)
    ]
    actual = (
        BenchmarkIndex(items, ContaminationRules())
        .leaks(pa.array([*texts, question, ""]))
        .to_pylist()
    )
    assert [[leak["item_id"] for leak in leaks] for leaks in actual] == [[1]] * 90 + [
        [],
        [],
    ]


def test_short_question_is_flagged_only_when_answer_is_nearby():
    far_apart = f"{QUESTION} {random_text(9, 200)} the Blue Wend"
    adjacent = f"Q: {QUESTION} A: The blue Wend."
    (leak,), *other_results = find_leaks(adjacent, QUESTION, far_apart, "Yes or no?")
    assert (leak["item_id"], leak["question_overlap"], leak["answer_overlap"]) == (
        2,
        1,
        1,
    )
    assert other_results == [[], [], []]


@pytest.mark.parametrize("index_bytes", [250, 10_000], ids=["three passes", "one pass"])
def test_find_contamination_handles_edge_cases(spark, index_bytes):
    items = [
        *[(1, random_text(1, 40))] * 2,
        (2, random_text(2, 20)),
        (None, random_text(3, 20)),
        (5, None),
    ]
    items = add_conflicting_columns(
        make_df(spark, items, "item_id long, text string"), "question", "answer"
    )
    contaminated = [
        (
            90,
            f"{random_text(9, 50_000)} {random_text(2, 20)} {random_text(1, 40)}",
            [1, 2],
        ),
        *[(91, random_text(3, 20), [None])] * 4,
    ]
    clean = edge_case_rows()
    docs = add_conflicting_columns(
        documents(spark, clean + [row[:2] for row in contaminated]), "contaminated"
    )
    result = find_contamination(docs, items, index_bytes=index_bytes)
    expected = [(n, False, []) for n, _ in clean] + [
        (n, True, ids) for n, _, ids in contaminated
    ]
    assert_same_rows(
        result.select("doc_id", "contaminated", "leaked_items.item_id"), expected
    )
    assert_extra_columns_survive(result)
    assert find_contamination(docs.limit(0), items).collect() == []
    assert (
        find_contamination(docs, items.limit(0)).filter("contaminated").collect() == []
    )


def test_scores_are_independent_of_pass_count(spark):
    rows = [
        (
            n,
            f"{random_text(50, n % 4)} {random_text(n, 9 + 5 * n)}",
            random_text(60 + n, n),
        )
        for n in range(4)
    ]
    invalid_rows = [(8, random_text(50, 2), None), (9, None, None)]
    items = make_df(
        spark,
        [*rows, rows[0], *invalid_rows],
        "item_id long, text string, answer string",
    )
    docs = documents(
        spark, [(n, f"{question} {answer}") for n, question, answer in rows]
    )
    single_pass, multi_pass = (
        find_contamination(docs, items, answer="answer", index_bytes=size)
        .selectExpr("doc_id", "inline(leaked_items)")
        .collect()
        for size in (10_000, 200)
    )
    assert len(single_pass) == len(rows)
    assert sorted(multi_pass) == sorted(single_pass)


def test_benchmark_contamination_matches_brute_force_ngram_overlap(spark, medium_dir):
    def read_ngrams(table: str, id_column: str) -> dict[int, set]:
        ngrams_by_id = {}
        for row in pq.read_table(f"{medium_dir}/{table}.parquet").to_pylist():
            tokens = "".join(
                c if c.isalnum() else " " for c in row["text"].lower()
            ).split()
            ngrams_by_id[row[id_column]] = set(zip(*(tokens[n:] for n in range(13))))
        return ngrams_by_id

    items = read_ngrams("benchmark", "item_id")
    expected = [
        (
            doc_id,
            sorted(
                item_id
                for item_id, item_ngrams in items.items()
                if doc_ngrams & item_ngrams
            ),
        )
        for doc_id, doc_ngrams in read_ngrams("documents", "doc_id").items()
    ]
    result = benchmark_contamination(spark, medium_dir)
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(result.select("doc_id", "item_ids"), expected)
