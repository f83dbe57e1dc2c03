"""Tests for the toxicity and language classifiers, covering held-out accuracy and edge cases."""

from collections import Counter
from itertools import groupby
from unicodedata import category
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from bannercast.llm.language import (
    LanguageFilters,
    identify_language,
    train_language_filters,
)
from bannercast.llm.queries import document_languages, toxicity_scores
from bannercast.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.llm.support import (
    assert_extra_columns_survive,
    edge_case_rows,
    documents,
    random_text,
    add_conflicting_columns,
    random_words,
)
from tests.support import make_df

# Synthetic insults used as test data.
INSULTS = ["grumblewort", "snarkfiend", "blatherskunk"]
LABELS = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (n, random_text(n, 40) + f" {INSULTS[n % 3]}" * 2 * (n % 4 == 0))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (999, 1),
        (300, 0),
        (301, 0),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, rows[0], (300, None), (301, "")]), "toxic"
    )
    config = TrainingConfig(examples_per_class=150)
    return train_toxicity(
        docs, make_df(spark, labels + edge_case_labels, LABELS), training=config
    )


def reference_ngram_hashes(text: str | None, sizes: range) -> list[int]:
    """Hash each word's n-grams one character at a time, using 0 to mark word boundaries."""
    hashes = []
    for is_word, chars in groupby(
        text or "", key=lambda char: category(char)[0] in "LM"
    ):
        word = [0, *(ord(char.lower()[0]) for char in chars), 0] if is_word else []
        ngrams = (
            word[i : i + size] for size in sizes for i in range(len(word) - size + 1)
        )
        for first, *rest in filter(any, ngrams):
            value = first * 0x9E3779B1 % 2**32
            for size, code_point in enumerate(rest, 2):
                value = ((value ^ value >> 15) + code_point + size) * 0x9E3779B1 % 2**32
            hashes.append(value)
    return hashes


def short_rows() -> list[tuple]:
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 1000]
    return rows + [
        (100 + n, f"{random_text(n, 30)} {insult}") for n, insult in enumerate(INSULTS)
    ]


def test_toxicity_scores_match_softmax_of_mean_embedding(spark, toxicity_model):
    embeddings = dict(zip(toxicity_model.buckets.tolist(), toxicity_model.embeddings))
    for row in score_toxicity(documents(spark, short_rows()), toxicity_model).collect():
        ngrams, zeros = reference_ngram_hashes(row.text, range(3, 7)), np.zeros(
            len(toxicity_model.weights)
        )
        mean = sum((embeddings.get(ngram >> 10, 0) for ngram in ngrams), zeros) / (
            len(ngrams) + 200
        )
        exp_logits = np.exp(mean @ toxicity_model.weights + toxicity_model.bias)
        assert row.toxicity == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_language_predictions_match_exact_ngram_sets(spark):
    texts = {
        "latin": random_text(0, 300),
        "vowels": "aei oua eau " * 9,
        "korean": "한국어 日本語 école",
    }
    counts = {
        lang: Counter(reference_ngram_hashes(text, range(1, 5)))
        for lang, text in texts.items()
    }
    freqs = {
        lang: {g: n / counter.total() for g, n in counter.items()}
        for lang, counter in counts.items()
    }
    profiles = {
        lang: {
            g
            for g in freq
            if 4 * freq[g] >= max(other.get(g, 0) for other in freqs.values())
        }
        for lang, freq in sorted(freqs.items())
    }
    filters = train_language_filters(
        make_df(spark, list(texts.items()), "lang string, text string")
    )
    for row in identify_language(documents(spark, short_rows()), filters).collect():
        ngrams = reference_ngram_hashes(row.text, range(1, 5))
        hits = {
            lang: sum(g in profile for g in ngrams)
            for lang, profile in profiles.items()
        }
        assert row.language == (max(hits, key=hits.get) if ngrams else "und")
        assert row.language_score == pytest.approx(
            max(hits.values()) / len(ngrams or [0]), abs=1e-5
        )


def test_unseen_misspellings_of_insults_score_as_toxic(toxicity_model):
    unseen = ["grumblewart", "Snarkfiends", "blatherrskunk"]
    toxic = [
        f"{word} {random_text(900 + n, 30)} {word}" for n, word in enumerate(unseen)
    ]
    assert min(toxicity_model.score(pa.array(toxic)).to_pylist()) >= 0.7
    clean = [random_text(n, 40) for n in range(1000, 1100)]
    assert max(toxicity_model.score(pa.array(clean)).to_pylist()) < 0.7


def test_model_learns_rare_insult_despite_near_duplicates(spark):
    clean = [random_text(n, 100) for n in range(200)]
    near_duplicates = [
        f"{random_text(777, 400)} {n}" + " grumblewort" * 8 for n in range(200)
    ]
    rare = [random_text(n, 100) + " snarkfiend" * 2 for n in range(500, 520)]
    docs = documents(spark, enumerate(clean + near_duplicates + rare))
    model = train_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id >= 200) AS toxic")
    )
    assert (
        model.score(pa.array([random_text(999, 100) + " snarkfiend" * 2]))[0].as_py()
        >= 0.7
    )


def test_model_learns_rare_insults_in_large_lexicon(spark):
    # Synthetic insults: 150 that appear in 24 texts each, and 100 that appear in 12 texts each.
    frequent = random_words(10_001, 150)
    rare = random_words(10_002, 100)
    toxic = [
        f"{random_text(n, 20)} {lexicon[n % len(lexicon)]} {lexicon[(7 * n + 1) % len(lexicon)]}"
        for n, lexicon in enumerate([frequent] * 1800 + [rare] * 600)
    ]
    docs = documents(
        spark, enumerate(toxic + [random_text(n, 22) for n in range(2400, 4800)])
    )
    model = train_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id < 2400) AS toxic")
    )
    unseen = [
        f"{random_text(5000 + n, 20)} {word} {word}" for n, word in enumerate(rare)
    ]
    max_clean_score = max(
        model.score(
            pa.array([random_text(n, 22) for n in range(6000, 6200)])
        ).to_pylist()
    )
    assert max_clean_score < 0.7
    assert min(model.score(pa.array(unseen)).to_pylist()) > max_clean_score


def test_word_seen_only_in_clean_texts_lowers_toxicity(spark):
    suffixes = [" snarkfiend", " snarkfiend kindlywhisk", " kindlywhisk", ""]
    docs = documents(
        spark, [(n, random_text(n, 30) + suffixes[n % 4]) for n in range(400)]
    )
    model = train_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )
    scores = model.score(
        pa.array([random_text(999, 30) + suffix for suffix in suffixes])
    ).to_pylist()
    assert [score >= 0.7 for score in scores] == [True, False, False, False]


def test_scoring_does_not_truncate_long_texts(toxicity_model):
    text = random_text(5, 20_000) + " snarkfiend" * 1500
    assert toxicity_model.score(pa.array([text]))[0].as_py() >= 0.7


def test_score_toxicity_handles_edge_cases(spark, toxicity_model):
    docs = add_conflicting_columns(
        documents(spark, edge_case_rows()), "toxicity", "is_toxic"
    )
    result = score_toxicity(docs, toxicity_model)
    rows = result.collect()
    assert len(rows) == len(edge_case_rows())
    assert all(0 <= row.toxicity < 0.7 and row.is_toxic is False for row in rows)
    assert len({row.toxicity for row in rows if not row.text}) == 1
    assert_extra_columns_survive(result)
    assert score_toxicity(docs.limit(0), toxicity_model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_neutral_when_a_training_class_is_missing(spark, labels):
    docs = documents(spark, [(1, "snarkfiend"), (2, None)])
    scored = score_toxicity(docs, train_toxicity(docs, make_df(spark, labels, LABELS)))
    assert scored.select("toxicity", "is_toxic").collect() == [(0.5, False)] * 2


def test_toxicity_accuracy_on_held_out_documents(spark, large_dir):
    scores = toxicity_scores(spark, large_dir).toPandas()
    assert list(scores.held_out) == [
        crc32(str(n).encode()) % 3 == 1 for n in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.01


def to_synthetic_language(language_index: int, text: str) -> str:
    """Map the letters a-z to a range of Hangul syllables unique to ``language_index``."""
    return text.translate(
        {ord("a") + n: 0xAC00 + 26 * language_index + n for n in range(26)}
    )


def test_identify_language_handles_multiple_filter_slices_and_edge_cases(spark):
    rows = [
        (to_synthetic_language(n % 11, random_text(n, 60)), f"l{n % 11}")
        for n in range(110)
    ]
    rows += [(random_text(n, 60), "latin") for n in range(30)] + [
        (None, "latin"),
        ("unlabelled", None),
    ]
    filters = train_language_filters(
        add_conflicting_columns(make_df(spark, rows, "text string, lang string"))
    )
    unseen = pa.array(
        [to_synthetic_language(n, random_text(500 + n, 5)) for n in range(11)]
    )
    assert filters.identify(unseen).field("language").to_pylist() == [
        f"l{n}" for n in range(11)
    ]
    # No filter matches Greek, so the tie goes to the language with the most documents.
    (unknown,) = filters.identify(pa.array(["λόγος"])).to_pylist()
    assert unknown == {"language": "latin", "language_score": 0}

    docs = add_conflicting_columns(
        documents(spark, edge_case_rows()), "language", "language_score"
    )
    result = identify_language(docs, filters)
    assert len(predictions := result.collect()) == len(edge_case_rows())
    for row in predictions:
        assert (row.language == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.language_score <= 1
    assert_extra_columns_survive(result)
    assert identify_language(docs.limit(0), filters).collect() == []


def test_saturated_bloom_filter_score_is_corrected_for_false_positives():
    bit_planes = (np.random.default_rng(0).random((1, 1 << 16)) < 0.8).astype(np.uint8)
    filters = LanguageFilters(["full"], bit_planes)
    assert filters.false_positive_rates[0] == pytest.approx(0.8**3, abs=0.01)
    text = "".join(map(chr, np.random.default_rng(1).integers(0xAC00, 0xD7A0, 20_000)))
    assert filters.shares(pa.array([text]))[0, 0] == pytest.approx(0, abs=0.03)


def test_language_is_undetermined_without_labels(spark):
    docs = make_df(spark, [("some words", None)], "text string, lang string")
    assert identify_language(docs, train_language_filters(docs)).first()[2:] == (
        "und",
        0,
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = document_languages(spark, medium_dir).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet")
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
