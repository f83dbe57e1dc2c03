"""A bag-of-subwords toxicity classifier, based on Joulin et al. and Bojanowski et al. (2017).

The embeddings of a text's hashed character n-grams are averaged, and a linear softmax layer maps
the average to a probability. Both are trained jointly. A misspelt or inflected insult shares most
of its n-grams with the forms seen in training, so it gets a similar score.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannercast.llm.arrays import distinct, from_lists, row_numbers, row_sums, to_lists
from bannercast.llm.shingles import shingle_sets
from bannercast.llm.text import hash_char_ngrams
from bannercast.llm.workers import (
    Batches,
    map_chunks,
    chunks,
    to_struct_array,
    map_batches,
    sanitize_text,
    with_computed_fields,
)
from bannercast.storage.scratch import materialize, scratch_scope

_NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Pad each average with this many zero vectors so a single n-gram cannot dominate a short text.
_PADDING = 200
_SIGNS = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Every bucket with a G statistic of at least ``min_clearness`` gets an embedding, with no cap on
    vocabulary size; the default is the standard 5% significance level. Training holds one entry in
    memory for each selected bucket in each example.
    """

    examples_per_class: int = 3000
    min_clearness: float = 3.84
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.03
    weight_decay: float = 3e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the vocabulary's n-gram buckets, plus a clean/toxic softmax layer.

    Out-of-vocabulary buckets map to the zero vector, which still counts towards the average.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        margin_sums = np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts))
        for hashes, offsets in hash_char_ngrams(texts, _NGRAM_SIZES):
            margin_sums += row_sums(
                self._margins.take(_hash_to_bucket(hashes)), offsets, np.float64
            )
            ngram_counts += np.diff(offsets)
        margin = margin_sums / (ngram_counts + _PADDING) + (self.bias[1] - self.bias[0])
        return pa.array((1 + np.tanh(margin / 2)) / 2)

    @cached_property
    def _margins(self) -> np.ndarray:
        """Per-bucket logit margins. The layer is linear, so it can be applied before averaging."""
        margins = np.zeros(_NUM_BUCKETS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and an ``is_toxic`` flag (score >= ``threshold``).

    A text with no letters, including an empty or null one, maps to the zero vector, so its score
    depends only on the bias. Does not shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        scores = map_chunks(broadcast_model.value.score, texts)
        return to_struct_array(toxicity=scores, is_toxic=scores.to_numpy() >= threshold)

    return with_computed_fields(
        docs, score_batch, sanitize_text(text_col), "toxicity double, is_toxic boolean"
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on up to ``training.examples_per_class`` documents from each class.

    ``labels`` has a ``doc_id`` and a label of 0 (clean) or 1 (toxic); other rows are ignored, and
    conflicting labels resolve to 1. Examples are sampled by a hash of the id and deduplicated, and
    the classes are weighted equally. If no feature separates them, e.g. when one class is missing,
    every text scores 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sampled = _sample_examples(
            docs, labels, text_col, label_col, training.examples_per_class
        )
        examples = materialize(_deduplicate_by_minhash(sampled))
        buckets, feature_scores = _select_vocabulary(examples, training.min_clearness)
        if not len(buckets):
            return ToxicityModel(
                buckets, np.zeros((0, 1)), np.zeros((1, 2)), np.zeros(2)
            )
        features, classes = _build_features(examples, buckets)
    return ToxicityModel(
        buckets, *_fit_parameters(features, classes, feature_scores, training)
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - _BUCKET_BITS)


def _extract_ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = zip(*hash_char_ngrams(texts, _NGRAM_SIZES))
    return np.concatenate(list(map(row_numbers, offsets))), _hash_to_bucket(
        np.concatenate(hashes)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, text_col: str, label_col: str, limit: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    clean, toxic = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", F.col(text_col).alias("text"))
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one example per MinHash and label.

    Otherwise, every word in a heavily duplicated toxic text would appear to be toxic.
    """

    def compute_minhash(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            kind=pa.array(
                [shingles[:1].tobytes() for shingles in shingle_sets(texts, words=3)]
            )
        )

    return (
        with_computed_fields(examples, compute_minhash, F.col("text"), "kind binary")
        .groupBy("kind", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias("text"))
    )


def _select_vocabulary(
    examples: DataFrame, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly associated with either class, and their feature scores.

    With an embedding for every bucket, the model would overfit to rare words. Buckets are selected
    by a G-test on their per-class document frequencies. The feature score is the G statistic times
    the absolute log ratio of those frequencies.
    """

    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros((2, _NUM_BUCKETS), np.int32)
        for batch in batches:
            for label in (0, 1):
                for texts in chunks(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    rows, buckets = _extract_ngram_buckets(texts)
                    doc_buckets = distinct(rows << _BUCKET_BITS | buckets) & (
                        _NUM_BUCKETS - 1
                    )
                    np.add.at(doc_freqs[label], doc_buckets, np.int32(1))
        seen_buckets = np.flatnonzero(doc_freqs.any(axis=0))
        yield pa.record_batch(
            [seen_buckets, *doc_freqs[:, seen_buckets]], ["bucket", "clean", "toxic"]
        )

    counts = materialize(
        map_batches(examples, count_doc_freqs, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_rate = total_toxic / (total_clean + total_toxic)
    g_statistic = 2 * sum(
        count * F.log(F.greatest(count, F.lit(1)) / ((clean + toxic) * expected_rate))
        for count, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    log_ratio = F.log((toxic / toxic_rate + 1) / (clean / (1 - toxic_rate) + 1))
    vocabulary = (
        counts.filter(g_statistic >= min_g_statistic)
        .select("bucket", (g_statistic * F.abs(log_ratio)).alias("trust"))
        .toArrow()
        .sort_by("bucket")
    )
    return vocabulary["bucket"].to_numpy(), vocabulary["trust"].to_numpy()


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse CSR matrix with one row per example and one column per vocabulary bucket."""

    columns: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    def row_totals(self, column_weights: np.ndarray) -> np.ndarray:
        return row_sums(
            self.shares * column_weights[self.columns], self.offsets, np.float32
        )

    def column_totals(self, row_weights: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.holders), np.float32)
        np.add.at(
            totals,
            self.columns,
            self.shares * np.repeat(row_weights, np.diff(self.offsets)),
        )
        return totals

    @cached_property
    def holders(self) -> np.ndarray:
        return np.bincount(self.columns)


def _build_features(
    examples: DataFrame, buckets: np.ndarray
) -> tuple[_SparseFeatures, np.ndarray]:
    """Return each example's normalized n-gram frequency per bucket, and its class label."""
    vocab_size = len(buckets)

    def vectorize_batches(batches: Batches) -> Batches:
        bucket_to_column = np.full(_NUM_BUCKETS, vocab_size, np.int32)
        bucket_to_column[buckets] = np.arange(vocab_size)

        def vectorize(texts: pa.Array) -> pa.StructArray:
            rows, ngram_buckets = _extract_ngram_buckets(texts)
            ngram_counts = np.bincount(rows)
            columns = bucket_to_column[ngram_buckets]
            flat_indices, counts = np.unique(
                (rows * vocab_size + columns)[columns < vocab_size], return_counts=True
            )
            rows, columns = np.divmod(flat_indices, vocab_size)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            return to_struct_array(
                columns=to_lists(columns.astype(np.int32), offsets),
                shares=to_lists(
                    (counts / (ngram_counts[rows] + _PADDING)).astype(np.float32),
                    offsets,
                ),
            )

        for batch in batches:
            yield batch.drop_columns("text").append_column(
                "bag", map_chunks(vectorize, batch["text"])
            )

    keyed_examples = examples.select(
        F.xxhash64("doc_id").alias("order"), "label", "text"
    )
    schema = (
        "order long, label int, bag struct<columns: array<int>, shares: array<float>>"
    )
    table = (
        map_batches(keyed_examples, vectorize_batches, schema)
        .toArrow()
        .flatten()
        .sort_by("order")
    )
    columns, offsets = from_lists(table["bag.columns"].combine_chunks())
    frequencies, _ = from_lists(table["bag.shares"].combine_chunks())
    return _SparseFeatures(columns, frequencies, offsets), table["label"].to_numpy()


def _fit_parameters(
    features: _SparseFeatures,
    classes: np.ndarray,
    feature_scores: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly fit the embeddings, weights and bias by minimizing cross-entropy with Adam.

    Each embedding is scaled by its feature score, so weight decay keeps weak features near zero,
    and divided by the median n-gram frequency, so training is independent of text length.
    """
    median_freq = np.median(
        features.column_totals(np.ones(len(classes), np.float32)) / features.holders
    )
    scale = (feature_scores / feature_scores.max() / median_freq).astype(np.float32)[
        :, None
    ]
    targets = np.eye(2, dtype=np.float32)[classes]
    sample_weights = (0.5 / np.bincount(classes))[classes, None].astype(np.float32)

    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (len(feature_scores), training.dimensions)).astype(
        np.float32
    )
    weights = rng.normal(0, 0.3, (training.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    optimizers = [_Adam(values) for values in (vectors, weights, bias)]
    for step in range(training.steps):
        # With two classes, only the logit difference matters and the errors are equal and opposite.
        embeddings = scale * vectors
        margins = features.row_totals(embeddings @ (weights[:, 1] - weights[:, 0]))
        errors = sample_weights * (
            _softmax(np.outer(margins / 2, _SIGNS) + bias) - targets
        )
        bucket_errors = np.outer(features.column_totals(errors[:, 1]), _SIGNS)
        gradients = (
            scale * (bucket_errors @ weights.T) + training.weight_decay * vectors,
            embeddings.T @ bucket_errors + training.weight_decay * weights,
            errors.sum(axis=0),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.descend(
                gradient, training.learning_rate * (1 - step / training.steps)
            )
    return scale * vectors, weights, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a parameter array in place."""

    # Early gradients are large, so a slowly decaying average would stall later updates.
    _MEAN_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.9, 1e-8

    def __init__(self, values: np.ndarray):
        self._values, self._steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient**2 - self._square)
        first_moment = self._mean / (1 - self._MEAN_DECAY**self._steps)
        second_moment = self._square / (1 - self._SQUARE_DECAY**self._steps)
        self._values -= (
            learning_rate * first_moment / (np.sqrt(second_moment) + self._EPSILON)
        )
