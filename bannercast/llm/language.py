"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. All filters use the same hash functions
and are stored bit-sliced, one bit per language, so a single probe returns a bitmask of all
languages that contain an n-gram. The language with the highest match rate is predicted.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bannercast.llm.arrays import row_numbers
from bannercast.llm.text import hash_char_ngrams, has_letter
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

UNDETERMINED = "und"
# At the default filter size, this many languages take 64 MB.
MAX_LANGUAGES = 256

_NGRAM_SIZES = range(1, 5)
# One odd multiplier per hash function, below 2^31 so that Spark's products fit in a long.
_MULTIPLIERS = (0x5BD1E995, 0x27D4EB2F, 0x165667B1)
_MASK_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: language ``i`` uses bit ``i % 8`` of ``planes[i // 8, slot]``."""

    languages: list[str]
    planes: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each filter, estimated from its fill ratio."""
        bit_counts = [
            np.bincount(plane, minlength=256) @ _MASK_TO_BITS for plane in self.planes
        ]
        return (
            np.ravel(bit_counts)[: len(self.languages)] / self.planes.shape[1]
        ) ** len(_MULTIPLIERS)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language.

        Hit rates are corrected for each filter's false positive rate. Otherwise, languages with
        more saturated filters would score highest on texts that match no filter well.
        """
        slot_bits = self.planes.shape[1].bit_length() - 1
        hits = np.zeros((len(texts), len(self.planes), 8))
        ngram_counts = np.zeros((len(texts), 1))
        for hashes, offsets in hash_char_ngrams(texts, _NGRAM_SIZES):
            slots = [
                (hashes * multiplier) >> (32 - slot_bits) for multiplier in _MULTIPLIERS
            ]
            bin_offsets = row_numbers(offsets) * 256
            for plane_idx, plane in enumerate(self.planes):
                masks = reduce(np.bitwise_and, map(plane.take, slots))
                counts = np.bincount(bin_offsets + masks, minlength=256 * len(texts))
                hits[:, plane_idx] += counts.reshape(-1, 256) @ _MASK_TO_BITS
            ngram_counts[:, 0] += np.diff(offsets)
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            ngram_counts, 1
        )
        fp_rates = self.false_positive_rates
        return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self.languages, UNDETERMINED])
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            contains_letter = has_letter(texts)
            match_rates = self.shares(texts)[contains_letter].clip(0, 1)
            best_idx[contains_letter], scores[contains_letter] = match_rates.argmax(
                axis=1
            ), match_rates.max(axis=1)
        return to_struct_array(language=labels.take(best_idx), language_score=scores)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add ``language`` and ``language_score``, the fraction of n-grams that match that language.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if no
    language was trained. Ties are broken by most training documents, then by language name.
    Does not shuffle.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    return with_computed_fields(
        docs,
        lambda texts: map_chunks(broadcast_filters.value.identify, texts),
        sanitize_text(text_col),
        "language string, language_score double",
    )


def train_language_filters(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    docs_per_language: int = 5000,
    slot_bits: int = 21,
    min_frequency: float = 2e-6,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Train filters on about ``docs_per_language`` documents per label, sampled by text hash.

    Unlabelled rows are ignored. An n-gram is added to a language's filter if its relative frequency
    there is at least ``min_frequency`` and at least ``min_ratio`` of its maximum across languages.
    The first threshold bounds the filter's load; the second excludes quotations and label noise.
    """
    labelled = docs.select(
        sanitize_text(text_col).alias("text"),
        F.col(label_col).cast("string").alias("label"),
    ).filter("label IS NOT NULL")
    label_counts_df = (
        labelled.groupBy("label").count().orderBy(F.desc("count"), "label")
    )
    label_counts = dict(label_counts_df.take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    planes = np.zeros((-(-len(label_counts) // 8), 1 << slot_bits), np.uint8)
    if label_counts:
        language_idx = (
            F.array_position(F.lit(list(label_counts)), F.col("label")) - 1
        ).cast("int")
        bucket = F.pmod(
            F.xxhash64("text"), F.get(F.lit(list(label_counts.values())), language_idx)
        )
        sample = labelled.filter(bucket < docs_per_language).select(
            language_idx.alias("language"), "text"
        )
        with scratch_scope(docs.sparkSession):
            ngrams = _select_distinctive_ngrams(
                materialize(_count_ngrams(sample)), min_frequency, min_ratio
            )
            plane, slot, mask = _build_slot_masks(ngrams, slot_bits).toArrow().columns
        planes[plane.to_numpy(), slot.to_numpy()] = mask.to_numpy()
    return LanguageFilters(list(label_counts), planes)


def _count_ngrams(sample: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                text_chunks = chunks(batch["text"].filter(languages == language))
                hashes = [
                    arr
                    for chunk in text_chunks
                    for arr, _ in hash_char_ngrams(chunk, _NGRAM_SIZES)
                ]
                ngrams, counts = np.unique(np.concatenate(hashes), return_counts=True)
                columns = [
                    np.full(len(ngrams), language),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["language", "gram", "count"])

    partial_counts = map_batches(
        sample, count_per_batch, "language int, gram long, count long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _select_distinctive_ngrams(
    counts: DataFrame, min_frequency: float, min_ratio: float
) -> DataFrame:
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("frequency", F.col("count") / F.col("total"))
        .filter(F.col("frequency") >= min_frequency)
        .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
        .filter(F.col("frequency") >= min_ratio * F.col("highest"))
    )


def _build_slot_masks(ngrams: DataFrame, slot_bits: int) -> DataFrame:
    slots = [
        F.shiftright(F.col("gram") * multiplier % 2**32, 32 - slot_bits)
        for multiplier in _MULTIPLIERS
    ]
    return (
        ngrams.select("language", F.explode(F.array(*slots)).alias("slot"))
        .groupBy(F.expr("language DIV 8"), "slot")
        .agg(F.bit_or(F.expr("shiftleft(1, language % 8)")))
    )
