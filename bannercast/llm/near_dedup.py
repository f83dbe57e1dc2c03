"""Near-duplicate document detection using the Jaccard similarity of word shingles."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bannercast.llm.chosen_path import (
    ForestConfig,
    find_candidate_groups,
    compute_minhash_signature,
)
from bannercast.llm.groups import broadcast_if_small, find_connected_components
from bannercast.llm.shingles import verify_candidate_groups, shingle_sets
from bannercast.llm.workers import to_struct_array, sanitize_text, with_computed_fields
from bannercast.operators.skew import splittable_join
from bannercast.storage.scratch import materialize, scratch_scope


def find_near_duplicates(
    docs: DataFrame,
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    descents: int = 3,
    small_node: int = 256,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row, reading only the ID and text.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their full shingle sets is at least ``threshold``. ``component_id`` is the
    smallest integer ID in a connected component of matches, and that document is marked ``kept``.

    A text shorter than ``shingle_words`` yields one shingle. A null text or one without words has
    no shingles and matches nothing. Rows with a null ID also match nothing and are kept. Rows that
    share an ID are treated as one document, with the matches of all their texts.

    Identical shingle sets are deduplicated first. Chosen Path trees then split the distinct sets
    until each node has at most ``small_node`` sets. The forest is sized to find a match with
    probability ``recall``, assuming this takes ``descents`` steps of three levels each. More steps
    are needed only when two texts share nothing but a template used by thousands of others.
    Candidates are verified, so there are no false positives.
    """
    forest_config = ForestConfig.for_recall(threshold, recall, descents, small_node)
    input_df = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        signatures = materialize(_compute_signatures(input_df, shingle_words))
        valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
        distinct_sets = materialize(
            valid_signatures.groupBy("digest").agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.min("tokens").alias("tokens"),
            )
        )
        canonical_ids = distinct_sets.filter("copies > 1").selectExpr(
            "digest", "id AS original"
        )
        exact_pairs = splittable_join(
            valid_signatures, canonical_ids, ["digest"]
        ).select("id", "original")

        candidates = broadcast_if_small(
            find_candidate_groups(distinct_sets, forest_config)
        )
        candidate_docs = materialize(input_df.join(candidates, "id").distinct())
        similar_pairs = verify_candidate_groups(
            candidate_docs, shingle_words, Fraction(threshold).limit_denominator()
        )

        components = find_connected_components(exact_pairs.union(similar_pairs)).toDF(
            "id", "component"
        )
        return persist_result(
            splittable_join(signatures, components, ["id"], "left").selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(component, id) AS component_id",
                "component IS NULL AS kept",
            )
        )


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using its ``find_near_duplicates`` result, leaving one row per kept ID.

    Ties between rows that share an ID are broken by row content. All rows with a null ID are kept.
    """
    duplicate_ids = broadcast_if_small(
        groups.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .filter("count > 1 OR NOT kept")
        .select("doc_id", "kept")
    )
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if (multi_row_ids := duplicate_ids.filter("kept")).isEmpty():
        return unique_docs
    duplicate_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        multi_row_ids, "doc_id", "left_semi"
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> pa.StructArray:
        sizes, digests, minhashes = zip(
            *(
                (
                    len(shingles),
                    xxh3_128_digest(shingles),
                    compute_minhash_signature(shingles),
                )
                for shingles in shingle_sets(texts, shingle_words)
            )
        )
        return to_struct_array(
            n_shingles=pa.array(sizes),
            digest=pa.array(digests),
            tokens=pa.array(minhashes),
        )

    schema = "n_shingles long, digest binary, tokens binary"
    return with_computed_fields(
        docs, compute_batch_signatures, F.col("text"), schema
    ).drop("text")
