"""Tests for near-duplicate embedding detection against a brute-force reference."""

from math import inf, nan

import numpy as np
import pyarrow as pa

from bannercast.llm.embedding_dedup import RecallAudit, Shard, find_embedding_duplicates
from bannercast.llm.queries import embedding_duplicate_groups
from bannercast.llm.sql import EMBEDDING_DUPLICATE_GROUPS
from tests.llm.support import assert_matches_corpus_sql, add_conflicting_columns
from tests.support import assert_same_rows, make_df


def make_near_duplicate_vectors(
    num_base_vectors: int, num_pairs: int, cluster_size: int
) -> np.ndarray:
    """Generate random vectors, noisy copies on both sides of the threshold, and one dense cluster."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(num_base_vectors, 64))
    near_duplicates = vectors[:num_pairs] + rng.normal(0, 0.3, (num_pairs, 64))
    cluster = vectors[-1] + rng.normal(0, 0.2, (cluster_size, 64))
    return rng.permutation(np.vstack([vectors, near_duplicates, cluster])).astype(
        np.float32
    )


def test_beam_width_increases_until_recall_target_is_met():
    vectors = make_near_duplicate_vectors(6000, 500, 0)
    ids = np.arange(len(vectors))
    keys = [f"{n:05}" for n in ids]
    rows = pa.table(
        {"key": keys, "id": ids, "copies": ids * 0 + 1, "vector": list(vectors)}
    )
    shard = Shard(rows, 0.5)
    (_, low_recall_beam, _), (_, high_recall_beam, recall) = (
        shard.search(shard, RecallAudit(r)) for r in (0.1, 0.95)
    )
    assert low_recall_beam < high_recall_beam < len(vectors) and recall >= 0.95


def test_injected_duplicate_groups_match_brute_force(spark, tmp_path):
    vectors = make_near_duplicate_vectors(900, 300, 300).tolist()
    rows = [*enumerate(vectors + vectors[:40] + vectors[:1] * 100)]
    embeddings = make_df(spark, rows, "vec_id long, embedding array<float>")
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    result = embedding_duplicate_groups(spark, str(tmp_path))
    assert_matches_corpus_sql(result, EMBEDDING_DUPLICATE_GROUPS, tmp_path)


def test_groups_embeddings_by_cosine_similarity(spark):
    def make_vector(degrees: float, norm: float = 1) -> list[float]:
        return [norm * np.cos(np.radians(degrees)), norm * np.sin(np.radians(degrees))]

    # A cosine similarity of 0.95 corresponds to an angle of 18.195 degrees.
    valid_vector_rows = [
        (3, make_vector(0), 1, 1),
        (2, make_vector(18.19, 1e200), 2, 1),
        (1, make_vector(36.38, 1e-200), 1, 1),
        (4, make_vector(54.58), 0, 4),
        *[(6, make_vector(180), 2, 5)] * 2,
        (5, make_vector(180), 2, 5),
        (7, [1.0, 0.0, 0.0], 0, 7),
        (8, [2.0], 1, 8),
        (9, [3.0], 1, 8),
        (None, make_vector(0), 0, None),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    rows = valid_vector_rows + [
        (n, vector, 0, n) for n, vector in enumerate(invalid_vectors, 20)
    ]
    embeddings = make_df(
        spark, [row[:2] for row in rows], "vec_id long, embedding array<double>"
    )
    groups, audits = find_embedding_duplicates(
        add_conflicting_columns(embeddings, "n_links", "vector"), min_shards=2
    )
    assert_same_rows(
        groups,
        [
            (n, n_links, component_id, n == component_id)
            for n, _, n_links, component_id in rows
        ],
    )
    assert {row.recall for row in audits.collect()} == {1}


def test_empty_input_returns_no_groups(spark):
    empty_df = make_df(spark, [], "vec_id long, embedding array<float>")
    assert find_embedding_duplicates(empty_df).groups.collect() == []
