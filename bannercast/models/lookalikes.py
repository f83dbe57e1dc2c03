"""Approximate nearest-neighbour search for channels with a similar content mix.

Similarity depends only on shared categories, so candidates are generated by blocking instead of
comparing all pairs within a category. The blocking key, ``facet``, is a subset of a channel's
categories: any single category, or a few chosen by weighted MinHash, so that similar mixes tend to
share facets. For each facet, a channel queries for the channels whose weights have the highest dot
product with its own proportions. Proportions are quantized, which bounds the number of distinct
queries per facet regardless of its popularity, and each query is evaluated once. NN-Descent (Dong
et al., 2011) then checks neighbours of neighbours until the lists converge. The cost is linear in
the number of channels.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.operators.combine import union_all
from bannercast.operators.ranking import top_per_group
from bannercast.operators.skew import splittable_join
from bannercast.plans.run import open_run
from bannercast.plans.samples import count_channel_category_samples
from bannercast.rules import CHANNEL_KEY, DEFAULT_AS_OF
from bannercast.storage.scratch import materialize, scratch_scope

_PAIR_KEY = (*CHANNEL_KEY, "similar_id")
# Sizes of the sampled facets, and the number of quantization steps for proportions.
_FACET_SIZES = (2, 3)
_STEPS = 4


def find_lookalikes(
    counts: DataFrame,
    top_k: int = 5,
    num_hashes: int = 8,
    num_neighbours: int = 10,
    tolerance: float = 0.02,
) -> DataFrame:
    """Find each channel's ``top_k`` most similar channels from its ``samples`` per category.

    Cosine similarities are exact, and a channel gets fewer than ``top_k`` results only if too few
    similar channels exist. Neighbour selection is approximate: recall improves with ``num_hashes``
    (facet sampling rounds) and ``num_neighbours`` (list size during refinement). Iteration stops
    when the fraction of new results is at most ``tolerance``.
    """
    num_neighbours = max(num_neighbours, top_k)
    with scratch_scope(counts.sparkSession) as keep_result:
        vectors = materialize(_build_unit_vectors(counts))
        pairs = _generate_candidate_pairs(
            materialize(_sample_facets(vectors, num_hashes)), top_k
        )
        neighbours = materialize(
            _select_nearest_neighbours(_compare(pairs, vectors), num_neighbours)
        )
        while True:
            new_pairs = _find_two_hop_neighbours(neighbours, num_neighbours).join(
                neighbours, list(_PAIR_KEY), "left_anti"
            )
            existing_pairs = neighbours.withColumn("is_new", F.lit(False))
            neighbours = materialize(
                _select_nearest_neighbours(
                    union_all([existing_pairs, _compare(new_pairs, vectors)]),
                    num_neighbours,
                )
            )
            top_neighbours = neighbours.filter(F.col("place") <= top_k)
            new_count, total_count = top_neighbours.agg(
                F.count_if("is_new"), F.count("*")
            ).first()
            if new_count <= tolerance * total_count:
                return keep_result(
                    top_neighbours.select(
                        *CHANNEL_KEY, "place", "similar_id", "similarity"
                    )
                )


def _generate_candidate_pairs(facets: DataFrame, top_k: int) -> DataFrame:
    """Pair each channel with the top matches for each of its facet queries."""
    query_key = ["platform", "facet", "proportions"]
    dot_product = _array_sum(F.zip_with("proportions", "weights", lambda x, y: x * y))
    candidates = facets.selectExpr(
        "platform", "facet", "weights", "streamer_id AS similar_id"
    )
    queries = facets.select(*query_key).distinct()
    matches = splittable_join(candidates, queries, ["platform", "facet"])
    # Keep one extra match, since a channel may match its own query.
    top_matches = top_per_group(
        matches, query_key, [dot_product.desc(), "similar_id"], top_k + 1
    )
    return splittable_join(
        facets, top_matches.select(*query_key, "similar_id"), query_key
    )


def _find_two_hop_neighbours(neighbours: DataFrame, num_neighbours: int) -> DataFrame:
    """Pair each channel with the neighbours of its forward and closest reverse neighbours.

    Those reverse neighbours are also included as candidates.
    """
    forward_edges = neighbours.selectExpr(*CHANNEL_KEY, "similar_id AS via")
    reverse_edges = neighbours.selectExpr(
        "platform", "similar_id AS streamer_id", "streamer_id AS via", "similarity"
    )
    top_reverse_edges = top_per_group(
        reverse_edges, CHANNEL_KEY, [F.desc("similarity"), "via"], num_neighbours
    )
    next_hops = neighbours.selectExpr("platform", "streamer_id AS via", "similar_id")
    two_hop_pairs = splittable_join(
        union_all([forward_edges, top_reverse_edges]), next_hops, ["platform", "via"]
    )
    return union_all(
        [two_hop_pairs, top_reverse_edges.withColumn("similar_id", F.col("via"))]
    )


def _compare(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    candidate_vectors = vectors.selectExpr(
        "platform",
        "streamer_id AS similar_id",
        "map_from_arrays(mix.game_id, mix.weight) AS other",
    )
    cosine = _array_sum(
        F.expr("transform(mix, own -> own.weight * zeroifnull(other[own.game_id]))")
    )
    distinct_pairs = (
        pairs.filter("streamer_id <> similar_id").select(*_PAIR_KEY).distinct()
    )
    return (
        splittable_join(distinct_pairs, candidate_vectors, ["platform", "similar_id"])
        .join(vectors, list(CHANNEL_KEY))
        .select(
            *_PAIR_KEY,
            F.least(cosine, F.lit(1.0)).alias("similarity"),
            F.expr("true AS is_new"),
        )
    )


def _select_nearest_neighbours(
    scored_pairs: DataFrame, num_neighbours: int
) -> DataFrame:
    """Keep each channel's nearest neighbours. Existing ones win ties, to ensure convergence."""
    sort_order = [F.desc("similarity"), "is_new", "similar_id"]
    return top_per_group(scored_pairs, CHANNEL_KEY, sort_order, num_neighbours).filter(
        "similarity > 0"
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _build_unit_vectors(counts: DataFrame) -> DataFrame:
    """Build each channel's L2-normalized category vector (``mix``), sorted by descending weight.

    The vector has at most one entry per listed category.
    """
    normalized_entry = (
        "struct(entry.game_id AS game_id, entry.samples / length AS weight)"
    )
    return (
        counts.groupBy(*CHANNEL_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("samples", "game_id")), asc=False
            ).alias("mix"),
            F.sqrt(F.sum(F.pow("samples", 2))).alias("length"),
        )
        .selectExpr(*CHANNEL_KEY, f"transform(mix, entry -> {normalized_entry}) AS mix")
    )


def _sample_facets(vectors: DataFrame, num_hashes: int) -> DataFrame:
    """Return one row per channel and ``facet``, with its ``weights`` and quantized ``proportions``.

    Each round hashes every category to an exponential variate that is the same for all channels,
    and divides it by the category's squared weight in the channel. The categories with the
    smallest resulting keys form the facets.
    """
    exp_variate = "-ln((pmod(xxhash64(entry.game_id, draw), 1000000) + 0.5D) / 1000000)"
    keyed_entries = f"transform(mix, entry -> struct({exp_variate} / pow(entry.weight, 2), entry AS entry))"
    prefixes = ", ".join(
        f"sort_array(slice(finish, 1, {size}))" for size in _FACET_SIZES
    )
    rankings = f"transform(sequence(1, {num_hashes:d}), draw -> sort_array({keyed_entries}).entry)"
    sampled_facets = f"flatten(transform({rankings}, finish -> array({prefixes})))"

    def quantize(weight: Column) -> Column:
        return F.rint(weight / F.array_max("weights") * _STEPS).cast("int")

    all_facets = f"array_distinct(concat(transform(mix, entry -> array(entry)), {sampled_facets}))"
    return (
        vectors.selectExpr(*CHANNEL_KEY, f"explode({all_facets}) AS part")
        .selectExpr(*CHANNEL_KEY, "part.game_id AS facet", "part.weight AS weights")
        .withColumn("proportions", F.transform("weights", quantize))
    )


def approx_lookalike_channels(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find each channel's five closest matches by recent content, as campaign substitutes.

    ``similarity`` is the cosine similarity of the two channels' sample counts per category. Only
    channels on the same platform are compared.
    """
    run = open_run(spark, data_dir, as_of)
    return find_lookalikes(
        count_channel_category_samples(run.samples, run.broadcasts, run.sources)
    )
