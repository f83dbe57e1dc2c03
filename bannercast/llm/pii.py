"""Pseudonymize personal data (PII) with surrogates, using only built-in Spark functions.

Masks such as ``[EMAIL]`` teach a model to emit masks and make people indistinguishable. Surrogates
preserve the entity kind, script, gender and format of the original value. The mapping is one-to-one
across the corpus, however an entity is written, and no surrogate matches a real entity in it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bannercast.llm.entities import (
    ANY_ENTITY_PATTERN,
    MENTION_PATTERN,
    canonicalize_mention,
    classify_mention,
)
from bannercast.llm.groups import content_key
from bannercast.llm.names import (
    infer_gender,
    classify_person_names,
    extract_context_features,
)
from bannercast.llm.surrogates import (
    match_mention_format,
    derive_hmac_seed,
    generate_surrogate,
)
from bannercast.llm.workers import temp_column_name
from bannercast.operators.skew import splittable_join
from bannercast.storage.scratch import materialize, scratch_scope

_CANDIDATES_PER_ROUND = 3
_MAX_ROUNDS = 20


def replace_personal_data(
    docs: DataFrame, secret_key: bytes, text_col: str = "text"
) -> DataFrame:
    """Add ``safe_text`` and ``entities``, the ``start, end, kind, surrogate`` of each replacement.

    Supported kinds are name, address, email, phone, ssn, ipv4, ipv6, mac and secret, plus card and
    iban when their check digits are valid. Spans are zero-based, end-exclusive code point offsets
    into the original text. Text with no entities, including empty and null text, is unchanged.
    Duplicate rows get the same result. See the ``names`` module for person name detection.

    Output is deterministic for a given key and corpus. The key is embedded in the query plan, so
    treat Spark event logs as being as sensitive as the key itself.
    """
    texts = docs.select(
        content_key(text_col).alias("text_key"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    with scratch_scope(docs.sparkSession) as materialize_result:
        mentions = materialize(
            classify_person_names(materialize(_extract_mentions(texts)), texts)
        )
        surrogates = assign_surrogates(mentions.filter("kind IS NOT NULL"), secret_key)
        replacements = materialize_result(_collect_replacements(mentions, surrogates))

    join_key_col = temp_column_name()
    mentions_col = temp_column_name()
    original_text = F.make_valid_utf8(text_col)
    rewritten_parts = F.zip_with(
        F.split(original_text, MENTION_PATTERN),
        F.col(mentions_col)["surrogate"],
        lambda gap, surrogate: F.concat_ws("", gap, surrogate),
    )
    safe_text = F.when(F.col(mentions_col).isNull(), F.col(text_col)).otherwise(
        F.array_join(rewritten_parts, "")
    )
    entities = F.filter(
        F.coalesce(mentions_col, F.array()), lambda mention: mention.kind.isNotNull()
    )
    return (
        docs.join(
            replacements.toDF(join_key_col, mentions_col),
            content_key(text_col) == F.col(join_key_col),
            "left",
        )
        .withColumns({"safe_text": safe_text, "entities": entities})
        .drop(join_key_col, mentions_col)
    )


def assign_surrogates(mentions: DataFrame, secret_key: bytes) -> DataFrame:
    """Return ``kind, identity, surrogate`` for each distinct entity in ``mentions``.

    Each round derives a few candidates per unassigned entity from the key. Candidates that collide
    with a real entity or an assigned surrogate are rejected, and the rest go to the entity with the
    lowest ``(attempt, identity)``. Entities left unassigned retry in the next round, with longer
    candidates where the kind allows, to avoid exhausting the candidate space.
    """
    pending = materialize(
        mentions.groupBy("kind", "identity").agg(infer_gender().alias("gender"))
    )
    reserved = pending.selectExpr("kind", "identity AS surrogate")
    assigned = None
    for round_idx in range(_MAX_ROUNDS):
        exclusions = reserved.selectExpr(
            "kind", "surrogate", "-1 AS attempt", "'' AS identity"
        )
        newly_assigned = materialize(
            _generate_candidates(pending, secret_key, round_idx)
            .unionByName(exclusions)
            .groupBy("kind", "surrogate")
            .agg(F.min(F.struct("attempt", "identity")).alias("claim"))
            .filter("claim.attempt >= 0")
            .groupBy("kind", F.col("claim.identity").alias("identity"))
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        if newly_assigned.count() == pending.count():
            return assigned
        reserved = reserved.union(newly_assigned.select("kind", "surrogate"))
        pending = materialize(
            pending.join(newly_assigned, ["kind", "identity"], "left_anti")
        )
    raise RuntimeError(
        f"no distinct surrogates are left for the kind {pending.first().kind}"
    )


def _generate_candidates(
    pending: DataFrame, secret_key: bytes, round_idx: int
) -> DataFrame:
    attempts = list(
        range(
            round_idx * _CANDIDATES_PER_ROUND, (round_idx + 1) * _CANDIDATES_PER_ROUND
        )
    )
    candidate = generate_surrogate(
        *map(F.col, ("kind", "identity", "gender", "seed")), stretch=round_idx
    )
    return (
        pending.withColumn("attempt", F.explode(F.lit(attempts)))
        .withColumn(
            "seed",
            derive_hmac_seed(
                secret_key, F.concat_ws(" ", "kind", "attempt", "identity")
            ),
        )
        .select("kind", candidate.alias("surrogate"), "attempt", "identity")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention in each distinct text, with the gap since the previous mention."""
    kind, gaps = F.col("kind"), F.col("gaps")
    return (
        texts.filter(F.col("text").rlike(ANY_ENTITY_PATTERN))
        .select(
            "text_key",
            F.regexp_extract_all("text", F.lit(MENTION_PATTERN), 0).alias("mention"),
            F.split("text", MENTION_PATTERN).alias("gaps"),
        )
        .withColumn("after", F.slice(gaps, 2, F.size(gaps)))
        .selectExpr(
            "text_key",
            "posexplode(arrays_zip(mention, gaps, after)) AS (number, found)",
        )
        .select("text_key", "number", "found.*")
        .filter("mention IS NOT NULL")
        .withColumns(
            {"gap": F.length(gaps), **extract_context_features(gaps, F.col("after"))}
        )
        .drop("gaps", "after")
        .distinct()
        .withColumn("kind", classify_mention(F.col("mention")))
        .withColumn("identity", canonicalize_mention(F.col("mention"), kind))
    )


def _collect_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Collect each text's replacements in order. Mentions with a null kind keep their text.

    Group size is bounded by the number of mentions in a single text.
    """
    running_window = Window.partitionBy("text_key").orderBy("number")
    end = F.sum(F.col("gap") + F.length("mention")).over(running_window).cast("int")
    formatted_surrogate = match_mention_format(
        *map(F.col, ("mention", "kind", "identity", "surrogate"))
    )
    return (
        splittable_join(mentions, surrogates, ["kind", "identity"], "left")
        .withColumns(
            {"end": end, "surrogate": F.nvl2("kind", formatted_surrogate, "mention")}
        )
        .withColumn("start", F.col("end") - F.length("mention"))
        .groupBy("text_key")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, end, kind, surrogate))) AS entities"
            )
        )
        .filter(F.exists("entities", lambda mention: mention.kind.isNotNull()))
    )
