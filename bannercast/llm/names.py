"""Telling the names of people from other capitalized words, with built-in functions only.

A word is ordinary if the corpus often writes it in lower case. Capitalized words that stand side by
side form a run. Two or more in a row that are not ordinary are a name, unless an article or a word
such as "University" shows a thing. So is one after a title or a greeting, and a listed given name.
An ordinary word needs a title, a given name before it or a verb such as "said" after it. A word
that is a name once in a text is one wherever that text capitalizes it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bannercast.llm import entities
from bannercast.operators.bloom import might_be_in
from bannercast.operators.skew import splittable_join
from bannercast.storage.scratch import materialize

# A word is ordinary if at least this share of its occurrences are in lower case.
_COMMON_WORD_THRESHOLD = 0.25
# A word of running text, as opposed to a part of an address, a path or an identifier.
_STANDALONE_WORD_PATTERN = r"(?<![\p{L}\d@./_-])\p{L}{2,}+(?![\d@/_]|\.\p{L})"
_CONTEXT_CHARS = 40
_TITLE_VOTES = 3


def extract_context_features(before: Column, after: Column) -> dict[str, Column]:
    """What the text around a mention tells. Each side reaches to the neighbouring mention.

    The text before it is read backwards, so that a pattern is tried at only one place.
    """
    before, after = F.right(before, F.lit(_CONTEXT_CHARS)), F.left(
        after, F.lit(_CONTEXT_CHARS)
    )

    def backwards(words: Sequence[str]) -> str:
        return f"(?:{'|'.join(word[::-1] for word in words)})"

    def follows(pattern: str) -> Column:
        return F.reverse(before).rlike(rf"\A{pattern}(?![\p{{L}}\d])")

    def has_title(titles: Sequence[str]) -> Column:
        both = entities.TITLES, titles
        second, own = (backwards([*each, *map(str.upper, each)]) for each in both)
        return follows(rf"(?: \.?{second})? \.?{own}")

    def vote(for_woman: Column, for_man: Column) -> Column:
        return for_woman.cast("int") - for_man.cast("int")

    def is_followed_by(pronouns: Sequence[str]) -> Column:
        return after.rlike(rf" (?iu:{'|'.join(pronouns)})(?!\p{{L}})")

    pronouns = entities.FEMALE_PRONOUNS, entities.MALE_PRONOUNS
    return {
        "is_joined": before.rlike(rf"\A {entities.NAME_INFIX_PATTERN}\z"),
        "is_titled": has_title(entities.TITLES),
        "is_introduced": follows(rf"\s(?iu){backwards(entities.INTRODUCTIONS)}"),
        "is_addressed": follows(rf"\s(?iu){backwards(entities.NAME_CUES)}"),
        "has_article": follows(
            rf" (?i:{backwards(entities.NON_PERSON_PREFIXES)}|\d{{1,3}})"
        ),
        "acts": after.rlike(rf"\A (?:{'|'.join(entities.PERSON_VERBS)})\b"),
        "in_prose": follows(r" \p{Ll}+") | after.rlike(r"\A(?:['’]s|,)? \p{Ll}"),
        "title_vote": vote(
            has_title(entities.FEMALE_TITLES), has_title(entities.MALE_TITLES)
        ),
        "pronoun_vote": vote(*map(is_followed_by, pronouns)),
    }


def classify_person_names(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """Take the ``kind`` from the words that are no name, and give the others their votes.

    ``role`` is 1 where a word is used as a given name and -1 as a family name. ``gender`` is
    positive where a title or a pronoun shows a woman, and negative for a man.
    """
    text = Window.partitionBy("text_key").orderBy("number")
    run, stretch = (Window.partitionBy("text_key", part) for part in ("run", "stretch"))
    is_word = F.col("is_word")
    is_ordinary = F.col("is_ordinary")
    is_joined = F.col("is_joined")
    place = F.col("number") - F.min("number").over(run)
    size = F.count("*").over(run)

    def previous(flag: Column) -> Column:
        return F.lag(flag, default=False).over(text)

    def in_run(flag: Column | str) -> Column:
        return F.bool_or(flag).over(run)

    identity = F.col("identity")
    is_last = place == size - 1
    is_given = identity.isin(entities.GIVEN_NAMES)
    is_hangul = identity.rlike("^[가-힣]")
    is_surely_given = is_given & (
        F.isnull("lower_share") | (F.count("*").over(stretch) > 1)
    )
    spelling = F.when(F.col("mention") != F.upper("mention"), identity)
    are_several = F.min(spelling).over(stretch) != F.max(spelling).over(stretch)
    announced = in_run(F.col("is_titled") | F.col("is_introduced"))
    by_context = F.when(
        is_ordinary, is_joined & previous(is_given) & is_last & in_run("in_prose")
    ).otherwise(
        F.bool_or(is_surely_given | F.col("is_addressed")).over(stretch)
        | (are_several & ~F.bool_or("has_article").over(stretch))
    )
    by_deed = (
        in_run("acts") & (size == 2) & in_run(~is_ordinary) & ~in_run("has_article")
    )
    is_name = (
        is_hangul
        | (announced & (~is_ordinary | (place < 2) | in_run("in_prose")))
        | ((by_context | by_deed) & ~in_run(identity.isin(entities.NON_PERSON_WORDS)))
    )
    role = (
        F.when(~is_last | is_hangul, 1)
        .when((size > 1) | F.col("is_titled"), -1)
        .otherwise((F.col("is_introduced") | F.col("is_addressed")).cast("int"))
    )
    gender = F.sum(_TITLE_VOTES * F.col("title_vote") + F.col("pronoun_vote")).over(run)
    anywhere = F.bool_or("is_name").over(Window.partitionBy("text_key", "identity"))
    return (
        _flag_common_words(mentions, texts)
        .withColumn(
            "is_joined",
            is_joined & is_word & ~is_hangul & previous(is_word & ~is_hangul),
        )
        .withColumn("goes_on", is_joined & ~is_ordinary & ~previous(is_ordinary))
        .withColumn("run", F.count_if(~is_joined).over(text))
        .withColumn("stretch", F.count_if(~F.col("goes_on")).over(text))
        .withColumns({"is_name": is_word & is_name, "role": role, "gender": gender})
        .select(
            *("text_key", "number", "mention", "gap", "identity"),
            F.when(~is_word | anywhere, F.col("kind")).alias("kind"),
            F.expr("if(is_name, role, 0) AS role"),
            F.expr("if(is_name AND role > 0, gender, 0) AS gender"),
        )
    )


def infer_gender() -> Column:
    """Aggregates a name's mentions to 1 for a woman's given name, -1 for a man's, and else 0.

    The lists decide first, and then the votes from all texts. A tie on the role makes a family
    name, and a tie on the gender is settled by the name's ending.
    """
    name, votes = F.col("identity"), F.sum("gender")
    given = F.regexp_replace(name, "^[가-힣]", "")
    women = entities.LATIN_FEMALE + entities.CYRILLIC_FEMALE + entities.HANGUL_FEMALE
    return (
        F.when(given.isin(women), 1)
        .when(given.isin(entities.GIVEN_NAMES + entities.HANGUL_MALE), -1)
        .when(F.sum("role") <= 0, 0)
        .when(votes != 0, F.signum(votes).cast("int"))
        .when(name.rlike(f"(?:{'|'.join(entities.FEMININE_ENDINGS)})$"), 1)
        .otherwise(-1)
    )


def _flag_common_words(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``is_word`` and ``is_ordinary``. All texts count, but only for the words in question."""
    is_word = F.col("kind").eqNullSafe("name")
    is_listed = F.col("identity").isin(entities.GIVEN_NAMES + entities.LATIN_FAMILY)
    mentions = mentions.withColumns({"is_word": is_word, "word": F.lower("mention")})
    ordinary = materialize(
        texts.select(
            F.explode(
                F.regexp_extract_all("text", F.lit(_STANDALONE_WORD_PATTERN), 0)
            ).alias("written")
        )
        .withColumn("word", F.lower("written"))
        .filter(might_be_in(mentions.filter(is_word), ["word"]))
        .groupBy("word")
        .agg(
            F.avg((F.col("written") == F.col("word")).cast("int")).alias("lower_share")
        )
        .filter(F.col("lower_share") >= _COMMON_WORD_THRESHOLD)
    )
    return splittable_join(mentions, ordinary, ["word"], "left").withColumn(
        "is_ordinary", F.isnotnull("lower_share") & ~is_listed
    )
