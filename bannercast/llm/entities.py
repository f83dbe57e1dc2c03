"""Java regex patterns and name lists for detecting PII."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common names by script and gender, used to generate surrogates and resolve ambiguous matches.
LATIN_FEMALE = (
    "Abigail Agnes Alice Allison Amelia Amy Anna Barbara Camille Carmen Carol Charlotte Claire "
    "Claudia Elena Elizabeth Ellen Emily Emma Erin Esther Fatima Hannah Heather Helen Ingrid "
    "Isabel Jane Janet Jennifer Jessica Joan Julia Karen Laura Lauren Linda Lisa Lucia Margaret "
    "Maria Marie Mary Megan Miriam Monika Nancy Nicole Olivia Patricia Priya Rachel Ruth Sabine "
    "Sarah Sharon Sophie Susan"
).split()
LATIN_MALE = (
    "Ahmed Andrew Anthony Antoine Antonio Brian Carlos Charles Daniel David Edward Felix Francisco "
    "George Henry Jacques James Javier John Jose Joseph Joshua Juan Kevin Klaus Louis Luca Lucas "
    "Manuel Matthew Michael Miguel Mustafa Nicolas Noah Oliver Paul Peter Pierre Richard Robert "
    "Stefan Steven Thomas William"
).split()
LATIN_FAMILY = (
    "Adams Anderson Baker Becker Bernard Brown Campbell Clark Davis Dubois Evans Fernandez Fischer "
    "Garcia Gonzalez Harris Jackson Johnson Jones Lewis Lopez Martinez Meyer Miller Moore Moreau "
    "Nelson Nguyen Patel Perez Robinson Rodriguez Schmidt Smith Taylor Thompson Walker Weber "
    "Williams Wilson"
).split()
CYRILLIC_FEMALE = (
    "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split()
)
CYRILLIC_MALE = (
    "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Павел Сергей".split()
)
GIVEN_NAMES = [*LATIN_FEMALE, *LATIN_MALE, *CYRILLIC_FEMALE, *CYRILLIC_MALE]
# Masculine forms; the feminine forms append "а".
CYRILLIC_FAMILY = (
    "Волков Иванов Козлов Кузнецов Лебедев Морозов Петров Попов Смирнов".split()
)
HANGUL_FEMALE = "민서 서연 서윤 수빈 영희 예은 은지 지민 지영 하은".split()
HANGUL_MALE = "도윤 동현 민수 민준 서준 성민 준호 지훈 철수 현우".split()
HANGUL_FAMILY = "강 권 김 박 서 송 신 오 윤 이 임 장 정 조 최 한 홍 황".split()
# Common syllables in Korean given names, and ordinary words that would be false positives.
HANGUL_SYLLABLES = (
    "건경규근나도동라린명미민범빈상서석선성세소수숙순슬승아연영예완용우욱웅원유윤율은인재정종주준지진"
    "찬창채철태하혁현형혜호환훈희"
)
HANGUL_WORDS = (
    "강원도 신경성 신선도 이미지 이상하 이정도 정상인 조선인 최우선 최우수".split()
)
# Typical suffixes of female given names in Latin, Cyrillic and Hangul.
FEMININE_ENDINGS = "a ah beth een elle ette ie ine ly lyn nne а я 나 라 린 미 숙 아 연 은 혜 희".split()
FEMALE_TITLES = "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа".split()
MALE_TITLES = "Herr Monsieur Mr Señor Sir Sr Господин".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof", "Professor"]
FEMALE_PRONOUNS = "she her elle ella она".split()
MALE_PRONOUNS = "he him his il él он".split()
# Context cues that always precede a name, often precede one, or often follow one.
INTRODUCTIONS = [
    "name is",
    "name ist",
    "ich heiße",
    "m'appelle",
    "me llamo",
    "меня зовут",
]
NAME_CUES = ["author:", "dear", "name:", "named", "regards,", "signed", "written by"]
PERSON_VERBS = ["asked", "replied", "said", "says", "told", "was born", "wrote"]
# Stop words that may be capitalized in a sentence or headline but are never part of a name.
FUNCTION_WORDS = (
    "About After All Also An And Are As At Because Before But By Can Das Dear Der Did Die Does "
    "Ein Eine El For From Has Have He Hello Her Here Hi His How Ich If In Into Is It Its Je Les Me "
    "Mein My No Not Now Of On Or Our Please She So Thanks That The Their Then There These They "
    "This To Today Und Une Was We Were What When Where Which While Who Why With Yes Yesterday You "
    "Your"
).split()
# Words that precede or appear in the names of non-person entities, such as places.
NON_PERSON_PREFIXES = "a an das der die ein eine el in la le les the un una une".split()
NON_PERSON_WORDS = (
    "Act Airport Association Avenue Bank Bay Center Church City Club College Commons Company "
    "Corporation Council County Cup Department East Foundation Group Hospital Hotel Inc Institute "
    "Island Journal Kingdom Lake Las Library Licence License Los Ltd Mount Museum New North Ocean "
    "Party Press Prize Republic Reserved River Road San Santa School Society South States Station "
    "Street Times Union United University Valley West"
).split()
# Lowercase particles in person and street names.
NAME_PARTICLES = "bin da de del der des di du la le van von".split()
# Street types by position: after the street name, compounded with it, or before it.
STREET_SUFFIXES = "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Street St".split()
COMPOUND_STREET_SUFFIXES = "allee gasse platz straße strasse weg".split()
STREET_PREFIXES = "Avenida Calle Plaza avenue boulevard rue".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX_GROUPS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
_KEY_PREFIX = r"(?:A[KS]IA|gh[pousr]_|[sp]k_live_|sk-|xox[abp]-|AIza)"
_PEM_LABEL = "PRIVATE KEY-----"
_WEB_TOKEN_HEADER = r"eyJ[\w-]{8,512}+\.eyJ"
# Require letters or digits after any prefix, to skip already masked secrets such as "********".
_NOT_MASKED = rf"""(?={_KEY_PREFIX}?+(?:[^\s"',;\p{{L}}\d]{{0,3}}+[\p{{L}}\d]){{4}})"""
_SECRET_LABEL = (
    r"(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)"
    r"""["']?(?: ?= ?["']?|: ?["']|: ?(?=\S{0,64}\d))"""
)
_CAPITALIZED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_PARTICLES_PATTERN = f"(?:(?:{'|'.join(NAME_PARTICLES)}) ){{0,2}}"
_PREFIXED_STREET = f"(?:{'|'.join(STREET_PREFIXES)}) {_PARTICLES_PATTERN}{_CAPITALIZED}(?: {_CAPITALIZED})?"
_HOUSE_NUMBER = r"[1-9]\d{0,4}+[A-Za-z]?"

# Patterns for each structured entity type. The first match takes precedence.
PATTERNS = {
    "email": (
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}"
        r"(?:[A-Za-z]{2,24}|\p{L}{2,24})"
    ),
    "secret": (
        rf"{_KEY_PREFIX}{_NOT_MASKED}[\w-]{{16,}}+"
        rf"""|{_SECRET_LABEL}{_NOT_MASKED}[^\s"',;]{{5,}}[^\s"',;.]"""
        rf"|{_PEM_LABEL}[A-Za-z\d+/=\s]{{32,}}+|{_WEB_TOKEN_HEADER}[\w-]++\.[\w-]++"
    ),
    "address": (
        rf"{_HOUSE_NUMBER} (?:{_CAPITALIZED} ){{1,3}}(?:{'|'.join(STREET_SUFFIXES)})"
        rf"|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{'|'.join(COMPOUND_STREET_SUFFIXES)}) {_HOUSE_NUMBER}"
        rf"|{_HOUSE_NUMBER},? {_PREFIXED_STREET}|{_PREFIXED_STREET},? {_HOUSE_NUMBER}"
    ),
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEX_GROUPS}{{7}}|{_HEX_GROUPS}{{1,5}}::{_HEX_GROUPS}{{0,4}}",
    "mac": r"[0-9A-Fa-f]{2}(?:(?::[0-9A-Fa-f]{2}){5}|(?:-[0-9A-Fa-f]{2}){5})",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2}(?: ?\d[A-Z\d]{3}){1,5}(?: ?\d{1,3})?",
    "card": r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?|1-)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3,4}[.-])\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){7,12}\d"
        r"|(?=\d)(?<!\d )(?:[2-9]\d\d \d{3} \d{4}|0[1-9]\d{1,3} \d{3,4} \d{3,4}|0[1-9](?: \d\d){4})"
        r"(?! \d)"
    ),
}


def _build_word_pattern(words: Iterable[str]) -> str:
    """Build a regex for the words and their uppercase forms, grouped by initial to fail fast."""
    groups = groupby(sorted(words), key=lambda word: word[0])
    alternatives = (
        f"{initial}(?iu:{'|'.join(word[1:] for word in group)})"
        for initial, group in groups
    )
    return f"(?:{'|'.join(alternatives)})"


# Chinese, Japanese and Korean words may be adjacent to an entity with no space between them.
_CJK_RANGE = "ぁ-힣"
_START_BOUNDARY = rf"(?:(?<![\p{{L}}\d])|(?<=[{_CJK_RANGE}])(?=[!-~]))"
_END_BOUNDARY = rf"(?![\p{{L}}\d&&[^{_CJK_RANGE}]])"
_STRUCTURED_ENTITY = f"(?:{'|'.join(PATTERNS.values())}){_END_BOUNDARY}"
_HANGUL_NAME = (
    f"(?=[가-힣])(?!{'|'.join(HANGUL_WORDS)})[{''.join(HANGUL_FAMILY)}][{HANGUL_SYLLABLES}]{{2}}"
    "(?=(?:씨|님)?(?:[은는이가을를의과와도]|에게|께서|입니다|이다)?(?![가-힣]))"
)
_TITLE = rf"{_build_word_pattern(TITLES)}\.? "
# Optional initials and particles between a given name and a family name.
NAME_INFIX_PATTERN = rf"(?:\p{{Lu}}\. ){{0,2}}{_PARTICLES_PATTERN}"
_NAME_TOKEN = rf"(?:{_CAPITALIZED}|\p{{Lu}}(?:['’-]?\p{{Lu}}){{1,30}}+){_END_BOUNDARY}"
_NAME_CANDIDATE = rf"(?=\p{{Lu}})(?!{_TITLE}|{_build_word_pattern(FUNCTION_WORDS)}{_END_BOUNDARY}){_NAME_TOKEN}"
_CUES = "|".join([*INTRODUCTIONS, *NAME_CUES])

# Matches a structured entity or a candidate name token.
MENTION_PATTERN = (
    f"{_START_BOUNDARY}(?:{_STRUCTURED_ENTITY}|{_NAME_CANDIDATE}|{_HANGUL_NAME})"
)
# Prefilter that matches every text containing an entity and rejects most others.
ANY_ENTITY_PATTERN = (
    rf"{_START_BOUNDARY}(?:{_STRUCTURED_ENTITY}|{_HANGUL_NAME}|(?=\p{{Lu}})(?:{_NAME_TOKEN} {NAME_INFIX_PATTERN}\p{{Lu}}"
    rf"|{_build_word_pattern(GIVEN_NAMES)}{_END_BOUNDARY}|{_TITLE}\p{{Lu}}|(?<!\.\s)(?<=(?iu:{_CUES})\s)))"
)


def classify_mention(mention: Column) -> Column:
    """Return the entity type (default ``name``), or null if a card or IBAN fails its checksum."""
    cases = (
        F.when(mention.rlike(rf"\A(?:{pattern})\z"), entity_type)
        for entity_type, pattern in PATTERNS.items()
    )
    entity_type = F.coalesce(
        *cases, F.when(mention.rlike("[=:]"), "secret"), F.lit("name")
    )
    number = _strip_separators(mention)
    is_valid = (
        F.when(entity_type == "card", with_luhn_digit(number) == number)
        .when(entity_type == "iban", with_iban_digits(number) == number)
        .otherwise(True)
    )
    return F.when(is_valid, entity_type)


def canonicalize_mention(mention: Column, entity_type: Column) -> Column:
    """Normalize a mention to its canonical form. Phone numbers keep their last ten digits."""
    number = _strip_separators(mention)
    label = f"{_SECRET_LABEL}|{_PEM_LABEL}"
    prefix = f"{_KEY_PREFIX}(?=.{{16}})|{_WEB_TOKEN_HEADER}"
    return (
        F.when(entity_type.isin("email", "ipv6"), F.lower(mention))
        .when(entity_type == "name", F.initcap(mention))
        .when(entity_type == "mac", F.translate(F.lower(mention), "-", ":"))
        .when(entity_type.isin("card", "iban", "ssn"), number)
        .when(entity_type == "phone", F.right(number, F.lit(10)))
        .when(
            entity_type == "secret",
            F.regexp_replace(mention, f"^(?:{label})?(?:{prefix})?", ""),
        )
        .otherwise(mention)
    )


def with_luhn_digit(card_number: Column) -> Column:
    """Replace a card number's last digit with the correct Luhn check digit."""

    def get_luhn_value(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = F.left(card_number, F.length(card_number) - 1)
    values = F.transform(F.split(F.reverse(payload), ""), get_luhn_value)
    total = F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def with_iban_digits(iban: Column) -> Column:
    """Recompute an IBAN's two check digits using ISO 7064, with letters mapped to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    characters = F.split(F.concat(account, country, F.lit("00")), "")
    check_digits = 98 - F.aggregate(characters, F.lit(0), update_remainder)
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _strip_separators(number: Column) -> Column:
    return F.regexp_replace(number, r"[^A-Z\d]", "")
