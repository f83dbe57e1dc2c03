"""Column expressions that generate realistic surrogate values for entities from a keyed seed."""

from collections.abc import Sequence
from functools import partial
from hashlib import sha256
from itertools import product
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from bannercast.llm import entities

# Replacement alphabet for each character class. The first matching class takes precedence.
_ALPHABETS = {
    r"\d": digits,
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "山川田木林森水火天日月星花石",
    r"\p{Lu}": ascii_uppercase,
    r"\p{L}": ascii_lowercase,
}
_HEX_ALPHABETS = {r"[\da-f]": digits + "abcdef"}
# Syllables prepended to a name once the listed names are already in use.
_LATIN_SYLLABLES = list(map("".join, product("bdklmnrstv", "aeiou")))
_CYRILLIC_SYLLABLES = list(map("".join, product("бвдклмнрст", "аеиоу")))
_HANGUL_SYLLABLES = list(_ALPHABETS[r"\p{IsHangul}"])


def derive_hmac_seed(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA256 (RFC 2104) in hex, so guesses cannot be verified without the key."""
    padded_key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def generate_surrogate(
    kind: Column, identity: Column, gender: Column, seed: Column, stretch: int
) -> Column:
    """Generate a surrogate of the same kind and format, lengthened by ``stretch`` where possible.

    ``gender`` is positive for a female given name, negative for a male one, and 0 otherwise.
    """
    if stretch:
        identity = (
            F.when(
                kind.isin("email", "secret"), F.concat(F.lit("a" * stretch), identity)
            )
            .when(kind == "ipv6", F.regexp_replace(identity, "[^:]+", "0000"))
            .otherwise(identity)
        )
    randomized = _randomize_chars(identity, seed, _ALPHABETS)
    tld = F.regexp_extract(identity, r"\.[^.]+$", 0)

    def preserve_prefix(length: int) -> Column:
        return F.overlay(randomized, F.left(identity, F.lit(length)), 1)

    return (
        F.when(kind == "name", _generate_name(identity, gender, seed, stretch))
        .when(kind == "address", _generate_address(identity, seed, stretch))
        .when(
            kind == "email",
            F.concat(F.regexp_replace(randomized, r"\.[^.]+$", ""), tld),
        )
        .when(kind == "phone", preserve_prefix(1))
        .when(kind == "card", entities.with_luhn_digit(preserve_prefix(1)))
        .when(kind == "iban", entities.with_iban_digits(preserve_prefix(2)))
        .when(kind == "ssn", _generate_ssn(seed))
        .when(kind == "ipv4", _generate_ipv4(identity, seed, keep_widths=stretch == 0))
        .when(
            identity.rlike(r"^[\da-f:]+$"),
            _randomize_chars(identity, seed, _HEX_ALPHABETS),
        )
        .otherwise(randomized)
    )


def match_mention_format(
    mention: Column, kind: Column, identity: Column, surrogate: Column
) -> Column:
    """Format a surrogate to match the mention's separators, case, label or prefix."""
    chars = F.split(mention, "")

    def substitute_char(char: Column, index: Column) -> Column:
        from_end = F.regexp_count(F.substr(mention, index + 1), F.lit(r"[A-Z\d]"))
        is_replaced = char.rlike(r"[A-Z\d]") & (from_end <= F.length(surrogate))
        return F.when(is_replaced, F.substr(surrogate, -from_end, F.lit(1))).otherwise(
            char
        )

    def match_case(char: Column, index: Column) -> Column:
        was_upper = F.substr(mention, index + 1, F.lit(1)).rlike(r"\p{Lu}")
        return F.when(was_upper, F.upper(char)).otherwise(char)

    label = F.left(mention, F.length(mention) - F.length(identity))
    hex_address = F.replace(surrogate, F.lit(":"), F.regexp_extract(mention, "[:-]", 0))
    hex_address = F.when(mention.rlike("[A-F]"), F.upper(hex_address)).otherwise(
        hex_address
    )
    return (
        F.when(
            kind.isin("card", "iban", "phone", "ssn"),
            _join_chars(F.transform(chars, substitute_char)),
        )
        .when(
            kind == "email",
            _join_chars(F.transform(F.split(surrogate, ""), match_case)),
        )
        .when(kind.isin("ipv6", "mac"), hex_address)
        .when((kind == "name") & (mention == F.upper(mention)), F.upper(surrogate))
        .when(kind == "name", surrogate)
        .otherwise(F.concat(label, surrogate))
    )


def _join_chars(chars: Column) -> Column:
    return F.array_join(chars, "")


def _seeded_randint(
    seed: Column, salt: Column | str | int, stop: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(stop)).cast("int")


def _seeded_choice(
    seed: Column, salt: Column | str | int, choices: Sequence[str]
) -> Column:
    return F.get(
        F.split(F.lit(" ".join(choices)), " "),
        _seeded_randint(seed, salt, len(choices)),
    )


def _randomize_chars(value: Column, seed: Column, alphabets: dict[str, str]) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        choices = (
            F.when(char.rlike(pattern), _seeded_choice(seed, index, alphabet))
            for pattern, alphabet in alphabets.items()
        )
        return F.coalesce(*choices, char)

    return _join_chars(F.transform(F.split(value, ""), replace_char))


def _sample_name(
    seed: Column, stretch: int, names: Sequence[str], syllables: Sequence[str]
) -> Column:
    prefixes = (_seeded_choice(seed, index, syllables) for index in range(stretch))
    return F.initcap(F.concat(*prefixes, _seeded_choice(seed, "name", names)))


def _generate_name(name: Column, gender: Column, seed: Column, stretch: int) -> Column:
    """Generate a name with the same script, gender and role (given or family name)."""
    sample = partial(_sample_name, seed, stretch)

    def sample_korean_name(given_names: Sequence[str]) -> Column:
        family = _seeded_choice(seed, "family", entities.HANGUL_FAMILY)
        return F.concat(family, sample(given_names, _HANGUL_SYLLABLES))

    is_hangul = name.rlike(r"^\p{IsHangul}")
    is_latin = name.rlike(r"^\p{IsLatin}")
    is_cyrillic = name.rlike(r"^\p{IsCyrillic}")
    feminine_ending = F.when(name.rlike("[ая]$"), "а").otherwise("")
    masculine = sample(entities.CYRILLIC_FAMILY, _CYRILLIC_SYLLABLES)
    russian_family = F.concat(masculine, feminine_ending)
    return F.coalesce(
        F.when(
            is_latin & (gender > 0), sample(entities.LATIN_FEMALE, _LATIN_SYLLABLES)
        ),
        F.when(is_latin & (gender < 0), sample(entities.LATIN_MALE, _LATIN_SYLLABLES)),
        F.when(
            is_cyrillic & (gender > 0),
            sample(entities.CYRILLIC_FEMALE, _CYRILLIC_SYLLABLES),
        ),
        F.when(
            is_cyrillic & (gender < 0),
            sample(entities.CYRILLIC_MALE, _CYRILLIC_SYLLABLES),
        ),
        F.when(is_hangul & (gender > 0), sample_korean_name(entities.HANGUL_FEMALE)),
        F.when(is_hangul, sample_korean_name(entities.HANGUL_MALE)),
        F.when(is_cyrillic, russian_family),
        F.when(is_latin, sample(entities.LATIN_FAMILY, _LATIN_SYLLABLES)),
        F.initcap(
            _randomize_chars(
                F.rpad(name, F.length(name) + stretch, name), seed, _ALPHABETS
            )
        ),
    )


def _generate_address(address: Column, seed: Column, stretch: int) -> Column:
    """Replace the street name and house number, preserving the street type."""
    suffix_pattern = "|".join(entities.COMPOUND_STREET_SUFFIXES)
    parts = F.split(address, rf"(?<= )|(?=[ ,]|(?:{suffix_pattern}) \d)|(?<=\d)(?=\D)")

    def replace_part(part: Column, index: Column) -> Column:
        part_seed = F.concat(seed, index.cast("string"))
        name = _sample_name(part_seed, stretch, entities.LATIN_FAMILY, _LATIN_SYLLABLES)
        number = _randomize_chars(part, part_seed, {r"\d": digits[1:]})
        return (
            F.when(
                part.isin(*entities.STREET_SUFFIXES, *entities.STREET_PREFIXES), part
            )
            .when(part.rlike(r"^\p{Lu}."), name)
            .otherwise(number)
        )

    return _join_chars(F.transform(parts, replace_part))


def _generate_ssn(seed: Column) -> Column:
    """Generate a social security number with no all-zero part and an area number below 666."""
    parts = (
        F.lpad(
            (_seeded_randint(seed, max_value, max_value) + 1).cast("string"),
            len(str(max_value)),
            "0",
        )
        for max_value in (665, 99, 9999)
    )
    return F.concat(*parts)


def _generate_ipv4(address: Column, seed: Column, keep_widths: bool) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        start, stop = F.lit(1), F.lit(224)
        if keep_widths:
            start, stop = (
                F.get(F.lit([1, 10, 100, 224]), F.length(octet) - n) for n in (1, 0)
            )
        return (start + _seeded_randint(seed, index, stop - start)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")
