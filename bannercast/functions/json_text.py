"""Strict parsing of JSON text that may be truncated, have trailing data or not be JSON at all.

Spark's parsers stop after the first value and ignore the rest. To detect trailing data, the text is
wrapped in an array with its checksum appended as a sentinel. The checksum is parsed as the second
element only if the text contains exactly one value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required to parse JSON with duplicate object keys as a variant.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Maps the name prefixes of non-numeric variant types to JSON types.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}


def is_json(text: Column) -> Column:
    """Check whether the entire text is exactly one JSON value."""
    return F.get(_parse_with_checksum(text, ()), 1).eqNullSafe(_checksum(text))


def json_integer(text: Column, path: Sequence[str]) -> Column:
    """Extract the 64-bit integer, quoted or unquoted, at a key path, or null if there is none."""
    # Bind the parsed array to a lambda variable so the text is parsed only once.
    valid = F.filter(
        F.array(_parse_with_checksum(text, path)),
        lambda pair: F.get(pair, 1) == _checksum(text),
    )
    return F.regexp_extract(F.get(F.flatten(valid), 0), _INTEGER_PATTERN, 0).try_cast(
        "long"
    )


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` as a struct of strings; null unless the text is exactly one JSON object."""
    schema = ", ".join(f"`{key}`: string" for key in keys)
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{keys[0]}":'), _checksum(text), F.lit("}]")
    )
    parsed = F.from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)
    valid = F.filter(
        F.array(parsed), lambda pair: F.get(pair, 1)[keys[0]] == _checksum(text)
    )
    return F.get(F.flatten(valid), 0)


def parse_json_strict(text: Column) -> Column:
    """Parse the text as a variant; null unless it is exactly one JSON value."""
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), _checksum(text), F.lit("]"))
    )

    def unwrap_if_valid(pair: Column) -> Column:
        checksum_matches = F.try_variant_get(pair, "$[1]", "string") == _checksum(text)
        return F.when(checksum_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant, or null if the input is SQL NULL."""
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    type_name = F.try_element_at(type_map, F.left(F.schema_of_variant(value), F.lit(3)))
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def variant_integer(value: Column, path: Sequence[str]) -> Column:
    """Extract an integer from a freshly parsed variant, following the rules of ``json_integer``.

    A stored variant no longer distinguishes ``1.0`` from ``1``.
    """
    field = F.try_variant_get(value, ".".join(["$", *path]), "variant")
    field_text = F.when(
        F.schema_of_variant(field).isin("BIGINT", "STRING"), field.cast("string")
    )
    return F.regexp_extract(field_text, _INTEGER_PATTERN, 0).try_cast("long")


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_with_checksum(text: Column, path: Sequence[str]) -> Column:
    """Parse the text into a string array of the value at ``path`` followed by the checksum."""
    schema = "".join(f"struct<`{key}`: " for key in path) + "string" + ">" * len(path)
    prefix = "".join(f'{{"{key}":' for key in path)
    suffix = "}" * len(path)
    wrapped = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), _checksum(text), F.lit(f"{suffix}]")
    )
    values = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    for key in path:
        values = values[key]
    return values
