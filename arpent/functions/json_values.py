"""Strict parsing of JSON strings with no guaranteed schema.

Spark's JSON parsers stop after the first value and ignore trailing content, so ``{"a": 1} oops``
is accepted as valid. These functions parse ``[<text>, <sentinel>]`` instead: the text is a single
complete value if and only if that array has two elements and the second is the sentinel.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.parsing import parse_dot_decimal
from arpent.functions.text import empty_to_null

_SENTINEL_FIELD = "_end_of_text"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_FIELD}":true}}]'))


def parse_object(text: Column, fields: str) -> Column:
    """Parse a JSON object with known fields; pass the result to ``unwrap_parsed_object``.

    Assign the result to a named column between the two calls so the text is parsed only once.
    """
    return F.from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{fields}, {_SENTINEL_FIELD} boolean>>",
        _STRICT,
    )


def unwrap_parsed_object(parsed: Column) -> Column:
    """Return the parsed struct, or null if the text wasn't exactly one valid JSON object.

    A numeric field with a mismatched JSON type is null; the other fields are unaffected.
    """
    return F.when(
        (F.size(parsed) == 2) & F.get(parsed, 1)[_SENTINEL_FIELD], F.get(parsed, 0)
    )


def parse_document(text: Column) -> Column:
    """Parse any JSON document as a variant; null if the text isn't exactly one valid value."""
    parsed = F.try_parse_json(_wrap_with_sentinel(text))
    has_sentinel = F.try_variant_get(parsed, f"$[1].{_SENTINEL_FIELD}", "boolean")
    return F.when(
        has_sentinel & value_at(parsed, "$[2]").isNull(), value_at(parsed, "$[0]")
    )


def value_at(value: Column | str, path: str) -> Column:
    """Return the variant at a path. A missing path gives SQL null; a JSON null does not."""
    return F.try_variant_get(value, path, "variant")


def list_at(value: Column | str, path: str) -> Column:
    """Return the array at a path, or null if there is no array."""
    return F.try_variant_get(value, path, "array<variant>")


def text_at(value: Column | str, path: str) -> Column:
    """Return the string at a path, or null if it is missing, null or empty."""
    return empty_to_null(F.try_variant_get(value, path, "string"))


def number_at(value: Column | str, path: str) -> Column:
    """Return the finite number at a path, accepting JSON numbers and numeric strings."""
    return parse_dot_decimal(F.try_variant_get(value, path, "string"))


def integer_at(value: Column | str, path: str) -> Column:
    """Return the integer at a path, or null if there is none or it overflows an int."""
    number = number_at(value, path)
    return F.when(number == F.rint(number), number.try_cast("int"))


def is_object(value: Column | str) -> Column:
    """Return whether a variant is a JSON object; false for null."""
    return F.try_variant_get(value, "$", "map<string, variant>").isNotNull()
