"""Parse listing fields from French display strings and free-text descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.districts import POSTAL_CODE_BASE, is_district
from arpent.functions.text import (
    SPACE,
    WORD_END,
    WORD_START,
    capitalize_first,
    empty_to_null,
    first_match,
    normalize_text,
    is_placeholder,
    contains_any,
    trim_whitespace,
)

AMOUNT_COLUMNS = ("prix", "surface", "prix_m2", "nb_pieces")

# Property types in priority order, with the substrings that identify them.
_TYPE_KEYWORDS = {
    "Appartement": ("appart", "studio", "duplex", "loft"),
    "Maison": ("maison", "villa"),
    "Locaux": ("local", "locaux"),
}
# Property types whose prices aren't comparable with those of regular homes.
_OUT_OF_SCOPE_KEYWORDS = (
    "péniche",
    "peniche",
    "viager",
    "hôtel",
    "hotel",
    "immeuble",
    "propriété",
    "propriete",
)

_POSTAL_CODE = rf"{WORD_START}(75\d{{3}}){WORD_END}"
_LEADING_ORDINAL = rf"^(\d{{1,2}})(?:er|ème|eme|e)?{WORD_END}"

# Patterns for amounts in free text. Each is anchored at the start of a sequence of digits (and
# spaces) and never backtracks, so matching stays linear in the length of the text.
_SPACED_DIGITS = rf"(?<![\d{SPACE}]){SPACE}*+(\d[\d{SPACE}]"
_PRICE_IN_TEXT = rf"{_SPACED_DIGITS}{{2,}}+)€"
_UNIT_PRICE_IN_TEXT = rf"{_SPACED_DIGITS}*+)€{SPACE}*+/{SPACE}*+[mM][²2]"
_DIGITS = r"\d(?<!\d\d)\d*+"
_AREA_IN_TEXT = rf"({_DIGITS}(?:[,.]\d++)?){SPACE}*+[mM][²2]"
_ROOMS_IN_TEXT = rf"({_DIGITS}){SPACE}*+(?i:pi[eèÈ]ce)"


def _parse_number(text: Column | str, *ignore_patterns: str) -> Column:
    """Parse text as a double; return null if it has no digits or multiple decimal separators.

    ``ignore_patterns`` match text whose digits aren't part of the number, such as ``m2``.
    """
    strip_pattern = "|".join([*ignore_patterns, r"[^\d.,]"])
    digits = empty_to_null(F.regexp_replace(text, f"(?is){strip_pattern}", ""))
    return F.replace(digits, F.lit(","), F.lit(".")).try_cast("double")


def _parse_rooms(text: Column | str, pattern: str) -> Column:
    room_count = first_match(text, pattern).try_cast("int")
    return F.when(contains_any(text, ["studio"]), 1).otherwise(room_count)


def parse_displayed_amounts() -> dict[str, Column]:
    """Return expressions that parse the four amounts from the string columns of the same names.

    A missing price per m² is computed from price and area.
    """
    price = _parse_number("prix", "€.*")
    area = _parse_number("surface", "m2")
    unit_price = _parse_number("prix_m2", "/ ?m2")
    return {
        "prix": price,
        "surface": area,
        "prix_m2": F.bround(F.coalesce(unit_price, F.try_divide(price, area)), 2),
        "nb_pieces": _parse_rooms("nb_pieces", r"(\d+)"),
    }


def extract_amounts_from_text(text_col: str) -> dict[str, Column]:
    """Extract the first occurrence of each amount from a free-text column.

    Patterns match independently, so a price per m² that appears first is also parsed as the price.
    """
    price_text = F.when(F.col(text_col).contains("€"), F.col(text_col))
    return {
        "prix": _parse_number(F.regexp_extract(price_text, _PRICE_IN_TEXT, 1)),
        "surface": _parse_number(F.regexp_extract(text_col, _AREA_IN_TEXT, 1)),
        "nb_pieces": _parse_rooms(text_col, _ROOMS_IN_TEXT),
        "prix_m2": _parse_number(F.regexp_extract(price_text, _UNIT_PRICE_IN_TEXT, 1)),
    }


def normalize_property_type(label: Column | str, details: Column | str) -> Column:
    """Return the highest-priority type found in label or details, else the label up to ' à '."""
    type_matches = (
        F.when(contains_any(label, keywords) | contains_any(details, keywords), name)
        for name, keywords in _TYPE_KEYWORDS.items()
    )
    prefix = normalize_text(label)
    for preposition in (" à ", " a "):
        prefix = trim_whitespace(F.substring_index(prefix, preposition, 1))
    return F.coalesce(
        *type_matches, F.when(~is_placeholder(label), capitalize_first(prefix))
    )


def is_out_of_scope(property_type: Column | str) -> Column:
    """Check whether the type is a boat, life annuity, hotel, building or estate; never null."""
    return F.coalesce(contains_any(property_type, _OUT_OF_SCOPE_KEYWORDS), F.lit(False))


def normalize_location(location: Column | str) -> Column:
    """Return the location's ``75xxx`` postal code if present, else its text without 'paris'."""
    remainder = capitalize_first(
        trim_whitespace(F.replace(normalize_text(location), F.lit("paris")))
    )
    location_name = empty_to_null(F.when(~is_placeholder(location), remainder))
    return F.coalesce(first_match(location, _POSTAL_CODE), location_name)


def resolve_paris_postal_code(normalized_location: Column | str) -> Column:
    """Resolve a location to ``75001``-``75020`` by its postal code, or else its leading number."""
    text = F.lower(normalized_location)
    district = F.coalesce(
        first_match(text, _POSTAL_CODE).cast("int") - POSTAL_CODE_BASE,
        first_match(text, _LEADING_ORDINAL).cast("int"),
    )
    return F.when(is_district(district), district + POSTAL_CODE_BASE).cast("string")
