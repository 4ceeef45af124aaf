"""Extract listings from the scraped search result pages of five sites.

Each page is split into listing cards, whose fields are extracted by a site-specific parser. No
shuffle is needed: every page is parsed in the task that reads it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError
from arpent.functions import html
from arpent.functions.text import WORD_END, empty_to_null, first_match, truncate
from arpent.operators.combine import union_by_name
from arpent.operators.evaluation import observed
from arpent.operators.ranking import with_new_ids
from arpent.sources.formats import COLLECTOR_CSV
from arpent.sources.store import Store

_CARD_TEXT_LENGTH = 160
# Match a full digit sequence. Anchoring at its first digit keeps matching linear-time.
_DIGITS = r"(?<!\d)\d++"
_DECIMAL = rf"{_DIGITS}(?:[.,]\d++)?"


def _extract_field(card: Column, class_name: str) -> Column:
    return html.extract_first_text(card, html.class_selector(class_name))


def _extract_with_unit(text: Column, pattern: str, unit: str) -> Column:
    return F.concat(first_match(text, pattern), F.lit(unit))


def _extract_rooms(text: Column, keyword_pattern: str = "pièce") -> Column:
    return _extract_with_unit(text, rf"(?iu)({_DIGITS})\s*{keyword_pattern}", " pièces")


def _extract_area(text: Column, number_pattern: str = _DIGITS) -> Column:
    return _extract_with_unit(text, rf"(?i)({number_pattern})\s*m[²2]", " m²")


def _extract_property_type(text: Column) -> Column:
    is_apartment = text.rlike("(?i)appartement")
    is_house = text.rlike("(?i)maison")
    return F.when(is_apartment, "Appartement").when(is_house, "Maison")


def _parse_free_text_layout(card: Column) -> dict[str, Column]:
    """Parse a card whose area, rooms and location are in free text, not dedicated elements."""
    text = html.text_of(card)
    return {
        "type": _extract_field(card, "title"),
        "prix": _extract_field(card, "price"),
        "surface": _extract_area(text),
        "nb_pieces": _extract_rooms(text),
        "localisation": F.coalesce(
            F.upper(first_match(text, r"(?i)paris\s*\d{5}", 0)),
            html.extract_text_until_tag(card, f"(?i)paris{WORD_END}"),
        ),
        "details": _extract_field(card, "blurb"),
    }


def _parse_facts_block_layout(card: Column) -> dict[str, Column]:
    """Parse a card with area and rooms in a facts block, using the full text if it is absent."""
    has_facts_block = html.has_element(card, html.class_selector("facts"))
    facts = F.when(has_facts_block, _extract_field(card, "facts")).otherwise(
        html.text_of(card)
    )
    return {
        "type": empty_to_null(
            F.trim(F.substring_index(_extract_field(card, "title"), "•", 1))
        ),
        "prix": _extract_field(card, "price"),
        "surface": _extract_area(facts),
        "nb_pieces": _extract_rooms(facts),
        "localisation": _extract_field(card, "place"),
        "details": _extract_field(card, "blurb"),
    }


def _parse_fact_list_layout(card: Column) -> dict[str, Column]:
    """Parse a card with a list of facts, joined with ``|`` so a match cannot span two items."""
    facts = html.text_of(
        F.array_join(html.extract_elements(card, html.class_selector("fact")), "|")
    )
    return {
        "type": _extract_field(card, "title"),
        "prix": _extract_field(card, "price"),
        "prix_m2": _extract_field(card, "price-m2"),
        "surface": first_match(facts, rf"{_DECIMAL}\s*m²", 0),
        "nb_pieces": _extract_rooms(facts),
        "localisation": _extract_field(card, "place"),
        "details": truncate(html.text_of(card), _CARD_TEXT_LENGTH),
    }


def _parse_tagged_headline_layout(card: Column) -> dict[str, Column]:
    """Parse a card with type, rooms and area in the headline and tags as the description."""
    headline = _extract_field(card, "title")
    tags = F.transform(
        html.extract_elements(card, html.class_selector("tag")), html.text_of
    )
    return {
        "type": _extract_property_type(headline),
        "prix": _extract_field(card, "price"),
        "prix_m2": _extract_field(card, "price-m2"),
        "surface": first_match(headline, rf"(?i){_DIGITS}\s*m[²2]", 0),
        "nb_pieces": first_match(headline, rf"(?iu){_DIGITS}\s*pièces?", 0),
        "localisation": _extract_field(card, "place"),
        "details": empty_to_null(F.array_join(tags, ", ")),
    }


def _parse_optional_headline_layout(card: Column) -> dict[str, Column]:
    """Parse a card with type, rooms and decimal area in the headline, or else in the full text."""
    headline = F.coalesce(_extract_field(card, "title"), html.text_of(card))
    return {
        "type": _extract_property_type(headline),
        "prix": _extract_field(card, "price"),
        "surface": F.translate(_extract_area(headline, _DECIMAL), ",", "."),
        "nb_pieces": _extract_rooms(headline, "pi[eè]ce"),
        "localisation": _extract_field(card, "place"),
        "details": html.extract_first_text(card, html.tag_selector("p")),
    }


_LAYOUT_PARSERS: dict[str, Callable[[Column], dict[str, Column]]] = {
    "site_a": _parse_free_text_layout,
    "site_b": _parse_facts_block_layout,
    "site_c": _parse_fact_list_layout,
    "site_d": _parse_tagged_headline_layout,
    "site_e": _parse_optional_headline_layout,
}


def extract_cards(pages: DataFrame, site: str) -> DataFrame:
    """Return one row per card for a site, with ``page_id``, ``position`` and raw text fields."""
    if site not in _LAYOUT_PARSERS:
        raise InvalidOptionError(
            f"Unknown site {site!r}; choose from {', '.join(_LAYOUT_PARSERS)}"
        )
    site_pages = pages.where(F.col("source") == site)
    card_elements = html.extract_elements(
        html.extract_visible_markup("html"), html.class_selector("card")
    )
    cards = site_pages.select(
        "page_id", F.posexplode(card_elements).alias("index", "card")
    )
    fields = (
        value.alias(name)
        for name, value in _LAYOUT_PARSERS[site](F.col("card")).items()
    )
    return cards.select("page_id", F.expr("index + 1 AS position"), *fields)


def extract_raw_listings(pages: DataFrame) -> DataFrame:
    """Extract raw listings from all sites, adding ``source`` and a generated ``id``."""
    site_dfs = (
        extract_cards(pages, site).withColumn("source", F.lit(site))
        for site in _LAYOUT_PARSERS
    )
    return with_new_ids(
        union_by_name(site_dfs), identity=["page_id", "position"], after=0
    )


def write_cards(cards: DataFrame, store: Store, site: str) -> int:
    """Overwrite the ``<site>_cards`` CSV table with a site's listings and return the row count."""
    observed_df, metrics = observed(cards, rows=F.count("*"))
    with store.transaction() as txn:
        txn.replace(f"{site}_cards", observed_df, COLLECTOR_CSV)
    return metrics.get["rows"]
