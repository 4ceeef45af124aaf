"""Element extraction from browser-saved HTML.

Saved pages have lower-case tags and double-quoted attributes, and browsers nest elements no deeper
than 512 levels. A regex can therefore match an element and its closing tag exactly, so parsing
stays in the JVM. On any other markup the functions are best-effort and don't raise.
"""

import json
import re
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.binding import let
from arpent.functions.text import empty_to_null, collapse_whitespace

_MAX_DEPTH = 512
_ATTRIBUTES = r'(?:[^>"]++|"[^"]*+")*+'
_TAG = f"<{_ATTRIBUTES}>"
_INVISIBLE = r"(?s)<(?:!--.*?-->|script\b.*?</script>|style\b.*?</style>)"

# Matches text, other tags and, recursively, nested elements with the selected tag (group 1).
_OTHER_MARKUP = r"[^<]++|<(?!/?\1[\s>])"
_BALANCED = (
    rf"(?:{_OTHER_MARKUP}|<\1" * _MAX_DEPTH
    + f"(?:{_OTHER_MARKUP})*+"
    + r"</\1)*+" * _MAX_DEPTH
)
# Use a lookahead so that elements nested in a match are found too. Void elements have no content.
_CONTENT = rf"(?=({_BALANCED})</\1|)"
_CONTENT_GROUP = 2

# Defer entities that would decode to markup. The ampersand goes last to avoid double decoding.
_DEFERRED_ENTITIES = {
    "&nbsp;": "\xa0",
    "&quot;": '"',
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}
_DEFERRED_ESCAPE_TABLE = str.maketrans(
    {character: name for name, character in _DEFERRED_ENTITIES.items()}
)
# HTML5 named entities, plus numeric references that map to Windows-1252 or deferred characters.
_LISTED_ENTITIES = (
    *(name[:-1] for name in html5 if name.endswith(";")),
    *(f"#{code_point}" for code_point in (*range(128, 160), *_DEFERRED_ESCAPE_TABLE)),
)
_ENTITIES = json.dumps(
    {
        name: unescape(f"&{name};").translate(_DEFERRED_ESCAPE_TABLE)
        for name in _LISTED_ENTITIES
    }
)
_ENTITY = r"^&(#[0-9]{1,15}|#[xX]\p{XDigit}{1,15}|\p{Alnum}++);"


def class_selector(name: str) -> str:
    """Build a selector for elements whose class list contains ``name``."""
    other_attributes = r'(?:\s++(?!class=)[^\s=>]++(?:="[^"]*+")?)*+'
    class_list = rf'"(?>(?:[^"]*\s)?{re.escape(name)}(?=[\s"]))[^"]*+"'
    return rf"<([a-z][a-z0-9-]*+){other_attributes}\s++class={class_list}{_ATTRIBUTES}>"


def tag_selector(name: str) -> str:
    """Build a selector for elements with the given tag name."""
    return rf"<({re.escape(name)})(?=[\s>]){_ATTRIBUTES}>"


def _decode_entity(entity: Column) -> Column:
    """Decode an entity such as ``euro``, ``#39`` or ``#xE8``; return null if it is unknown."""
    from_hex = F.conv(F.substr(entity, F.lit(3)), 16, 10)
    digits = F.when(entity.rlike("^#[xX]"), from_hex).when(
        entity.startswith("#"), F.substr(entity, F.lit(2))
    )

    def resolve_entity(code_point: Column) -> Column:
        lookup_key = F.coalesce(F.concat(F.lit("#"), code_point), entity)
        mapped = F.try_element_at(
            F.from_json(F.lit(_ENTITIES), "map<string, string>"), lookup_key
        )
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        character = F.decode(
            F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32"
        )
        return F.coalesce(mapped, F.when(is_valid, character).when(~is_valid, "\ufffd"))

    return let(digits.cast("bigint"), resolve_entity)


def _decode_safe_entities(markup: Column) -> Column:
    """Decode all entities in the markup except deferred and unknown ones."""

    def decode_leading_entity(segment: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            rest = F.substr(segment, F.length(entity) + 3)
            return F.when(entity != "", F.concat(_decode_entity(entity), rest))

        return F.coalesce(
            let(F.regexp_extract(segment, _ENTITY, 1), replace_entity), segment
        )

    segments = F.split(markup, f"(?=&)(?!{'|'.join(_DEFERRED_ENTITIES)})")
    return F.array_join(F.transform(segments, decode_leading_entity), "")


def extract_visible_markup(html: Column | str) -> Column:
    """Strip comments, scripts and styles, which may contain text that looks like markup.

    Entities that can't produce markup are decoded here, once per page. The other functions in
    this module expect markup preprocessed by this one.
    """
    return _decode_safe_entities(F.regexp_replace(html, _INVISIBLE, "<br>"))


def has_element(html: Column, selector: str) -> Column:
    """Return whether the markup contains a matching element, even an empty one."""
    return html.rlike(selector)


def extract_elements(html: Column, selector: str) -> Column:
    """Extract the inner HTML of every matching element, in document order."""
    return F.regexp_extract_all(html, F.lit(selector + _CONTENT), _CONTENT_GROUP)


def text_of(html: Column) -> Column:
    """Extract text, replacing tags with spaces and collapsing whitespace; null if empty."""
    text = F.regexp_replace(html, _TAG, " ")
    for entity, character in _DEFERRED_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return empty_to_null(collapse_whitespace(text))


def extract_first_text(html: Column, selector: str) -> Column:
    """Extract the text of the first matching element; null if it is missing or empty."""
    return text_of(F.regexp_extract(html, selector + _CONTENT, _CONTENT_GROUP))


def extract_text_until_tag(html: Column, pattern: str) -> Column:
    """Extract text from the first match of a pattern to the next tag, ignoring attributes."""
    return text_of(
        F.regexp_extract(F.regexp_replace(html, _TAG, "<"), f"{pattern}[^<]*", 0)
    )
