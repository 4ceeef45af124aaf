"""Text cleaning: Unicode whitespace, missing-value placeholders and regex matching."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, and the pattern that matches one of them.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Word boundaries that count accented letters as word characters on every Java version.
WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"

# Placeholder that collectors write for a missing field.
NOT_AVAILABLE = "non disponible"

# Lower-case placeholders for missing values in listings.
PLACEHOLDERS = (
    "",
    NOT_AVAILABLE,
    "n/a",
    "na",
    "null",
    "none",
    "nan",
    "non renseigné",
    "non renseigne",
)

# Null tokens in input CSV files, matched exactly.
FILE_NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN")


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of Unicode whitespace with a single space, and trim."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def normalize_text(text: Column | str) -> Column:
    """Trim and lower-case text for comparison."""
    return F.lower(trim_whitespace(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def _case_insensitive_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex from lower-case words, to avoid lower-casing long text."""
    alternation = "|".join(map(re.escape, words))
    # Java's Unicode case folding would also match a dotless ı as an i.
    both_cases = (
        char if char.isascii() else f"[{char}{char.upper()}]" for char in alternation
    )
    return f"(?i:{''.join(both_cases)})"


def is_placeholder(text: Column | str) -> Column:
    """Return whether the text is a missing-value placeholder; null for null input."""
    return F.rlike(
        text, F.lit(rf"^{SPACE}*+{_case_insensitive_pattern(PLACEHOLDERS)}{SPACE}*+\z")
    )


def placeholder_to_null(text: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return F.when(~is_placeholder(text), text)


def null_token_to_null(text: Column) -> Column:
    """Replace exact matches of ``FILE_NULL_TOKENS`` with null."""
    return F.when(~text.isin(*FILE_NULL_TOKENS), text)


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group of the first match, or null if there is no match."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def contains_any(text: Column | str, words: Iterable[str]) -> Column:
    """Return whether the text contains any of the words as a case-insensitive substring."""
    return F.rlike(text, F.lit(_case_insensitive_pattern(words)))


def capitalize_first(text: Column | str) -> Column:
    """Upper-case the first character and leave the rest unchanged."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))


def truncate(text: Column, length: int, ellipsis: str = "…") -> Column:
    """Truncate text to ``length`` characters, appending ``ellipsis`` if it was longer."""
    truncated = F.concat(F.substring(text, 1, length), F.lit(ellipsis))
    return F.when(F.length(text) > length, truncated).otherwise(text)


def mask(text: Column, visible: int = 8) -> Column:
    """Mask personal data: keep only a prefix of long values and fully mask short ones."""
    length = F.length(text)
    masked = F.repeat(F.lit("*"), length)
    return F.when(length > visible, truncate(text, visible, "...")).otherwise(masked)
