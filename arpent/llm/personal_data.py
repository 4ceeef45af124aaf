"""Detect and mask personal data (PII) using validated regex matches and a skip-chain CRF."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.corpus import text_or_empty
from arpent.llm.skip_chain import SkipChainTagger, Span
from arpent.llm.weak_labels import generate_synthetic_examples
from arpent.llm.workers import make_arrow_udf

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _maximal_run_pattern(char_class: str) -> str:
    """Build a regex for a maximal run of ``char_class``, avoiding mid-run retries to stay linear."""
    return rf"(?:\G|(?<![{char_class}]))[{char_class}]++"


# Entity type -> (prefilter characters, regex, validator). Every match has a prefilter character.
PATTERNS: dict[str, tuple[str, regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        regex.compile(
            _maximal_run_pattern("A-Za-z0-9._%+-")
            + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (
        "0123456789",
        regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    "card": ("0123456789", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        "+",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_digits(text)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per entity type, excluding invalid ones."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in PATTERNS.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _find_all_spans(tagger: SkipChainTagger, texts: list[str]) -> list[list[Span]]:
    matches = [find_pattern_spans(text) for text in texts]
    return [
        spans + sorted(tagged)
        for spans, tagged in zip(matches, tagger.tag(texts, matches))
    ]


def _find_spans_batch(tagger: SkipChainTagger, texts: pa.Array) -> pa.Array:
    return pa.array(_find_all_spans(tagger, texts.to_pylist()), _SPANS)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _mask_batch(tagger: SkipChainTagger, texts: pa.Array) -> pa.Array:
    """Mask a batch of texts, returning null for unchanged ones to avoid sending them to the JVM."""
    values = texts.to_pylist()
    detections = zip(values, _find_all_spans(tagger, values))
    return pa.array(
        [_mask_spans(text, spans) if spans else None for text, spans in detections],
        pa.string(),
    )


def train_tagger(documents: DataFrame, *, examples: int = 1_000) -> SkipChainTagger:
    """Train a tagger for names, street addresses and secrets on ``examples`` synthetic texts.

    If annotated texts are available, call ``SkipChainTagger.fit`` on those instead.
    """
    return SkipChainTagger.fit(
        *generate_synthetic_examples(documents, examples=examples)
    )


def find_personal_data(documents: DataFrame, tagger: SkipChainTagger) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``) for each row.

    Offsets are in code points. Regex spans come first, in ``PATTERNS`` order, and may overlap
    across kinds. Tagger spans follow, sorted by kind and start. No shuffle is required.

    Null or empty text has no spans, and long text is tagged as a single CRF graph. Label ties
    resolve to "no entity". Null ids and duplicate rows are preserved. Empty input returns no rows.
    """
    spans_type = "array<struct<kind: string, start: int, end: int>>"
    spans_udf = make_arrow_udf(
        documents.sparkSession, partial(_find_spans_batch, tagger), spans_type
    )
    return documents.select(
        "doc_id", spans_udf(F.make_valid_utf8(text_or_empty())).alias("spans")
    )


def mask_personal_data(
    documents: DataFrame, tagger: SkipChainTagger, *, length_column: str | None = None
) -> DataFrame:
    """Replace each ``find_personal_data`` span with ``[KIND]``, preserving all rows and columns.

    Overlapping spans merge into one mask with the first span's kind. If given, ``length_column``
    is updated to the masked text's length. Rows with no spans or no text are unchanged.
    """
    mask_udf = make_arrow_udf(
        documents.sparkSession, partial(_mask_batch, tagger), "string"
    )
    masked, row = F.col("masked"), F.col("row")
    updates = {"text": masked, length_column: F.length(masked)}
    columns = (
        (F.coalesce(updates[name], row[name]) if name in updates else row[name]).alias(
            name
        )
        for name in documents.columns
    )
    return documents.select(
        F.struct("*").alias("row"),
        mask_udf(F.make_valid_utf8(text_or_empty())).alias("masked"),
    ).select(*columns)
