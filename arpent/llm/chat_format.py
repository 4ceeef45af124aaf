"""Format conversations as training text with a loss mask, built column-wise in one Arrow buffer."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.errors import InvalidOptionError, require_positive
from arpent.llm.corpus import text_or_empty
from arpent.llm.salting import salted_lookup
from arpent.llm.workers import (
    make_arrow_udf,
    list_array,
    map_batches,
    lengths_to_offsets,
)
from arpent.sources.workspace import stage

_ESCAPE = "\\"
_DIGEST_COLUMNS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Inside a role or text, these markers and the ``reserved`` strings are escaped by inserting a
    backslash after their first character. Literal backslashes are doubled.
    """

    turn_start: str = "<|role|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        tokens = self.control_strings
        first_chars = {tok[:1] for tok in tokens}
        suffixes = "".join(tok[1:] for tok in tokens)
        is_ambiguous = (
            min(map(len, tokens)) < 2
            or _ESCAPE in "".join(tokens)
            or not first_chars.isdisjoint(suffixes)
            or sum(tok.startswith(prefix) for tok in tokens for prefix in tokens)
            > len(tokens)
        )
        if is_ambiguous:
            raise InvalidOptionError(
                "Control strings need two characters and no backslash, and mustn't overlap"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The turn delimiters, in order."""
        return self.turn_start, self.role_end, self.turn_end

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The markers and reserved strings that must be escaped."""
        return *self.markers, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text."""
        patterns = (
            f"{re.escape(tok[0])}(?={re.escape(tok[1:])})"
            for tok in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""
        pattern = F.lit("(?s)" + "(.*?)".join(map(re.escape, self.markers)))
        return F.zip_with(
            F.regexp_extract_all(formatted, pattern, 1),
            F.regexp_extract_all(formatted, pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def _render_conversations(
    markers: tuple[str, str, str], conversations: pa.ListArray
) -> pa.StructArray:
    """Build text and loss spans, copying each turn's five segments into a preallocated buffer."""
    turns = conversations.flatten()
    strings = [pa.array(markers), turns.field("role"), turns.field("text")]
    pool = pa.concat_arrays([array.cast(pa.string()) for array in strings])
    pool_offsets = np.frombuffer(pool.buffers()[1], np.int32, len(pool) + 1)

    role_indices = len(markers) + np.arange(len(turns))
    layout = np.column_stack(
        np.broadcast_arrays(0, role_indices, 1, role_indices + len(turns), 2)
    )
    segments = layout.ravel()
    stride = layout.shape[1]
    text_segment = 3

    lengths = np.diff(pool_offsets)[segments]
    offsets = lengths_to_offsets(lengths)
    src_idx = np.repeat(pool_offsets[segments] - offsets[:-1], lengths) + np.arange(
        offsets[-1]
    )
    buffer = pa.allocate_buffer(offsets[-1])
    np.frombuffer(pool.buffers()[2], np.uint8).take(
        src_idx, out=np.frombuffer(buffer, np.uint8)
    )
    conv_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    text_offsets = pa.py_buffer(offsets[conv_offsets * stride].astype(np.int32))
    texts = pa.StringArray.from_buffers(len(conversations), text_offsets, buffer)

    loss_turns = np.flatnonzero(turns.field("trained").to_numpy(zero_copy_only=False))
    conv_idx = np.searchsorted(conv_offsets, loss_turns, side="right") - 1
    char_offsets = lengths_to_offsets(pc.utf8_length(pool).to_numpy()[segments])
    conv_starts = char_offsets[conv_offsets[conv_idx] * stride]
    loss_idx = loss_turns * stride + text_segment
    spans = pa.StructArray.from_arrays(
        [
            char_offsets[loss_idx] - conv_starts,
            char_offsets[loss_idx + 1] - conv_starts,
        ],
        ["start", "end"],
    )
    loss_spans = list_array(np.bincount(conv_idx, minlength=len(conversations)), spans)
    return pa.StructArray.from_arrays([texts, loss_spans], ["text", "loss_spans"])


def _split_into_sections(keyed_turns: DataFrame, max_copies: int) -> DataFrame:
    """Split parts into sections, each holding up to ``max_copies`` duplicates of one turn.

    Returns ``place``, an increasing ``section`` id and its ``turns``. Duplicates are counted before
    the shuffle, and a range-partitioned sort distributes the resulting rows across tasks.
    """
    start_offset = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(max_copies))
    )
    n_copies = F.least(F.col("count") - F.col("first"), F.lit(max_copies)).cast("int")
    return (
        keyed_turns.groupBy("place", "row")
        .count()
        .withColumn("first", start_offset)
        .orderBy("place", "row", "first")
        .select(
            "place",
            F.monotonically_increasing_id().alias("section"),
            F.array_repeat("row", n_copies).alias("turns"),
        )
    )


def _count_parts(sections: DataFrame) -> DataFrame:
    """Return each distinct ``place`` key with ``n_parts``, its conversation's section count."""
    parts = (
        sections.groupBy("place")
        .count()
        .withColumn("conversation", F.struct("place.conv_id"))
    )
    counts = parts.groupBy("conversation").agg(F.sum("count").alias("n_parts"))
    return parts.join(counts, "conversation").select("place", "n_parts")


def _collect_turns(
    keyed_turns: DataFrame, turns_per_part: int, max_part_rows: int
) -> DataFrame:
    """Collect sorted, size-bounded ``turns`` arrays with ``place``, ``section`` and ``n_parts``."""
    sizes = stage(keyed_turns.groupBy("place").count())
    within_limit = F.col("count") <= max(max_part_rows, turns_per_part)
    hot_keys = stage(sizes.where(~within_limit).select("place"))
    # Match the staged key type up front; an implicit cast would shuffle the texts again.
    keyed_turns = keyed_turns.withColumn(
        "place", F.col("place").cast(sizes.schema["place"].dataType)
    )
    sections = stage(
        _split_into_sections(
            keyed_turns.join(hot_keys, "place", "left_semi"), turns_per_part
        )
    )
    counts = stage(
        _count_parts(
            sizes.where(within_limit).select("place").union(sections.select("place"))
        )
    )
    unsplit_parts = (
        keyed_turns.join(hot_keys, "place", "left_anti")
        .groupBy("place")
        .agg(F.sort_array(F.collect_list("row")).alias("turns"))
        .join(counts.hint("shuffle_hash"), "place")
        .withColumn("section", F.lit(0))
    )
    return unsplit_parts.unionByName(
        salted_lookup(sections, counts, "place", F.col("section"))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 256,
    max_part_rows: int = 4096,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as training text with loss spans.

    Returns ``conv_id, part, section, n_parts, text, loss_spans``. Spans are code point offsets and
    cover exactly the texts of the trained role. A new part starts every ``turns_per_part`` turn
    numbers, which bounds the row size for very long conversations. If duplicate or null turn
    numbers push a part over ``max_part_rows``, it is split into sections, whose ids are only
    meaningful for ordering. Concatenating a conversation's ``n_parts`` rows by part and section
    gives the same text regardless of the limits. Most conversations have only part 0, section 0.

    A null role or text is treated as empty, and long texts are not truncated. Turns with a null
    number sort last, in the null part. Ties on turn number are broken by role and text, and
    duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input returns no rows.
    """
    require_positive(turns_per_part=turns_per_part, max_part_rows=max_part_rows)
    render_udf = make_arrow_udf(
        turns.sparkSession,
        partial(_render_conversations, template.markers),
        "struct<text: string, loss_spans: array<struct<start: long, end: long>>>",
    )
    turn = F.struct(
        "turn",
        template.escape(text_or_empty("role")).alias("role"),
        template.escape(text_or_empty()).alias("text"),
        (text_or_empty("role") == template.trained_role).alias("trained"),
    )
    # A struct key makes joins null-safe: null ids and parts match, as they do in a groupBy.
    part_key = F.struct(
        "conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")
    )
    keyed_turns = turns.select(part_key.alias("place"), turn.alias("row"))
    return (
        _collect_turns(keyed_turns, turns_per_part, max_part_rows)
        .select("place.*", "section", "n_parts", render_udf("turns").alias("formatted"))
        .select("conv_id", "part", "section", "n_parts", "formatted.*")
    )


def _compute_digests(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in conv_parts:
            turns_hash.update(part["transcript"])
            loss_hash.update(part["loss"])
            totals = {name: total + part[name] for name, total in totals.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **totals, **digests}


def _stream_digests(parts: DataFrame) -> DataFrame:
    """Incrementally hash each conversation's parts in order, without concatenating them."""
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _compute_digests(part for batch in batches for part in batch.to_pylist())
        while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    partitioned = parts.repartition("conv_id")
    sorted_parts = partitioned.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part"), "section"
    )
    return map_batches(sorted_parts, digest_batches, schema)


def digest_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute content digests of each formatted conversation, for validation against the source.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed.
    ``loss_sha256`` covers the unescaped text in the loss spans. Parts are parsed map-side, and only
    multi-part conversations are shuffled.
    """
    text = F.col("text")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            text.substr(span.start + 1, span.end - span.start)
        ),
    )
    parsed = formatted.withColumns(
        {"turns": template.parse(text), "loss": F.concat_ws("", loss_texts)}
    )
    parts = parsed.select(
        "conv_id",
        "part",
        "section",
        "n_parts",
        F.size("turns").alias("n_turns"),
        F.concat_ws("", lines).cast("binary").alias("transcript"),
        F.length("loss").alias("loss_chars"),
        F.col("loss").cast("binary"),
        F.length(text).alias("formatted_chars"),
    )
    single_part_digests = parts.where(F.col("n_parts") == 1).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    return single_part_digests.unionByName(
        _stream_digests(parts.where(F.col("n_parts") > 1))
    )
