"""Tests for chat formatting: rendered text, loss masks and round trips. All turns are synthetic."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError
from arpent.llm import jobs
from arpent.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    digest_formatted_conversations,
)
from arpent.sources.tables import create_small_df
from arpent.sources.workspace import stage
from tests.llm.support import (
    sort_rows,
    read_sample_table,
    count_column_scans,
    count_shuffles,
)
from tests.support import get_test_data_dir, collect_rows

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_turns_df(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumns(
        {name: F.lit("own") for name in ("part", "row", "turns", "formatted")}
    )


def reference_digests(rows) -> list[tuple]:
    digests = []
    normalized_rows = sort_rows(
        (*turn_key, role or "", text or "") for *turn_key, role, text in rows
    )
    for conv_id, conv_rows in groupby(normalized_rows, lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def test_formats_text_and_loss_spans_for_single_conversation(spark):
    rows = [(1, 1, "assistant", "é</s>\\"), (1, 0, "user", "😀 [INST]")]
    ((text, spans),) = collect_rows(
        format_conversations(make_turns_df(spark, rows)), "text", "loss_spans"
    )
    assert (
        text
        == r"<|role|>user<|text|>😀 [\INST]</s><|role|>assistant<|text|>é<\/s>\\</s>"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [r"é<\/s>\\"]


def test_sample_conversations_round_trip(spark):
    digests_df = digest_formatted_conversations(
        jobs.formatted_conversations(spark, get_test_data_dir("sf0.01"))
    )
    turns = collect_rows(read_sample_table("conversations"))
    assert sort_rows(collect_rows(digests_df, *DIGEST_COLUMNS)) == reference_digests(
        turns
    )


def test_adversarial_and_edge_case_rows_round_trip_across_parts(spark):
    rng = random.Random(1)
    fragments = [
        *ChatTemplate().control_strings,
        *"<\\[|\n$é😀",
        "/s>",
        "|role|>",
        "<\\/s>",
        "$1",
    ]
    rows = [
        (i % 7, i // 7 - 3, rng.choice(["user", "assistant", "</s>", None]), text)
        for i, text in enumerate(
            "".join(rng.choices(fragments, k=5)) for _ in range(300)
        )
    ]
    rows += [
        (8, 0, "assistant", None),
        (8, None, "user", "last"),
        (8, 1, "user", "b"),
        (8, 1, "user", "a"),
        (8, 1, "user", "a"),
        (None, 0, "assistant", "long " * 500_000),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows), turns_per_part=10)
    assert sort_rows(
        collect_rows(digest_formatted_conversations(formatted_df), *DIGEST_COLUMNS)
    ) == reference_digests(rows)
    full_text = "".join(text for (text,) in collect_rows(formatted_df, "text"))
    assert full_text.count("</s>") == len(rows) and "[INST]" not in full_text
    assert digest_formatted_conversations(formatted_df).agg(
        F.sum("formatted_chars")
    ).first()[0] == len(full_text)


def test_each_part_includes_conversation_part_count(spark):
    turn_keys = [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 5),
        (2, None),
        (3, 9),
        (None, 0),
        (None, 2),
    ]
    turns_df = make_turns_df(
        spark, [(*turn_key, "user", "hello") for turn_key in turn_keys]
    )
    parts = collect_rows(
        format_conversations(turns_df, turns_per_part=2), "conv_id", "part", "n_parts"
    )
    assert sort_rows(parts) == [
        (1, 0, 1),
        (2, 0, 3),
        (2, 2, 3),
        (2, None, 3),
        (3, 4, 1),
        (None, 0, 2),
        (None, 1, 2),
    ]


def test_oversized_part_with_duplicate_turn_numbers_is_split_in_order(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(None, i % 2, "user", f"question {i}") for i in range(60)]
    rows += [(None, 9, "user", "later")] + [(1, None, "assistant", "again")] * 41
    rows += [(1, 0, "user", "first"), (2, 0, "user", "alone")]
    formatted_df = stage(
        format_conversations(
            make_turns_df(spark, rows), turns_per_part=4, max_part_rows=8
        )
    )
    parts = collect_rows(formatted_df, "conv_id", "n_parts", "text")
    assert max(text.count("</s>") for *_, text in parts) == 4
    assert Counter(part[:2] for part in parts) == {
        (None, 61): 61,
        (1, 12): 12,
        (2, 1): 1,
    }
    assert sort_rows(
        collect_rows(digest_formatted_conversations(formatted_df), *DIGEST_COLUMNS)
    ) == reference_digests(rows)


def test_scans_and_shuffles_text_once_without_oversized_parts(spark):
    formatted_df = jobs.formatted_conversations(spark, get_test_data_dir("sf0.001"))
    assert {row.section for row in formatted_df.collect()} == {0}
    assert count_column_scans(formatted_df, "text") == 1
    # Expect one shuffle for the turns and one for the part counts.
    assert count_shuffles(formatted_df) == 2


@pytest.mark.parametrize("turn_end", ["#", "###", "<\\s>", "<s>!"])
def test_rejects_delimiters_vulnerable_to_injection(turn_end):
    with pytest.raises(InvalidOptionError):
        ChatTemplate(turn_end=turn_end)


def test_empty_input_returns_no_rows(spark):
    assert digest_formatted_conversations(
        format_conversations(make_turns_df(spark, []))
    ).isEmpty()
