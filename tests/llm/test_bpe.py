"""Tests that chunked and per-word BPE encoding match the reference tokenizer on the full text."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from arpent.errors import MissingInputError
from arpent.llm import bpe, jobs
from tests.llm.support import make_corpus, sort_rows, generate_prose, read_sample_table
from tests.support import get_test_data_dir, collect_rows

# Synthetic fragments whose tokenization depends on the surrounding text.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\xa0",
    "'s",
    "'",
    "!!",
    "~",
    "the",
    "İ",
    "Σ",
    "e",
    "́",
    "̣",
    "😀",
    "12",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "a" * 70,
    "漢字",
    "가",
    " " * 300,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(spark, request) -> str:
    return bpe.read_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/{request.param}")


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def make_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(50, 400))) for _ in range(40)
    ]
    long_word = generate_prose(1, 1_500).replace(" ", "").replace(".", "")
    return [
        *random_texts,
        long_word,
        "a" * 3_001,
        "ab" * 1_500,
        "!" * 999 + "'s",
        "e" + "́" * 900 + "̣",
    ]


def test_merged_segments_match_full_encoding_for_random_splits(definition):
    codec = bpe.Codec(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(2)
    for text in make_edge_case_texts():
        offsets = [0, *sorted(rng.sample(range(1, len(text)), 6)), len(text)]
        chunks = [text[start:end] for start, end in zip(offsets, offsets[1:])]
        merged = bpe.tree_merge_encodings(
            codec, [bpe.EncodedSegment(chunk, codec.ids(chunk)) for chunk in chunks]
        )
        assert merged.ids.tolist() == reference_token_ids(tokenizer, text)


def test_merge_within_long_word_reencodes_only_boundary_window(definition, monkeypatch):
    codec = bpe.Codec(definition)
    text = generate_prose(1, 5_000).replace(" ", "").replace(".", "")
    segments = [
        bpe.EncodedSegment(chunk, codec.ids(chunk))
        for chunk in (text[:9_001], text[9_001:])
    ]
    original_encode, input_lengths = codec.ids, []
    monkeypatch.setattr(
        codec,
        "ids",
        lambda chunk: input_lengths.append(len(chunk)) or original_encode(chunk),
    )
    assert (
        bpe.merge_encodings(codec, *segments).ids.tolist()
        == original_encode(text).tolist()
    )
    assert max(input_lengths) <= 1_024


def test_encoding_matches_reference_when_word_cache_overflows(definition, monkeypatch):
    monkeypatch.setattr(bpe, "_WORD_MEMORY_BYTES", 2_000)
    codec = bpe.Codec(definition)
    tokenizer = Tokenizer.from_str(definition)
    for text in [
        *make_edge_case_texts(),
        generate_prose(1, 2_000),
        generate_prose(2, 2_000),
        "",
    ]:
        assert unpack_token_ids(
            codec.encode(pa.array([text]))[0].as_py()
        ) == reference_token_ids(tokenizer, text)


def test_encode_and_decode_match_reference_on_edge_cases(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    long_text = generate_prose(3, 30_000)
    rows = [
        *enumerate([None, "", " ", long_text, *make_edge_case_texts()[-8:]]),
        (3, long_text),
        (None, long_text + "😀"),
    ]
    encoded_df = bpe.encode(make_corpus(spark, rows), definition, leaf_bytes=1_000)
    actual = collect_rows(bpe.decode(encoded_df, definition))
    expected = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert sort_rows(
        (doc_id, unpack_token_ids(ids), text) for doc_id, ids, text in actual
    ) == sort_rows(
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )
    assert bpe.encode(make_corpus(spark, []), definition).isEmpty()


def test_round_trip_job_digests_match_reference(spark):
    tokenizer = Tokenizer.from_str(bpe.read_tokenizer(spark))
    expected = []
    for doc_id, text in collect_rows(read_sample_table("documents"), "doc_id", "text"):
        ids = reference_token_ids(tokenizer, text)
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        collect_rows(jobs.token_round_trip(spark, get_test_data_dir("sf0.01")))
    ) == sorted(expected)


def test_missing_tokenizer_error_includes_filename(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        bpe.read_tokenizer(spark, str(tmp_path / "absent.json"))
