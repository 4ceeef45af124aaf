"""Distributed byte-pair encoding and decoding that match the ``tokenizers`` library.

Long texts are split in half recursively, regardless of word boundaries, and the chunks are encoded
in separate tasks. The results are then merged pairwise up the tree. Each merge re-encodes a window
around the chunk boundary, doubling the window until its tokens match those on both sides.

Token ids are stored as one binary value of little-endian unsigned 32-bit integers. Training code
memory-maps this format, and Spark can slice, concatenate and hash it without deserializing.
"""

import os
from collections.abc import Iterable
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arpent.errors import MissingInputError, require_positive
from arpent.llm.corpus import split_into_chunks, document_key, text_or_empty
from arpent.llm.workers import BATCH_BYTES, make_arrow_udf, list_array
from arpent.sources.files import Files

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
FIRST_WINDOW_CHARS = 128
MIN_MATCHING_TOKENS = 8
_WORD_MEMORY_BYTES = 40 * 2**20
_BYTES_PER_CALL = 4096
_SEPARATOR = " ~ "


class Codec:
    """A tokenizer wrapper that doesn't pad, truncate or add special tokens.

    If the tokenizer has an end-of-word suffix and drops whitespace, words can be encoded
    independently, so each distinct word is encoded once and cached.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._word_by_word = bool(word_suffix) and not len(self.ids(" \t\n\v\f\r"))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        max_id = max(self._tokenizer.get_vocab().values())
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 1)), pa.string()
        )

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _one_by_one(self, texts: Iterable[str]) -> pa.Array:
        return pa.array([self.ids(text).tobytes() for text in texts], pa.binary())

    def _in_one_call(self, words: np.ndarray) -> pa.Array:
        """Encode separator-delimited words in a single tokenizer call.

        Falls back to one call per word if any word produces the separator's token id.
        """
        separator_ids = self.ids(_SEPARATOR)
        ids = self.ids(_SEPARATOR.join([*words, ""]))
        is_separator = ids == separator_ids[-1]
        if len(separator_ids) != 1 or is_separator.sum() != len(words):
            return self._one_by_one(words)
        end_offsets = (
            np.flatnonzero(is_separator) - np.arange(len(words))
        ) * ID_TYPE.itemsize
        buffers = np.append(0, end_offsets).astype(np.int32), ids[~is_separator]
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding any cache misses.

        When the cache is full, its newer half, which holds the rarer words, is evicted.
        """
        while self._words.nbytes + self._word_ids.nbytes > _WORD_MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        # Probe the small batch with the larger cache so that the hash table stays small.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = dict_encoded.dictionary.take(cache_misses)
        chunk_count = min(new_words.nbytes // _BYTES_PER_CALL, len(new_words)) + 1
        chunks = np.array_split(new_words.to_numpy(zero_copy_only=False), chunk_count)
        word_ids = pa.concat_arrays([self._word_ids, *map(self._in_one_call, chunks)])
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words]),
            word_ids,
        )
        return word_ids.take(cache_indices).take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of token ids."""
        if not self._word_by_word:
            return self._one_by_one(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        word_ids = list_array(
            words.value_lengths().to_numpy(), self._look_up(words.flatten())
        )
        return pc.binary_join(word_ids, b"")

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each binary value to text, keeping special tokens."""
        values = encoded.to_pylist()
        if self._tokenizer.decoder is None:
            tokens = self._tokens.take(np.frombuffer(b"".join(values), ID_TYPE))
            counts = pc.binary_length(encoded).to_numpy() // ID_TYPE.itemsize
            return pc.binary_join(list_array(counts, tokens), " ")
        id_lists = (np.frombuffer(value, ID_TYPE).tolist() for value in values)
        texts = [
            self._tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
        ]
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def _get_codec(definition: str) -> Codec:
    # Each task has one core, but the library would otherwise start one thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(definition)


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default the word-level BPE in ``TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors don't need access to the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError("Give the tokenizer's path, or set TOKENIZER_DIR")
        path = (
            f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
    fs = Files(spark, path)
    if not fs.is_file(path):
        raise MissingInputError(f"There is no tokenizer at {path}")
    return fs.read_text(path)


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    size = min(len(one), len(other))
    mismatches = np.flatnonzero(one[:size] != other[:size])
    return int(mismatches[0]) if len(mismatches) else size


def _tokens_to_keep(
    side: np.ndarray, edge: np.ndarray, window: np.ndarray
) -> int | None:
    """Return how many leading window tokens are superseded by the segment before the boundary.

    ``side`` encodes that whole segment and ``edge`` only its part of the window. ``edge`` shares a
    suffix with ``side`` and a prefix with ``window``; where these overlap, ``side`` and ``window``
    have the same tokens at the same positions. Returns None if the overlap is too short to trust.
    """
    prefix_end = _common_prefix_length(edge, window)
    suffix_start = len(edge) - _common_prefix_length(edge[::-1], side[::-1])
    return suffix_start if prefix_end - suffix_start >= MIN_MATCHING_TOKENS else None


def merge_encodings(
    codec: Codec, left: EncodedSegment, right: EncodedSegment
) -> EncodedSegment:
    """Merge two adjacent encoded segments. A segment that fits in the window is fully re-encoded."""
    radius = FIRST_WINDOW_CHARS
    while True:
        before = left.text[-radius:]
        after = right.text[:radius]
        left_edge, right_edge, window = map(codec.ids, (before, after, before + after))
        head = tail = 0
        if radius < len(left.text):
            head = _tokens_to_keep(left.ids, left_edge, window)
        if radius < len(right.text):
            tail = _tokens_to_keep(right.ids[::-1], right_edge[::-1], window[::-1])
        if head is not None and tail is not None:
            parts = (
                left.ids[: len(left.ids) - len(left_edge) + head],
                window[head : len(window) - tail],
                right.ids[len(right_edge) - tail :],
            )
            return EncodedSegment(left.text + right.text, np.concatenate(parts))
        radius *= 2


def tree_merge_encodings(codec: Codec, leaves: list[EncodedSegment]) -> EncodedSegment:
    """Recursively merge each half of the leaves, then merge the two results."""
    if len(leaves) == 1:
        return leaves[0]
    halves = leaves[: len(leaves) // 2], leaves[len(leaves) // 2 :]
    return merge_encodings(
        codec, *(tree_merge_encodings(codec, half) for half in halves)
    )


def _merge_leaf_encodings(definition: str, documents: pa.ListArray) -> pa.Array:
    def merge_document(rows: list[dict]) -> bytes:
        leaves = [
            EncodedSegment(row["leaf"], np.frombuffer(row["token_ids"], ID_TYPE))
            for row in rows
        ]
        return tree_merge_encodings(_get_codec(definition), leaves).ids.tobytes()

    return pa.array(map(merge_document, documents.to_pylist()), pa.binary())


def encode(
    documents: DataFrame, tokenizer: str, *, leaf_bytes: int = 32_768
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. ``tokenizer`` is from ``read_tokenizer``.

    Texts of up to ``leaf_bytes`` are encoded as a single leaf, without a shuffle; the token ids
    don't depend on that setting. Null or empty text produces no tokens. Rows with a null ``doc_id``
    and duplicate rows are preserved, each with its own result. Empty input returns no rows.
    """
    require_positive(leaf_bytes=leaf_bytes)
    spark = documents.sparkSession
    text = F.make_valid_utf8(text_or_empty())
    encode_udf = make_arrow_udf(
        spark,
        lambda texts: _get_codec(tokenizer).encode(texts),
        "binary",
        2 * BATCH_BYTES,
    )
    merge_udf = make_arrow_udf(
        spark, partial(_merge_leaf_encodings, tokenizer), "binary"
    )

    size_bytes = F.octet_length(text_or_empty())
    single_leaf_df = documents.where(size_bytes <= leaf_bytes).select(
        "doc_id", encode_udf(text)
    )

    tree_depth = F.ceil(F.log2(size_bytes / leaf_bytes))
    leaves = split_into_chunks(
        text, F.ceil(F.length(text) / F.pow(F.lit(2), tree_depth))
    )
    sorted_leaves = F.sort_array(F.collect_list(F.struct("index", "leaf", "token_ids")))
    multi_leaf_df = (
        documents.where(size_bytes > leaf_bytes)
        .select(document_key().alias("key"), "text")
        .select("key", F.posexplode(leaves).alias("index", "leaf"))
        # This shuffle distributes a document's leaves across tasks and deduplicates repeated rows.
        .groupBy("key", "index", "leaf")
        .agg(F.count("*").cast("int").alias("repeats"))
        .withColumn("token_ids", encode_udf("leaf"))
        .groupBy("key", "repeats")
        .agg(sorted_leaves.alias("leaves"))
        .select(F.explode(F.array_repeat("key.doc_id", "repeats")), merge_udf("leaves"))
    )
    return single_leaf_df.union(multi_leaf_df).toDF("doc_id", "token_ids")


def decode(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text`` for each row.

    Special tokens are kept. Null ``token_ids`` are treated as empty and decode to an empty string.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        token_ids = token_ids.fill_null(b"")
        text = _get_codec(tokenizer).decode(token_ids)
        return pa.StructArray.from_arrays([token_ids, text], ["token_ids", "text"])

    # Returning the ids lets Spark run this in the same Python worker as an upstream encode UDF.
    decode_udf = make_arrow_udf(
        encoded_df.sparkSession, decode_batch, "token_ids binary, text string"
    )
    decoded_df = encoded_df.select("doc_id", decode_udf("token_ids").alias("both"))
    return decoded_df.select("doc_id", "both.*")


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (F.octet_length(token_ids) / ID_TYPE.itemsize).cast("long")
