"""Test bin completion against exhaustive search and packed sequences against source documents."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from arpent.errors import InvalidOptionError
from arpent.llm import bpe, jobs, packing
from arpent.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from tests.llm.support import make_corpus, sort_rows, generate_prose, read_sample_table
from tests.support import assert_same_rows, get_test_data_dir, collect_rows


def solve_optimal_packing(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by minimizing (bin count, last bin load) for every subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = []
        for i, size in enumerate(sizes):
            if subset >> i & 1:
                bins, used = best[subset ^ 1 << i]
                candidates.append(
                    (bins, used + size) if used + size <= capacity else (bins + 1, size)
                )
        best.append(min(candidates))
    return best[-1][0]


def sequence_lengths(layout) -> list[int]:
    """Return the length of each sequence, asserting that there are no gaps or overlaps."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(layout, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_bin_completion_is_optimal_and_can_beat_best_fit():
    rng, improved_count = random.Random(1), 0
    for _ in range(500):
        capacity = rng.choice([7, 20, 100])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 11))]
        bins = complete_bins(sizes, capacity, max_steps=10**6)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert max(map(sum, bins)) <= capacity
        assert (
            bin_count_lower_bound(sizes, capacity)
            <= len(bins)
            == solve_optimal_packing(sizes, capacity)
        )
        improved_count += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert improved_count >= 10


def test_zero_max_steps_falls_back_to_best_fit():
    sizes = [3, 3, 2, 2, 2, 2]
    assert complete_bins(sizes, 7, max_steps=0) == best_fit_decreasing(sizes, 7)
    assert complete_bins(sizes, 7, max_steps=20) == [(3, 2, 2), (3, 2, 2)]


def test_job_packs_all_tokens_into_fewest_sequences(spark):
    tokenizer = Tokenizer.from_str(bpe.read_tokenizer(spark))
    expected = []
    for doc_id, text in collect_rows(read_sample_table("documents"), "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    layout = jobs.sequence_layout(spark, get_test_data_dir("sf0.01")).toArrow()
    assert sorted(row[:5] for row in collect_rows(layout)) == sorted(expected)
    lengths = sequence_lengths(layout)
    assert max(lengths) <= 2048 and len(lengths) == math.ceil(sum(lengths) / 2048)


def test_edge_case_rows_round_trip_through_packing(spark):
    tokenizer_json = bpe.read_tokenizer(spark)
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, generate_prose(1, 3_000)),
        (6, "twice"),
    ]
    rows += [(6, "twice"), (None, "no id")]
    pieces = packing.split_into_pieces(
        bpe.encode(make_corpus(spark, rows), tokenizer_json), 16
    )
    sequences = packing.assemble_sequences(packing.pack_sequences(pieces, 16))
    actual = [
        (doc_id, ids.tolist())
        for _, tokens, doc_ids, offsets in collect_rows(sequences)
        for doc_id, ids in zip(
            doc_ids, np.split(np.frombuffer(tokens, "<u4"), offsets[1:])
        )
    ]
    encode = Tokenizer.from_str(tokenizer_json).encode
    encoded = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids[i : i + 16])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 16)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert packing.plan_sequence_layout(
        make_corpus(spark, []), tokenizer_json
    ).isEmpty()


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    columns = ("id AS row", "1 + pmod(hash(id), 600) AS length", "0 AS shard")
    pieces = spark.range(6_000).selectExpr(*columns)
    packed = packing.pack_sequences(pieces, 2048, shard_pieces=1_000).toArrow()
    lengths = sequence_lengths(packed)
    assert (
        len(packed) == 6_000
        and max(lengths) <= 2048
        and len(lengths) <= sum(lengths) / 2048 + 6
    )
    assert_same_rows(
        packing.pack_sequences(pieces.repartition(5), 2048, shard_pieces=1_000), packed
    )
    with pytest.raises(InvalidOptionError):
        packing.pack_sequences(pieces, 100)
