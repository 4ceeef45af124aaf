"""Test SimHash fingerprints, covering masks and connected components against brute force."""

import random
import string
from itertools import combinations

import pytest
import xxhash

from arpent.errors import InvalidOptionError
from arpent.llm import jobs
from arpent.llm.components import connected_components
from arpent.llm.simhash import covering_masks, fingerprint_links, find_near_duplicates
from arpent.sources.tables import create_small_df
from tests.llm.support import (
    make_corpus,
    sort_rows,
    generate_prose,
    read_sample_table,
    split_words,
)
from tests.support import get_test_data_dir, collect_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = split_words((text or "").translate(lowercase_map))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_component_roots(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def is_within_hamming_distance(left: int, right: int, radius: int = 3) -> bool:
    return ((left ^ right) & UINT64_MASK).bit_count() <= radius


def test_job_matches_all_pairs_comparison(spark):
    texts = collect_rows(read_sample_table("documents", "sf0.001"), "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*map(fingerprints.get, pair))
    )
    roots = reference_component_roots(fingerprints, edges)
    actual = jobs.near_duplicate_components(spark, get_test_data_dir("sf0.001"))
    assert sorted(collect_rows(actual)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id], doc_id == roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@pytest.mark.parametrize(
    ("bits", "radius"), [(-1, 3), (-1, 1), (0xF0F0_0FF1, 3), (0b11111, 4)]
)
def test_masks_cover_every_bit_difference_within_radius(bits, radius):
    masks = covering_masks(bits, radius)
    assert all(mask & bits == mask != bits for mask in masks)
    for difference in combinations(
        [1 << i for i in range(64) if bits >> i & 1], radius
    ):
        assert any(sum(difference) & ~mask == 0 for mask in masks)


def test_oversized_buckets_preserve_connectivity_without_false_positives(spark):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(63) - 2**63
    bit_flips = (rng.sample(range(26), rng.randint(0, 7)) for _ in range(400))
    fingerprints = sorted(
        {base_fingerprint ^ sum(1 << i for i in bits) for bits in bit_flips}
    )
    df = create_small_df(spark, zip(fingerprints), "fingerprint long")
    edges = collect_rows(fingerprint_links(df, bucket_rows=8))
    assert all(is_within_hamming_distance(*edge) for edge in edges)
    all_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair)
    ]
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, all_edges
    )
    with pytest.raises(InvalidOptionError):
        fingerprint_links(df, bucket_rows=7)


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 701),
    ]
    actual = connected_components(
        create_small_df(spark, [*edges, (900, 900)], "one long, other long")
    )
    assert dict(collect_rows(actual)) == reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )


def test_near_duplicate_detection_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 30_000)
    rows = [
        (4, None),
        (3, ""),
        (9, " \t\n"),
        (1, long_text),
        (2, long_text + " end"),
        (5, "Two  WORDS"),
        (6, "two words"),
        (6, "two words"),
        (None, "two words"),
        (7, "É"),
        (8, "é"),
    ]
    actual = sort_rows(
        collect_rows(find_near_duplicates(make_corpus(spark, rows)).drop("key"))
    )
    assert [row[1] & UINT64_MASK for row in actual] == [
        reference_fingerprint(text) for _, text in sort_rows(rows)
    ]
    assert [row[2] for row in actual] == [1, 1, 3, 3, 5, 5, 5, 7, 8, 3, 5]
    assert [row[0] for row in actual if row[3]] == [1, 3, 5, 7, 8]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()
