"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each hash table masks out some fingerprint bits. Any set of ``radius`` bits is masked out by at
least one table, so two fingerprints within that Hamming distance always collide in some table.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError, require_positive
from arpent.llm.components import connected_components
from arpent.llm.corpus import (
    ascii_lower,
    document_key,
    keep_documents,
    text_or_empty,
    window_at,
    split_words,
)
from arpent.llm.salting import salted_lookup
from arpent.llm.workers import make_arrow_udf, map_batches, lengths_to_offsets
from arpent.sources.workspace import stage

BITS = 64
MAX_RADIUS = 7
_ALL_BITS = -1


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            F.concat_ws(" ", *window_at(words, start, shingle_words))
        ),
    )
    return F.when(F.size(words) > 0, hashes).otherwise(F.array(F.lit(0).cast("long")))


def _majority_bits(hash_lists: pa.ListArray) -> pa.Array:
    """Return the bits set in more than half of the hashes of each list. Lists must be non-empty."""
    sizes = hash_lists.value_lengths().to_numpy()
    starts = lengths_to_offsets(sizes)[:-1]
    hashes = hash_lists.flatten().to_numpy()
    majority = np.zeros(len(sizes), np.int64)
    for bit in range(BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        majority |= (2 * votes > sizes).astype(np.int64) << bit
    return pa.array(majority)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``key`` and 64-bit SimHash ``fingerprint`` of each row.

    ASCII letters are lowercased, and shingles are hashed with XXH64 and weighted by frequency. A
    text shorter than a shingle counts as one shingle. A text with no words has fingerprint zero.
    """
    majority_udf = make_arrow_udf(documents.sparkSession, _majority_bits, "long")
    text = ascii_lower(text_or_empty())
    return documents.select(
        document_key().alias("key"), split_words(text).alias("words")
    ).select(
        "key",
        majority_udf(_shingle_hashes(F.col("words"), shingle_words)).alias(
            "fingerprint"
        ),
    )


def covering_masks(bits: int, radius: int) -> list[int]:
    """Build masks over ``bits`` such that any ``radius`` of those bits are covered by one mask.

    Each mask is a signed 64-bit integer containing about half of ``bits``. The bits are labelled
    round-robin with the non-zero vectors of GF(2)^(radius + 1). Each vector also defines a mask:
    the bits whose labels are orthogonal to it. Since ``radius`` labels can't span the space, some
    vector is orthogonal to all of them.
    """
    # Assign unit vectors first, so no mask covers all of ``bits`` if more than ``radius`` are set.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << (BITS - 1))]
    set_bits = [value for value in bit_values if bits & value]
    labelled_bits = [
        (value, vectors[index % len(vectors)]) for index, value in enumerate(set_bits)
    ]
    masks = {
        sum(
            value
            for value, label in labelled_bits
            if (label & vector).bit_count() % 2 == 0
        )
        for vector in vectors
    }
    return sorted(masks)


def _find_bucket_collisions(
    entries: DataFrame, masks: dict[int, list[int]]
) -> DataFrame:
    """Rehash each entry with the submasks of its mask and return those that share a bucket."""
    submasks = entries.sparkSession.createDataFrame(
        pa.table({"ignored": list(masks), "finer": list(masks.values())})
    )
    # Safe to broadcast: the mask count is bounded by the radius and the 64 bits, not by data size.
    bucketed = (
        entries.join(F.broadcast(submasks), "ignored")
        .select("fingerprint", F.explode("finer").alias("ignored"))
        .withColumn("bucket", F.col("fingerprint").bitwiseAND(F.bitwise_not("ignored")))
    )
    collisions = stage(
        bucketed.groupBy("bucket", "ignored").count().where(F.col("count") > 1)
    )
    return stage(bucketed.join(collisions, ["bucket", "ignored"]))


def _spanning_forest(
    fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges for the graph of fingerprint pairs within ``radius`` bits."""
    frontier = []
    while len(fingerprints):
        if not frontier:
            frontier = [int(fingerprints[0])]
            fingerprints = fingerprints[1:]
        node = frontier.pop()
        within_radius = (
            np.bitwise_count((fingerprints ^ node).view(np.uint64)) <= radius
        )
        for neighbour in fingerprints[within_radius].tolist():
            frontier.append(neighbour)
            yield node, neighbour
        fingerprints = fingerprints[~within_radius]


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = {
            edge
            for members in batch["members"].to_numpy(zero_copy_only=False)
            for edge in _spanning_forest(np.sort(members), radius)
        }
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        yield pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})


def fingerprint_links(
    distinct_df: DataFrame, radius: int = 3, bucket_rows: int = 256
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values within Hamming distance ``radius``.

    The edges give the same connected components as the full set of matching pairs.

    Buckets larger than ``bucket_rows`` are split recursively rather than collected or truncated.
    Their members differ only in the masked bits, so new covering masks are built over those bits,
    roughly halving them at each level.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_rows < 2**radius:
        raise InvalidOptionError(
            f"radius must be 0 to {MAX_RADIUS}, and bucket_rows at least 2 ** radius"
        )
    pending = distinct_df.select(
        "fingerprint", F.lit(_ALL_BITS).cast("long").alias("ignored")
    )
    pending_masks, levels = [_ALL_BITS], []
    while pending_masks:
        masks = {bits: covering_masks(bits, radius) for bits in pending_masks}
        entries = _find_bucket_collisions(pending, masks)
        within_limit = (
            F.least("count", F.pow(F.lit(2), F.bit_count("ignored"))) <= bucket_rows
        )
        buckets = entries.where(within_limit).groupBy("bucket", "ignored")
        levels.append(
            buckets.agg(F.collect_set("fingerprint").alias("members")).select("members")
        )
        pending = (
            entries.where(~within_limit).select("fingerprint", "ignored").distinct()
        )
        pending_masks = [
            row.ignored for row in pending.select("ignored").distinct().collect()
        ]
    verify = partial(_verify_buckets, radius=radius)
    return map_batches(reduce(DataFrame.union, levels), verify, "one long, other long")


def find_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``key`` for each row.

    Fingerprints match if they differ in at most ``radius`` bits. ``component_id`` is the smallest
    id in the connected component, and ``kept`` flags that document. Fingerprints are deduplicated
    before the search, so exact duplicates never generate pairs.

    Null and empty texts have fingerprint zero and are matched as usual; long texts are not
    truncated. Null ids sort last. Duplicate rows get identical results. Empty input returns no
    rows.
    """
    require_positive(shingle_words=shingle_words)
    fingerprints = stage(compute_fingerprints(documents, shingle_words))
    distinct_df = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = connected_components(fingerprint_links(distinct_df, radius))
    matched = stage(
        distinct_df.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    canonical_keys = stage(matched.groupBy("root").agg(F.min("key").alias("leader")))
    assignments = matched.join(canonical_keys, "root").select("fingerprint", "leader")
    canonical_lookup = distinct_df.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "key").alias("leader")
    )
    return salted_lookup(
        fingerprints, canonical_lookup, "fingerprint", F.col("key")
    ).select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicates`` component, choosing the lowest id."""
    components = find_near_duplicates(
        documents, shingle_words=shingle_words, radius=radius
    )
    return keep_documents(documents, components.where("kept"))
