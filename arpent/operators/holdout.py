"""Deterministic, exact-size holdout sampling without shuffling the input rows."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_PASS = 10
_SORTABLE_ROWS = 100_000


def _count_by_prefix(hashes: DataFrame, shift: int) -> list[tuple[int, int]]:
    """Return sorted (hash prefix, count) pairs: at most 1,024, as a pass adds up to 10 bits."""
    counts = hashes.groupBy(F.shiftright("hash", shift)).count().collect()
    return sorted(map(tuple, counts))


def holdout_condition(
    rows: DataFrame,
    key: str,
    fraction: float,
    seed: int,
    sortable_rows: int = _SORTABLE_ROWS,
) -> Column:
    """Return a predicate that selects exactly ``fraction`` of the rows, rounded up.

    ``key`` must be a unique integer column. The rows with the lowest seeded hashes are selected,
    so the result is independent of row order and partitioning. The 64-bit hash of a 64-bit integer
    never collides, which makes the size exact. The threshold hash is found by narrowing down its
    prefix until at most ``sortable_rows`` candidates remain.
    """
    key_hash = F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))
    candidates = rows.select(key_hash.alias("hash"))
    shift = 64 - _BITS_PER_PASS
    counts = _count_by_prefix(candidates, shift)
    target_rank = math.ceil(sum(count for _, count in counts) * Fraction(str(fraction)))
    if target_rank == 0:
        return F.lit(False)
    while True:
        for prefix, count in counts:
            if target_rank <= count:
                candidates = candidates.where(F.shiftright("hash", shift) == prefix)
                break
            target_rank -= count
        if count <= sortable_rows or shift == 0:
            return (
                key_hash
                <= candidates.orderBy("hash").offset(target_rank - 1).first()[0]
            )
        shift = max(shift - _BITS_PER_PASS, 0)
        counts = _count_by_prefix(candidates, shift)
