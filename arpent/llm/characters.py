"""Represent a batch of texts as one code point array for vectorized feature extraction."""

from functools import cache, cached_property

import numpy as np

from arpent.llm.workers import lengths_to_offsets

# Character class bit flags. Uncased letters count as lowercase.
UPPER, LOWER, DIGIT, SPACE, OTHER = 1, 2, 4, 8, 16
LETTER = UPPER | LOWER

# A multiplier with well-mixed bits. It must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lowercase form of every code point."""
    lowered = np.arange(0x110000, dtype="<u4")
    characters = lowered.view("<U1")
    predicates = (
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
        np.strings.isspace,
    )
    kinds = np.select(
        [pred(characters) for pred in predicates], [UPPER, LOWER, DIGIT, SPACE], OTHER
    )
    uppercase_codes = np.flatnonzero(kinds == UPPER)
    lowered[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return kinds.astype(np.uint8), lowered


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def combine_hashes(*hashes: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise into order-sensitive 64-bit ones. The first must be an array."""
    combined = np.zeros(len(hashes[0]), np.uint64)
    for value in hashes:
        combined = (combined + np.asarray(value).astype(np.uint64) + 1) * np.uint64(
            _HASH_BASE
        )
        combined ^= combined >> 29
    return combined


class CharacterBuffer:
    """Concatenated texts, with ``separator`` before, between and after them.

    ``starts`` holds the start offset of each text.
    """

    def __init__(self, texts: list[str], separator: str = " ") -> None:
        joined = separator.join(["", *texts, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = lengths_to_offsets(lengths + len(separator))[:-1] + len(separator)
        self.kinds = _code_point_tables()[0].take(self.codes)
        self.lowered = _code_point_tables()[1].take(self.codes)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each buffer position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def runs(self, kind_mask: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of the maximal character runs matching ``kind_mask``."""
        matches = (self.kinds & kind_mask) != 0
        boundaries = np.flatnonzero(np.diff(matches, prepend=False, append=False))
        return boundaries[::2], boundaries[1::2]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.codes)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, size) * self.lowered, out=prefix_sums[1:])
        return prefix_sums, _powers(pow(_HASH_BASE, -1, 2**64), size + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive, position-independent hash of each span."""
        prefix_sums, inverse_powers = self._polynomial
        return combine_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )
