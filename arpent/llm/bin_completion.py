"""Bin packing by bin completion (Korf, 2002): branch and bound over whole bins.

Only sizes matter, so items of equal size are interchangeable. Sets of sizes and of reachable
subset sums are stored as integer bitsets.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, islice

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_mask = 1 << capacity
    for size in sorted(sizes, reverse=True):
        feasible_mask = residual_mask >> size
        residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
        items = bins_by_residual[residual].pop() if residual < capacity else []
        if items and not bins_by_residual[residual]:
            residual_mask ^= 1 << residual
        items.append(size)
        bins_by_residual[residual - size].append(items)
        residual_mask |= 1 << (residual - size)
    return [
        tuple(items)
        for residual in sorted(bins_by_residual)
        for items in bins_by_residual[residual]
    ]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    For each size threshold, residual capacity below the threshold counts as waste.
    """
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * np.arange(capacity + 1))
    thresholds = np.arange(1, capacity // 2 + 1)
    large_item_bins = len(sizes) - cum_counts[capacity - thresholds]
    other_bins = -(
        (cum_volume[thresholds - 1] - cum_volume[capacity - thresholds]) // capacity
    )
    return int(
        (large_item_bins + other_bins).max(
            initial=len(sizes) - cum_counts[capacity // 2]
        )
    )


class _SearchState:
    """Tracks the unpacked items and the remaining search step budget."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int) -> None:
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.steps = steps
        self.change(sizes, 1)

    def change(self, sizes: Sequence[int], delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            if self.counts[size] == max(delta, 0):
                self.present ^= 1 << size

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether one unpacked item could replace a subset of the completion and still fit.

        The completion's items must already be removed from the state. Swapping two items of equal
        size doesn't count.
        """
        subset_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        dominating_sizes = multi_item_sums
        for slack in range(1, waste + 1):
            dominating_sizes |= (subset_sums | 1) << slack
        return bool(dominating_sizes & self.present)

    def fillings(self, residual: int, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated completions of a bin, by least waste and then largest items."""
        if self.counts[residual]:
            yield (residual,)
            return
        sizes = list(compress(range(residual), self.counts))
        full_mask = (2 << residual) - 1
        sums_by_prefix = [1]
        for size in sizes:
            sums = sums_by_prefix[-1]
            if sums >> size == full_mask >> size:
                break
            for _ in range(min(self.counts[size], residual // size)):
                sums |= sums << size & full_mask
            sums_by_prefix.append(sums)

        def is_reachable(total: int, prefix_length: int) -> int:
            return (
                sums_by_prefix[min(prefix_length, len(sums_by_prefix) - 1)] >> total & 1
            )

        def iter_subsets(total: int, prefix_length: int) -> Iterator[Bin]:
            if not total:
                yield ()
            for index in reversed(range(bisect_right(sizes, total, hi=prefix_length))):
                if not is_reachable(total, index + 1):
                    return
                size = sizes[index]
                for copies in range(min(self.counts[size], total // size), 0, -1):
                    if is_reachable(total - copies * size, index):
                        for rest in iter_subsets(total - copies * size, index):
                            yield (size,) * copies + rest

        for waste in range(min(max_waste, residual) + 1):
            for completion in iter_subsets(residual - waste, len(sizes)):
                self.steps -= 1
                if self.steps < 0:
                    return
                self.change(completion, -1)
                dominated = self._is_dominated(completion, waste)
                self.change(completion, 1)
                if not dominated:
                    yield completion


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items with sizes from 1 to ``capacity`` into as few bins as the search can find.

    Best fit gives the initial incumbent. The search branches on the undominated completions of the
    bin holding the largest unpacked item, and prunes branches that waste too much to beat the
    incumbent. The result is optimal unless ``max_steps`` is reached, and never worse than best fit.
    """
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    state = _SearchState(sizes, capacity, max_steps)
    waste_budget = (len(best) - 1) * capacity - sum(sizes)
    path: list[tuple[Bin, int]] = []
    branch_index = 0
    while len(best) > lower_bound and state.steps > 0:
        state.steps -= 1
        if not state.present:
            waste_budget -= (len(best) - len(path)) * capacity
            best = [packed_bin for packed_bin, _ in path]
        elif waste_budget >= 0:
            largest = state.present.bit_length() - 1
            state.change([largest], -1)
            # Completions are regenerated after backtracking, so the path holds no iterator state.
            completion = next(
                islice(
                    state.fillings(capacity - largest, waste_budget), branch_index, None
                ),
                None,
            )
            if completion is not None:
                state.change(completion, -1)
                waste_budget -= capacity - largest - sum(completion)
                path.append(((largest, *completion), branch_index + 1))
                branch_index = 0
                continue
            state.change([largest], 1)
        if not path:
            break
        last_bin, branch_index = path.pop()
        state.change(last_bin, 1)
        waste_budget += capacity - sum(last_bin)
    return best
