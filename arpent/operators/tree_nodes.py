"""Training and prediction for a single regression tree, based on per-cell aggregates.

A cell is a 64-bit integer packing a row's feature bins, one per byte, least significant first.
"""

import math
from typing import NamedTuple

import numpy as np

BINS = 256
# ``right`` is a bitmask of the bins routed to ``child + 1``. A leaf's ``child`` is its own index.
NODE = np.dtype(
    [("value", "<f8"), ("child", "<i4"), ("feature", "u1"), ("right", "u1", BINS // 8)]
)


class TreeParams(NamedTuple):
    """Tree hyperparameters. ``is_category`` has one flag per feature."""

    is_category: tuple[bool, ...]
    depth: int
    rows_per_leaf: int = 1
    feature_share: float = 1.0


def _unpack_bins(cells: np.ndarray, feature: np.ndarray | int) -> np.ndarray:
    return (cells >> 8 * feature) & (BINS - 1)


def _child_indices(tree: np.ndarray, at: np.ndarray, cells: np.ndarray) -> np.ndarray:
    bins = _unpack_bins(cells, tree["feature"][at])
    return tree["child"][at] + (tree["right"][at, bins >> 3] >> (bins & 7) & 1)


def predict_tree(tree: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Traverse the tree and return the leaf value for each cell."""
    node_indices = np.zeros_like(cells)
    while (
        (next_indices := _child_indices(tree, node_indices, cells)) != node_indices
    ).any():
        node_indices = next_indices
    return tree["value"][node_indices]


def _find_best_splits(
    rows: np.ndarray, label_sums: np.ndarray, is_category: bool, rows_per_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best squared-error reduction and right-child bitmask, given its histograms.

    Categories are sorted by mean label, since the optimal split is a threshold in that order.
    """
    bin_order = np.broadcast_to(np.arange(rows.shape[1]), rows.shape)
    if is_category:
        bin_order = np.where(
            rows > 0, label_sums / np.maximum(rows, 1), np.inf
        ).argsort(kind="stable")
    left_count, left_sum = (
        np.take_along_axis(hist, bin_order, 1).cumsum(1) for hist in (rows, label_sums)
    )
    right_count = left_count[:, -1:] - left_count
    right_sum = left_sum[:, -1:] - left_sum
    mean_diff = left_sum / np.maximum(left_count, 1) - right_sum / np.maximum(
        right_count, 1
    )
    gains = (
        (np.minimum(left_count, right_count) >= rows_per_leaf)
        * mean_diff**2
        * left_count
        * right_count
        / (left_count + right_count)
    )
    goes_right = np.ones((len(rows), BINS), bool)
    goes_right[:, : rows.shape[1]] = bin_order.argsort() > gains.argmax(
        1, keepdims=True
    )
    return gains.max(1), np.packbits(goes_right, axis=1, bitorder="little")


def grow_tree(
    cells: np.ndarray,
    rows: np.ndarray,
    label_sums: np.ndarray,
    tree_params: TreeParams,
    seed: int,
) -> np.ndarray:
    """Fit a regression tree from per-cell row counts (``rows``) and ``label_sums``."""
    cells, rows, label_sums = (column[rows > 0] for column in (cells, rows, label_sums))
    rng = np.random.default_rng(seed)
    num_features = len(tree_params.is_category)
    tree, node_indices, level_start = np.zeros(1, NODE), np.zeros_like(cells), 0
    for depth in range(tree_params.depth + 1):
        if not len(cells):
            break
        level, level_indices = tree[level_start:], node_indices - level_start
        level["value"] = np.bincount(level_indices, label_sums) / np.bincount(
            level_indices, rows
        )
        best_gain = np.zeros(len(level))
        feature_ranks = rng.random((num_features, len(level))).argsort(axis=0)
        feature_mask = feature_ranks < math.ceil(
            num_features * tree_params.feature_share
        )
        for feature, is_category in enumerate(
            tree_params.is_category if depth < tree_params.depth else ()
        ):
            bins = _unpack_bins(cells, feature)
            num_bins = bins.max() + 1
            histograms = (
                np.bincount(
                    level_indices * num_bins + bins, column, len(level) * num_bins
                ).reshape(-1, num_bins)
                for column in (rows, label_sums)
            )
            gain, right_mask = _find_best_splits(
                *histograms, is_category, tree_params.rows_per_leaf
            )
            is_better = feature_mask[feature] & (gain > best_gain)
            best_gain[is_better], level["right"][is_better] = (
                gain[is_better],
                right_mask[is_better],
            )
            level["feature"][is_better] = feature
        is_split = best_gain > 0
        left_children = len(tree) + 2 * (is_split.cumsum() - 1)
        level["child"] = np.where(
            is_split, left_children, np.arange(level_start, len(tree))
        )
        cells, rows, label_sums, node_indices = (
            column[is_split[level_indices]]
            for column in (cells, rows, label_sums, node_indices)
        )
        node_indices, level_start = _child_indices(tree, node_indices, cells), len(tree)
        tree = np.concatenate([tree, np.zeros(2 * is_split.sum(), NODE)])
    return tree
