"""Gradient-boosted trees and random forests trained in a fixed number of passes over the data.

Rows with the same feature bins form a cell and follow the same path through every tree. With
squared error loss, a tree therefore depends only on each cell's sampled row count and label sum.
One shuffle co-locates the rows by cell, the tasks sample them for every tree, and Spark aggregates
the two statistics. The result size is bounded by the bins, regardless of input size or cardinality.
"""

import base64
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import Bucketizer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.operators import tree_nodes
from arpent.operators.tree_nodes import BINS, NODE, TreeParams, grow_tree, predict_tree
from arpent.session import get_parallelism
from arpent.sources.workspace import stage, staging_scope

# Pickle the module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(tree_nodes)

_BUCKETS_PER_LOG_UNIT = 1024
_ROWS_PER_TASK = 500_000
_TOTALS_PER_FETCH = 1_000_000
# Sums of whole cents are exact, so the trees don't depend on summation order.
_CENTS = 100


def bin_edges(df: DataFrame, column: str) -> list[float]:
    """Compute edges for up to ``BINS`` roughly equal-frequency bins, midway between adjacent values.

    All rows are counted in 0.1% wide buckets, so the edges don't depend on row order or partitioning.
    """
    value = F.col(column).cast("double")
    bucket = F.floor(
        F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT
    ).alias("band")
    histogram = (
        df.groupBy(bucket).agg(F.min(value), F.max(value), F.count("*")).toArrow()
    )
    _, min_values, max_values, counts = (
        array.to_numpy() for array in histogram.sort_by("band").columns
    )
    splits = (max_values[:-1] + min_values[1:]) / 2 if len(counts) > 1 else max_values
    if len(splits) >= BINS:
        edge_indices = np.arange(BINS - 1)
        target_indices = counts.cumsum().searchsorted(
            (edge_indices + 1) / BINS * counts.sum()
        )
        # Shift splits that coincide on a frequent value to the following values.
        offsets = np.maximum.accumulate(target_indices - edge_indices).clip(
            max=len(splits) - len(edge_indices)
        )
        splits = splits[edge_indices + offsets]
    return [
        -math.inf,
        *np.nextafter(splits[np.isfinite(splits)], math.inf).tolist(),
        math.inf,
    ]


def fit_bins(
    df: DataFrame, input_cols: Sequence[str], output_cols: Sequence[str]
) -> Bucketizer:
    """Build a ``Bucketizer`` for numeric features. A value on a split point goes to the lower bin."""
    edges = [bin_edges(df, column) for column in input_cols]
    return Bucketizer(
        splitsArray=edges, inputCols=list(input_cols), outputCols=list(output_cols)
    )


def _cell(features: Sequence[str]) -> Column:
    return sum(
        F.col(name).cast("bigint") * BINS**index for index, name in enumerate(features)
    )


def aggregate_tree_samples(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int,
    probabilities: Sequence[float],
    seed: int,
) -> DataFrame:
    """Return the sampled row count (``rows``) and label sum (``cents``) per ``tree`` and ``cell``.

    ``probabilities[k]`` is the probability of sampling a row ``k`` times for a tree. Sampling is
    determined by the tree and a hash of the full row, so otherwise identical rows need an id column.
    """
    thresholds = (np.cumsum(probabilities)[:-1] * 2.0**63).astype(np.uint64)
    salts = np.random.default_rng(seed).integers(2**64, size=trees, dtype=np.uint64)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_cells, row_hashes, cents = (
                column.to_numpy() for column in batch.columns
            )
            cells, cell_starts = np.unique(row_cells, return_index=True)
            sums = np.empty((2, trees, len(cells)))
            for tree_index, salt in enumerate(salts):
                # Apply SplitMix64's mixing steps to decorrelate the samples across trees.
                bits = row_hashes.view(np.uint64) + salt
                bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
                bits = (bits ^ bits >> 27) * 0x94D049BB133111EB >> 1
                weights = (bits >= thresholds[:, None]).sum(0, np.uint8).astype(float)
                sums[:, tree_index] = [
                    np.add.reduceat(values, cell_starts)
                    for values in (weights, weights * cents)
                ]
            key_columns = np.arange(trees).repeat(len(cells)), np.tile(cells, trees)
            columns = [*key_columns, *sums.reshape(2, -1)]
            yield pa.record_batch(columns, ["tree", "cell", "rows", "cents"])

    keyed_df = df.select(
        _cell(features).alias("cell"),
        F.xxhash64(*df.columns).alias("key"),
        F.rint(F.col(label) * _CENTS).alias("cents"),
    )
    num_partitions = max(
        math.ceil(df.count() / _ROWS_PER_TASK), get_parallelism(df.sparkSession)
    )
    # Range partitioning keeps a small cell in one partition and spreads a skewed cell across many.
    return (
        keyed_df.repartitionByRange(num_partitions, "cell", "key")
        .sortWithinPartitions("cell")
        .mapInArrow(
            aggregate_batches, "tree bigint, cell bigint, rows double, cents double"
        )
        .groupBy("tree", "cell")
        .agg(F.sum("rows").alias("rows"), F.sum("cents").alias("cents"))
    )


class TreeEnsembleModel(
    Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted tree ensemble over binned features. Predicts the sum of the trees' leaf values."""

    trees = Param(Params._dummy(), "trees", "the nodes of each tree, in Base64")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [
            np.frombuffer(base64.b64decode(encoded), NODE)
            for encoded in self.getOrDefault("trees")
        ]

        def predict(row_cells: pa.Array) -> pa.Array:
            cells, inverse_indices = np.unique(
                row_cells.to_numpy(), return_inverse=True
            )
            return pa.array(
                sum(predict_tree(tree, cells) for tree in trees)[inverse_indices]
                / _CENTS
            )

        predictions = F.arrow_udf(predict, "double")(_cell(self.getInputCols()))
        return dataset.withColumn(self.getPredictionCol(), predictions)


class _TreeLearner(Estimator):
    """Base estimator for a monetary label and up to seven ``features`` (bin indices below ``BINS``)."""

    def __init__(
        self,
        trees: int,
        tree_params: TreeParams,
        *,
        features: Sequence[str],
        label: str,
        estimate: str,
        seed: int,
    ) -> None:
        super().__init__()
        self.trees = trees
        self.growth = tree_params
        self.seed = seed
        self.features = list(features)
        self.label = label
        self.estimate = estimate

    def _totals(self, df: DataFrame, probabilities: Sequence[float]) -> DataFrame:
        return aggregate_tree_samples(
            df, self.features, self.label, self.trees, probabilities, self.seed
        )

    def _model(self, trees: Sequence[np.ndarray]) -> TreeEnsembleModel:
        encoded_trees = [base64.b64encode(tree.tobytes()).decode() for tree in trees]
        return TreeEnsembleModel()._set(
            trees=encoded_trees, inputCols=self.features, predictionCol=self.estimate
        )


def _iter_tree_totals(
    totals_df: DataFrame, trees: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tree's cells, row counts and label sums, collecting the staged totals in batches."""
    num_cells = totals_df.count() // trees
    trees_per_batch = max(_TOTALS_PER_FETCH // num_cells, 1)
    for start in range(0, trees, trees_per_batch):
        batch = totals_df.where(
            F.col("tree").between(start, start + trees_per_batch - 1)
        ).toArrow()
        batch = batch.sort_by(
            [("tree", "ascending"), ("cell", "ascending")]
        ).drop_columns("tree")
        yield from zip(
            *(column.to_numpy().reshape(-1, num_cells) for column in batch.columns),
            strict=True,
        )


class BoostedTrees(_TreeLearner):
    """Gradient boosting with squared error loss, using the same updates as MLlib's ``GBTRegressor``.

    The first tree fits the labels. Each later tree fits the negative gradient (twice the residual),
    scaled by the learning ``rate``. Every iteration samples each row with probability ``row_share``.
    """

    def __init__(
        self,
        trees: int,
        tree_params: TreeParams,
        rate: float,
        row_share: float,
        **kwargs,
    ) -> None:
        super().__init__(trees, tree_params, **kwargs)
        self.rate, self.row_share = rate, row_share

    def _fit(self, dataset: DataFrame) -> TreeEnsembleModel:
        trees, predictions, step_size = [], 0.0, 1.0
        with staging_scope(dataset.sparkSession):
            totals_df = stage(
                self._totals(dataset, [1 - self.row_share, self.row_share])
            )
            for tree_index, (cells, counts, cents) in enumerate(
                _iter_tree_totals(totals_df, self.trees)
            ):
                tree = grow_tree(
                    cells,
                    counts,
                    cents - counts * predictions,
                    self.growth,
                    self.seed + tree_index,
                )
                tree["value"] *= step_size
                trees.append(tree)
                predictions += predict_tree(tree, cells)
                if counts.any():
                    step_size = 2 * self.rate
        return self._model(trees)


class RandomForest(_TreeLearner):
    """A random forest that averages trees trained in parallel, each on a Poisson bootstrap sample."""

    def _fit(self, dataset: DataFrame) -> TreeEnsembleModel:
        tree_params, seed = self.growth, self.seed

        def fit_tree(totals: pa.Table) -> pa.Table:
            tree_indices, *cell_stats = (
                column.to_numpy() for column in totals.sort_by("cell").columns
            )
            tree = grow_tree(*cell_stats, tree_params, seed + tree_indices[0])
            return pa.table({"tree": tree_indices[:1], "nodes": [tree.tobytes()]})

        poisson_pmf = [1 / math.e / math.factorial(k) for k in range(18)]
        totals_df = self._totals(dataset, poisson_pmf).where("rows > 0")
        serialized_trees = (
            totals_df.groupBy("tree")
            .applyInArrow(fit_tree, "tree bigint, nodes binary")
            .collect()
        )
        trees = [
            np.frombuffer(nodes, NODE).copy() for _, nodes in sorted(serialized_trees)
        ]
        for tree in trees:
            tree["value"] /= len(trees)
        return self._model(trees or [np.zeros(1, NODE)])
