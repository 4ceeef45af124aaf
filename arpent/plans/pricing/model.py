"""Training, evaluation and persistence of the flat price regression models.

The estimators sample each training sale independently, so subsampling, bootstrapping and leaf sizes
are all measured in sales. Scoring traverses the trees only once per distinct feature combination.
"""

import math
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import MissingInputError
from arpent.functions.districts import DISTRICTS
from arpent.operators.joins import look_up
from arpent.operators.tree_nodes import TreeParams
from arpent.operators.trees import BoostedTrees, RandomForest, fit_bins
from arpent.plans.pricing.training_data import (
    AREA,
    DISTRICT,
    FEATURES,
    PRICE,
    ROOMS,
    SEED,
    TEST_FRACTION,
)
from arpent.sources.store import Snapshot, Transaction

BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"
ESTIMATE = "prix_estime"

METRICS = (
    "modele",
    "type_probleme",
    "cible",
    "features",
    "lignes_total",
    "lignes_train",
    "lignes_test",
    "r2_score",
    "mae_euros",
    "rmse_euros",
    "test_size",
    "random_state",
)
# With only three features, deeper trees overfit: depth 30 does not reduce the test error.
FOREST_DEPTH = 10

_BINNED_COLUMNS = ("area_bin", "rooms_bin")
_IS_CATEGORICAL = (False, False, True)
_SHARED_PARAMS = {
    "features": (*_BINNED_COLUMNS, "district_index"),
    "label": PRICE,
    "estimate": ESTIMATE,
    "seed": SEED,
}


def boosted_trees(trees: int = 300) -> Estimator:
    """Create the gradient-boosted trees estimator used for the price model."""
    tree_params = TreeParams(_IS_CATEGORICAL, depth=5, feature_share=0.9)
    return BoostedTrees(trees, tree_params, rate=0.05, row_share=0.9, **_SHARED_PARAMS)


def random_forest(trees: int = 200, depth: int = FOREST_DEPTH) -> Estimator:
    """Create the random forest estimator used as a baseline for the price model."""
    return RandomForest(
        trees, TreeParams(_IS_CATEGORICAL, depth, rows_per_leaf=2), **_SHARED_PARAMS
    )


def get_training_examples(split_df: DataFrame) -> DataFrame:
    """Return the training rows of a staged train/test split.

    Sampling depends only on row ids and values, so the same sales produce the same model regardless
    of cluster or file layout.
    """
    train_df = split_df.where("split = 'train'").select("id", *FEATURES, PRICE)
    if train_df.isEmpty():
        raise MissingInputError("There are no usable sales to train on")
    return train_df


def fit(estimator: Estimator, train_df: DataFrame) -> PipelineModel:
    """Fit the preprocessing stages and the estimator, treating the district as categorical.

    The indexer has labels for all twenty districts and an extra index for unknown values, so a
    district missing from the training data can still be scored.
    """
    district_indexer = StringIndexerModel.from_labels(
        list(map(str, DISTRICTS)), DISTRICT, "district_index", handleInvalid="keep"
    )
    bucketizer = fit_bins(train_df, (AREA, ROOMS), _BINNED_COLUMNS)
    return Pipeline(stages=[district_indexer, bucketizer, estimator]).fit(train_df)


def _with_estimates(flats: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Add predictions via a lookup join, far cheaper than traversing hundreds of trees per row."""
    lookup_df = pipeline.transform(flats.select(*FEATURES).distinct())
    return look_up(flats, lookup_df.select(*FEATURES, ESTIMATE), FEATURES)


def compute_regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return a single row with the count, R-squared, MAE and RMSE of the predictions.

    R-squared is undefined when all prices are equal, in which case it is null.
    """
    return predictions.selectExpr(PRICE, f"{ESTIMATE} - {PRICE} AS error").selectExpr(
        "count(*) AS lignes_test",
        f"round(1 - try_divide(avg(error * error), var_pop({PRICE})), 4) AS r2_score",
        "round(avg(abs(error)), 2) AS mae_euros",
        "round(sqrt(avg(error * error)), 2) AS rmse_euros",
    )


@dataclass(frozen=True)
class PriceModel:
    """A fitted pipeline and its test set metrics."""

    pipeline: PipelineModel
    metrics: dict[str, Any]

    @classmethod
    def train(
        cls, name: str, estimator: Estimator, split_df: DataFrame, train_df: DataFrame
    ) -> "PriceModel":
        """Fit on ``train_df`` (from ``get_training_examples``) and evaluate on the test split."""
        pipeline = fit(estimator, train_df)
        test_df = split_df.where("split = 'test'")
        test_metrics = compute_regression_metrics(
            _with_estimates(test_df, pipeline)
        ).first()
        train_count = train_df.count()
        metrics = {
            "modele": name,
            "type_probleme": "regression",
            "cible": PRICE,
            "features": list(FEATURES),
            "lignes_total": train_count + test_metrics.lignes_test,
            "lignes_train": train_count,
            **test_metrics.asDict(),
            "test_size": TEST_FRACTION,
            "random_state": SEED,
        }
        return cls(pipeline, metrics)

    @classmethod
    def load(cls, store: Snapshot, name: str) -> "PriceModel":
        """Load a saved model, raising ``MissingInputError`` if its metrics lack a valid MAE."""
        metrics = store.read_json(get_metrics_filename(name))
        mae = metrics.get("mae_euros")
        if type(mae) not in (int, float) or not 0 <= mae < math.inf:
            raise MissingInputError(f"The metrics of {name} hold no valid mae_euros")
        return cls(PipelineModel.load(store.path(name)), metrics)

    def save(self, txn: Transaction, name: str) -> None:
        """Save the pipeline and its metrics in the same transaction."""
        self.pipeline.save(txn.new_path(name))
        txn.write_json(get_metrics_filename(name), self.metrics)

    @property
    def typical_error(self) -> float:
        """The mean absolute error (MAE) on the test set, in euros."""
        return float(self.metrics["mae_euros"])

    def estimate(
        self, flats: DataFrame, area: str = AREA, rooms: str = ROOMS
    ) -> DataFrame:
        """Add the ``prix_estime`` prediction column. Requires an ``arrondissement`` column."""
        features_df = flats.withColumns(
            {AREA: F.col(area).cast("double"), ROOMS: F.col(rooms)}
        )
        return _with_estimates(features_df, self.pipeline).select(
            *flats.columns, ESTIMATE
        )


def get_metrics_filename(model_name: str) -> str:
    """Return the name of the JSON metrics file saved with a model."""
    return f"{model_name}_metrics.json"
