"""Management of the production price model, shared by the training and scoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.loading import fingerprint
from arpent.plans.pricing.model import (
    BOOSTED_TREES,
    PriceModel,
    boosted_trees,
    get_training_examples,
)
from arpent.plans.pricing.release import PRICE_MODEL
from arpent.plans.pricing.training_data import split_sales, filter_usable_sales
from arpent.sources.inputs import read_table
from arpent.sources.store import Store
from arpent.sources.workspace import get_scratch_dir, stage


def train_price_model(split_df: DataFrame) -> PriceModel:
    """Train and evaluate the gradient-boosted trees model on a train/test split of the sales."""
    return PriceModel.train(
        BOOSTED_TREES, boosted_trees(), split_df, get_training_examples(split_df)
    )


def promote_model(model: PriceModel, store: Store) -> None:
    """Save the model as the production model that scoring jobs load."""
    with store.transaction() as txn:
        model.save(txn, PRICE_MODEL)


def get_model_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    """Return the store that holds the model.

    Without ``store_dir``, use a temporary store keyed by a fingerprint of the usable sales, so jobs
    in this application share it as long as that data is unchanged.
    """
    if store_dir is None:
        sales = filter_usable_sales(read_table(spark, data_dir, "flat_sales"))
        store_dir = get_scratch_dir(spark, f"model-{fingerprint(sales)}")
    return Store(spark, store_dir)


def model_in_service(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> PriceModel:
    """Load the production model. If it is missing, train one only when ``store_dir`` is None."""
    store = get_model_store(spark, data_dir, store_dir)
    if store_dir is None and not store.has(PRICE_MODEL):
        split_df = stage(split_sales(read_table(spark, data_dir, "flat_sales")))
        promote_model(train_price_model(split_df), store)
    return PriceModel.load(store, PRICE_MODEL)
