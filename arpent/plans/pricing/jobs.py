"""Job entry points for training, releasing and scoring with the price model."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.plans.pricing import (
    encoding,
    model,
    refresh,
    release,
    scoring,
    service,
    training_data,
)
from arpent.plans.requests import select_requests
from arpent.plans.sales import jobs as sales_jobs
from arpent.sources.formats import CSV
from arpent.sources.inputs import read_table
from arpent.sources.store import open_store
from arpent.sources.tables import create_small_df
from arpent.sources.workspace import stage

ENCODED_SALES = "encoded_sales"
CORRELATION_MATRIX = "sales_correlations.csv"
REJECTED_REQUESTS = "rejected_price_requests"

_METRICS_SCHEMA = """
    lignes_total bigint, lignes_train bigint, lignes_test bigint, r2_score double,
    mae_euros double, rmse_euros double
"""


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_sales")


def _read_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    queue = read_table(spark, data_dir, "app_requests")
    return select_requests(queue, "predict", *scoring.REQUEST_FIELDS)


def training_data_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    minimum_rows: int = training_data.MINIMUM_ROWS,
) -> DataFrame:
    """Check the row count, completeness and validity of the stored sales before training."""
    return training_data.check_training_data(_read_sales(spark, data_dir), minimum_rows)


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable sales into training and test sets, holding out exactly 20%."""
    return training_data.split_sales(_read_sales(spark, data_dir))


def sales_feature_table(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the scaled and one-hot encoded sales as CSV."""
    encoded_df = encoding.encode(_read_sales(spark, data_dir))
    with open_store(spark, store_dir).transaction() as txn:
        txn.replace(ENCODED_SALES, encoded_df, CSV)
    return encoding.with_indicator_array(encoded_df)


def sales_correlation_matrix(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the encoded sales' correlation matrix as CSV and return one row per feature pair."""
    matrix = encoding.compute_correlation_matrix(_read_sales(spark, data_dir))
    with open_store(spark, store_dir).transaction() as txn:
        txn.write_text(CORRELATION_MATRIX, matrix.to_csv(index_label="feature"))
    pairs = (
        (feature_a, feature_b, None if math.isnan(value) else value)
        for feature_a, row in matrix.iterrows()
        for feature_b, value in row.items()
    )
    return create_small_df(
        spark, pairs, "feature_a string, feature_b string, correlation double"
    )


def price_model_train(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Train and save the price model; return each usable sale's prediction and the test metrics."""
    split_df = stage(training_split(spark, data_dir))
    store = service.get_model_store(spark, data_dir, store_dir)
    service.promote_model(service.train_price_model(split_df), store)
    saved_model = model.PriceModel.load(store, release.PRICE_MODEL)
    metric_cols = (
        F.lit(saved_model.metrics[name]).cast("double").alias(name)
        for name in ("r2_score", "mae_euros", "rmse_euros")
    )
    predictions = saved_model.estimate(split_df)
    return predictions.select(
        "id", training_data.PRICE, "split", model.ESTIMATE, *metric_cols
    )


def price_model_compare(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    forest_depth: int = model.FOREST_DEPTH,
) -> DataFrame:
    """Compare a random forest with gradient-boosted trees and publish the leaderboard."""
    estimators = {
        model.RANDOM_FOREST: model.random_forest(depth=forest_depth),
        model.BOOSTED_TREES: model.boosted_trees(),
    }
    store = open_store(spark, store_dir)
    leaderboard = release.compare_learners(
        stage(training_split(spark, data_dir)), estimators, store
    )
    rows = (entry.values() for entry in leaderboard)
    return create_small_df(
        spark, rows, f"modele string, {_METRICS_SCHEMA}, best boolean"
    )


def price_model_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    minimum_r2: float = release.MINIMUM_R2,
) -> DataFrame:
    """Train a candidate and promote it only if its test R-squared is at least ``minimum_r2``."""
    candidate = service.train_price_model(stage(training_split(spark, data_dir)))
    result = release.deliver(candidate, open_store(spark, store_dir), minimum_r2)
    row = [result[name] for name in (*release.METRIC_NAMES, "minimum_r2", "decision")]
    return create_small_df(
        spark, [row], f"{_METRICS_SCHEMA}, minimum_r2 double, decision string"
    )


def sales_model_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    minimum_rows: int = training_data.MINIMUM_ROWS,
    minimum_r2: float = release.MINIMUM_R2,
    continue_on_error: bool = True,
) -> DataFrame:
    """Clean and validate the raw sales, train a candidate and promote it if all checks pass."""
    store = open_store(spark, store_dir)
    clean_sales = sales_jobs.sales_clean(spark, data_dir, store_dir=store.root)
    store.refresh()
    result = refresh.refresh_model(
        clean_sales, store, minimum_rows, minimum_r2, continue_on_error
    )
    return create_small_df(
        spark,
        [(read_table(spark, data_dir, "sale_records").count(), *result.values())],
        f"""lignes_brutes bigint, lignes_propres bigint, failed_checks array<string>,
        {_METRICS_SCHEMA}, decision string""",
    )


def price_requests_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each price request against the model's input ranges and list any errors."""
    validated_df = scoring.validate_requests(_read_price_requests(spark, data_dir))
    return validated_df.select("request_id", "accepted", "errors")


def price_requests_score(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Score valid price requests with the production model and quarantine the invalid ones."""
    production_model = service.model_in_service(spark, data_dir, store_dir)
    requests = _read_price_requests(spark, data_dir)
    rejected_df = (
        scoring.validate_requests(requests).where("NOT accepted").drop("accepted")
    )
    with open_store(spark, store_dir).transaction() as txn:
        txn.replace(REJECTED_REQUESTS, rejected_df)
    return scoring.build_price_quotes(requests, production_model)


def listings_model_valuation(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compare each flat listing's asking price with the production model's prediction."""
    listings = read_table(spark, data_dir, "published_listings")
    return scoring.score_listings(
        listings, service.model_in_service(spark, data_dir, store_dir)
    )
