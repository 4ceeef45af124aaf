"""Retraining pipeline: validate the cleaned sales, train a candidate and decide on its release."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import ArpentError
from arpent.plans.pricing import release, service
from arpent.plans.pricing.model import ESTIMATE, METRICS, PriceModel
from arpent.plans.pricing.training_data import (
    MODEL_COLUMNS,
    check_training_data,
    split_sales,
)
from arpent.sources.store import Store
from arpent.sources.workspace import stage

DATA_REFUSED = "data_refused"
MODEL_REFUSED = "model_refused"


def _train_and_save_candidate(split_df: DataFrame, store: Store) -> PriceModel:
    """Train and save a candidate model, then reload, smoke-test and return it."""
    with store.transaction() as txn:
        service.train_price_model(split_df).save(txn, release.CANDIDATE_MODEL)
    candidate = PriceModel.load(store, release.CANDIDATE_MODEL)
    mean_prediction = candidate.estimate(split_df).agg(F.avg(ESTIMATE)).first()[0]
    if not (mean_prediction > 0 and candidate.metrics.keys() >= set(METRICS)):
        raise ArpentError(
            "The reloaded candidate gives no positive estimate or lacks metrics"
        )
    return candidate


def refresh_model(
    clean_sales: DataFrame,
    store: Store,
    minimum_rows: int,
    minimum_r2: float,
    continue_on_error: bool,
) -> dict[str, Any]:
    """Retrain the model and return ``failed_checks``, any candidate metrics and the ``decision``.

    A failed data quality check stops the run unless ``continue_on_error`` is set, and even then the
    candidate is never promoted. Any rejection leaves the production model unchanged.
    """
    # Clean sales are deduplicated, so a row hash gives an id independent of order and file layout.
    sales_with_id = clean_sales.withColumn("id", F.xxhash64(F.to_json(F.struct("*"))))
    model_cols = (name for name in MODEL_COLUMNS if name in clean_sales.columns)
    sales = stage(sales_with_id.select("id", *model_cols))
    checks = {
        check.check_name: check
        for check in check_training_data(sales, minimum_rows).collect()
    }
    failed_checks = sorted(name for name, check in checks.items() if not check.passed)
    result = {
        "lignes_propres": checks["enough_rows"].observed,
        "failed_checks": failed_checks,
        **dict.fromkeys(release.METRIC_NAMES),
        "decision": DATA_REFUSED if failed_checks else MODEL_REFUSED,
    }
    if failed_checks and not continue_on_error:
        return result

    split_df = stage(split_sales(sales))
    split_counts = {"train": 0, "test": 0} | dict(
        split_df.groupBy("split").count().collect()
    )
    result |= {
        f"lignes_{split_name}": count for split_name, count in split_counts.items()
    }
    result["lignes_total"] = sum(split_counts.values())
    if split_counts["train"]:
        candidate = _train_and_save_candidate(split_df, store)
        result |= {name: candidate.metrics[name] for name in release.METRIC_NAMES}
        decision = (
            None
            if failed_checks
            else release.deliver(candidate, store, minimum_r2)["decision"]
        )
        if decision == release.ACCEPTED:
            result["decision"] = release.ACCEPTED
    return result
