"""Model comparison and threshold-based promotion to production."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any

import pandas as pd
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from arpent.plans.pricing.model import (
    PriceModel,
    get_metrics_filename,
    get_training_examples,
)
from arpent.session import run_concurrently
from arpent.sources.store import Store

PRICE_MODEL = "price_model"
CANDIDATE_MODEL = "candidate_price_model"
LEADERBOARD = "price_model_leaderboard.csv"
COMPARISON_REPORT = "price_model_comparison.json"
DELIVERY_REPORT = "price_model_delivery.md"

MINIMUM_R2 = 0.8
ACCEPTED, REFUSED = "accepted", "refused"
METRIC_NAMES = (
    "lignes_total",
    "lignes_train",
    "lignes_test",
    "r2_score",
    "mae_euros",
    "rmse_euros",
)

_DELIVERY_TEMPLATE = """\
# Price model delivery, {now:%Y-%m-%d %H:%M} UTC

Decision: **{decision}**. The test R² is {r2_score}; at least {minimum_r2} is required.

| Figure | Value |
|---|---|
| Model | {modele} |
| Usable sales | {lignes_total} |
| Training sales | {lignes_train} |
| Test sales | {lignes_test} |
| Mean absolute error | {mae_euros:.2f} € |
| Root mean squared error | {rmse_euros:.2f} € |
"""


def compare_learners(
    split_df: DataFrame, estimators: Mapping[str, Estimator], store: Store
) -> list[dict[str, Any]]:
    """Train the estimators on the same split; publish and return the leaderboard, best first."""
    train_df = get_training_examples(split_df)
    tasks = (
        partial(PriceModel.train, *item, split_df, train_df)
        for item in estimators.items()
    )
    ranked = sorted(
        (model.metrics for model in run_concurrently(store.spark, *tasks)),
        key=lambda metrics: (
            metrics["rmse_euros"],
            metrics["mae_euros"],
            metrics["modele"],
        ),
    )
    leaderboard = [
        {name: metrics[name] for name in ("modele", *METRIC_NAMES)}
        | {"best": metrics is ranked[0]}
        for metrics in ranked
    ]
    report = {
        "meilleur_modele": leaderboard[0]["modele"],
        "critere": "lowest rmse_euros",
    }
    with store.transaction() as txn:
        txn.write_text(LEADERBOARD, pd.DataFrame(leaderboard).to_csv(index=False))
        txn.write_json(COMPARISON_REPORT, report | {"resultats": leaderboard})
    return leaderboard


def deliver(
    candidate: PriceModel, store: Store, minimum_r2: float = MINIMUM_R2
) -> dict[str, Any]:
    """Promote a candidate to production if its saved R-squared is at least ``minimum_r2``.

    Returns the saved metrics with the threshold and the ``decision``. If the candidate is rejected,
    only its metrics are saved and the production model is unchanged.
    """
    with store.transaction() as txn:
        txn.write_json(get_metrics_filename(CANDIDATE_MODEL), candidate.metrics)
    metrics = store.read_json(get_metrics_filename(CANDIDATE_MODEL))
    is_accepted = metrics["r2_score"] is not None and metrics["r2_score"] >= minimum_r2
    result = metrics | {
        "minimum_r2": minimum_r2,
        "decision": ACCEPTED if is_accepted else REFUSED,
    }
    if is_accepted:
        with store.transaction() as txn:
            candidate.save(txn, PRICE_MODEL)
            report = _DELIVERY_TEMPLATE.format(now=datetime.now(UTC), **result)
            txn.write_text(DELIVERY_REPORT, report)
    return result
