"""Streaming price estimates: recording them and aggregating them by district."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.plans.accounts.tables import ACCOUNTS, LEDGERS, PREDICTIONS
from arpent.plans.monitoring.estimates import aggregate_estimates, with_latest_estimate
from arpent.plans.pricing import scoring
from arpent.plans.pricing.model import PriceModel
from arpent.sources.store import Store, Transaction
from arpent.sources.tables import cast_decimals_to_double
from arpent.streaming.rollups import Rollup
from arpent.streaming.runner import DEFAULT_STREAM_CONFIG, Pace, apply_batches

DISTRICT_DAILY_ROLLUP = Rollup(
    "district_prediction_days",
    ["jour", "arrondissement"],
    "year(jour)",
    combine={"latest": "max"},
)


def record_estimates(
    request_stream: DataFrame,
    model: PriceModel,
    store: Store,
    config: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Append an estimate to the history for each valid price request from an active account.

    Each request is recorded once, even with duplicate or late delivery. Returns all recorded rows
    that haven't since been deleted, with their request ids.
    """

    def process_batch(changes: Transaction, batch: DataFrame) -> None:
        with_outcome = scoring.add_request_outcome(
            batch.distinct(), changes.read(ACCOUNTS)
        )
        scoring.record_estimates(with_outcome, changes, model)

    signed_in_requests = request_stream.where(
        "kind = 'predict' AND user_id IS NOT NULL"
    )
    requests = signed_in_requests.select(
        "request_id", "received_at", "user_id", *scoring.REQUEST_FIELDS
    )
    apply_batches(requests, store, LEDGERS[PREDICTIONS], process_batch, config)
    recorded = store.read(LEDGERS[PREDICTIONS]).join(store.read(PREDICTIONS), "id")
    return cast_decimals_to_double(recorded.drop("id"))


def _merge_predictions(changes: Transaction, batch: DataFrame) -> None:
    DISTRICT_DAILY_ROLLUP.absorb(
        changes, aggregate_estimates(batch, F.to_date("created_at").alias("jour"))
    )


def aggregate_district_predictions(
    predictions: DataFrame, store: Store, config: Pace = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Aggregate new predictions and return the count and latest estimate per day and district."""
    projected = predictions.drop("user_id", "nb_pieces")
    apply_batches(
        projected, store, DISTRICT_DAILY_ROLLUP.table, _merge_predictions, config
    )
    return with_latest_estimate(store.read(DISTRICT_DAILY_ROLLUP.table))
