"""Batch scoring of price requests and listings with the price model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.districts import FIRST_DISTRICT, LAST_DISTRICT, district_strict
from arpent.operators.loading import (
    record_processed_requests,
    filter_unprocessed_requests,
)
from arpent.operators.rules import violates_any, broken_rules
from arpent.plans.accounts.tables import LEDGERS, PREDICTIONS, append_history
from arpent.plans.pricing.model import ESTIMATE, PriceModel
from arpent.plans.requests import with_caller_role
from arpent.sources.store import Transaction

# Input ranges supported by the model: inclusive bounds per request field.
_FIELD_RANGES = {
    "surface": (9, 300),
    "nombre_pieces": (1, 12),
    "arrondissement": (FIRST_DISTRICT, LAST_DISTRICT),
}
REQUEST_FIELDS = tuple(_FIELD_RANGES)
_REQUEST_RULES = {
    name: f"({name} BETWEEN {min_value} AND {max_value}) IS NOT TRUE"
    for name, (min_value, max_value) in _FIELD_RANGES.items()
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and an ``errors`` column listing null or out-of-range fields."""
    return requests.withColumns(
        {
            "accepted": ~violates_any(_REQUEST_RULES),
            "errors": broken_rules(_REQUEST_RULES),
        }
    )


def score_valid_requests(requests: DataFrame, model: PriceModel) -> DataFrame:
    """Filter to rows whose ``REQUEST_FIELDS`` are in range and add their predictions."""
    valid_df = requests.where(~violates_any(_REQUEST_RULES))
    return model.estimate(valid_df, area="surface", rooms="nombre_pieces")


def add_request_outcome(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``outcome``, which is 'recorded' only for valid requests from active accounts."""
    outcome = (
        F.when(violates_any(_REQUEST_RULES), "invalid")
        .when(F.isnull("caller_role"), "not_signed_in")
        .otherwise("recorded")
    )
    return with_caller_role(requests, accounts).select(
        *requests.columns, outcome.alias("outcome")
    )


def record_estimates(requests: DataFrame, txn: Transaction, model: PriceModel) -> None:
    """Idempotently append a prediction to the history for each request with outcome 'recorded'."""
    eligible_df = requests.where("outcome = 'recorded'")
    pending_df = filter_unprocessed_requests(
        txn, LEDGERS[PREDICTIONS], eligible_df, "received_at"
    )
    predictions = score_valid_requests(pending_df, model).selectExpr(
        "request_id",
        "user_id",
        "surface",
        "nombre_pieces AS nb_pieces",
        "arrondissement",
        f"greatest({ESTIMATE}, 0) AS predicted_price",
        "received_at AS created_at",
    )
    appended_df = append_history(txn, PREDICTIONS, predictions)
    record_processed_requests(
        txn, LEDGERS[PREDICTIONS], appended_df, "created_at", "id"
    )


def build_price_quotes(requests: DataFrame, model: PriceModel) -> DataFrame:
    """Return the valid requests with a predicted price and a range of +/- one MAE."""
    mae_literal = f"{model.typical_error}D"
    return score_valid_requests(requests, model).selectExpr(
        *requests.columns,
        f"round({ESTIMATE}, 2) AS {ESTIMATE}",
        f"round({mae_literal}, 2) AS mae_euros",
        f"round(greatest({ESTIMATE} - {mae_literal}, 0), 2) AS prix_min_indicatif",
        f"round({ESTIMATE} + {mae_literal}, 2) AS prix_max_indicatif",
    )


def score_listings(listings: DataFrame, model: PriceModel) -> DataFrame:
    """Label supported Paris flat listings as priced below, within or above the predicted range."""
    flats = listings.where("type = 'Appartement'").select(
        "id",
        "prix",
        "surface",
        F.col("nb_pieces").alias("nombre_pieces"),
        district_strict("localisation").alias("arrondissement"),
    )
    # Compare as decimals rounded to cents, so a price exactly on the boundary is within range.
    scored_df = score_valid_requests(flats, model).withColumns(
        {
            ESTIMATE: F.col(ESTIMATE).cast("decimal(18, 2)"),
            "mae_euros": F.lit(model.typical_error).cast("decimal(18, 2)"),
        }
    )
    return scored_df.selectExpr(
        "id",
        "arrondissement",
        *(
            f"CAST({name} AS double) AS {name}"
            for name in ("prix", ESTIMATE, "mae_euros")
        ),
        f"""CASE WHEN prix < {ESTIMATE} - mae_euros THEN 'below'
            WHEN prix > {ESTIMATE} + mae_euros THEN 'above' ELSE 'within' END AS verdict""",
    )
