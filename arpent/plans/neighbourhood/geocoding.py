"""Validate user-entered addresses against the external geocoder's candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.districts import district_strict
from arpent.functions.text import collapse_whitespace
from arpent.operators.combine import union_by_name
from arpent.operators.loading import (
    record_processed_requests,
    fits_type,
    filter_unprocessed_requests,
)
from arpent.operators.rules import violates_any, broken_rules
from arpent.plans.accounts.tables import ADDRESSES, LEDGERS, append_history
from arpent.plans.requests import select_requests, with_caller_role
from arpent.sources.store import Transaction

REJECTED_ADDRESSES = "address_history_rejected"

_STATUS_SQL = """
    CASE
        WHEN adresse IS NULL OR length(adresse) NOT BETWEEN 3 AND 200 THEN 'Requête invalide'
        WHEN NOT answered THEN 'Service indisponible'
        WHEN best IS NULL THEN 'Adresse introuvable'
        WHEN best.city IS DISTINCT FROM 'Paris' THEN 'Adresse non valide'
        WHEN best.type = 'housenumber' AND district IS NOT NULL THEN 'ok'
        ELSE 'Adresse exacte introuvable'
    END
"""
_ACCEPTED_VALUES = {
    "adresse_normalisee": "best.label",
    "arrondissement": "district",
    "latitude": "best.lat",
    "longitude": "best.lon",
    "score": "round(coalesce(best.score, 0), 4)",
}


def resolve_addresses(queue: DataFrame) -> DataFrame:
    """Return each address request with its ``statut`` and, if accepted, its location and score.

    Only the geocoder's top candidate is considered, and it must be a house number in Paris.
    """
    requests = select_requests(
        queue,
        "geocode",
        "user_id",
        "received_at",
        "adresse",
        "candidates IS NOT NULL AS answered",
        "get(candidates, 0) AS best",
    )
    with_district = requests.withColumn("district", district_strict("best.postcode"))
    return with_district.withColumn("statut", F.expr(_STATUS_SQL)).select(
        "request_id",
        "user_id",
        "received_at",
        collapse_whitespace("adresse").alias("adresse_saisie"),
        "statut",
        *(
            F.expr(f"if(statut = 'ok', {value}, NULL) AS {name}")
            for name, value in _ACCEPTED_VALUES.items()
        ),
    )


def flag_saved(resolved: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``saved``, true for accepted, complete addresses requested by an active account."""
    required_cols = ("caller_role", "adresse_normalisee", "latitude", "longitude")
    saved_sql = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    return with_caller_role(resolved, accounts).selectExpr(
        *resolved.columns, f"{saved_sql} AS saved"
    )


def record_addresses(flagged: DataFrame, txn: Transaction) -> None:
    """Append the rows flagged ``saved`` to the address history, at most once per request."""
    saved = flagged.where("saved").selectExpr(
        "request_id",
        "user_id",
        "adresse_normalisee AS address",
        "latitude",
        "longitude",
        "received_at AS created_at",
    )
    constraints = fits_type("decimal(9, 6)", "latitude", "longitude")
    unprocessed = filter_unprocessed_requests(
        txn, LEDGERS[ADDRESSES], saved, "created_at"
    )
    inserted = append_history(
        txn, ADDRESSES, unprocessed.where(~violates_any(constraints))
    )
    rejected = unprocessed.where(violates_any(constraints)).withColumn(
        "reasons", broken_rules(constraints)
    )
    txn.append(REJECTED_ADDRESSES, rejected.select("request_id", "reasons"))
    record_processed_requests(
        txn, LEDGERS[ADDRESSES], union_by_name([inserted, rejected]), "created_at", "id"
    )
