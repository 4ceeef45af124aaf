"""Apply a daily batch of requests to the accounts and both history tables in one transaction."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.combine import union_by_name
from arpent.operators.loading import (
    record_processed_requests,
    filter_unprocessed_requests,
)
from arpent.plans.accounts import (
    administration,
    history_deletion,
    profiles,
    registration,
)
from arpent.plans.accounts.tables import ACCOUNTS, ADDRESSES, PREDICTIONS
from arpent.plans.neighbourhood import geocoding
from arpent.plans.pricing import scoring
from arpent.plans.pricing.model import PriceModel
from arpent.plans.requests import select_requests
from arpent.sources.store import Snapshot, Store, Transaction
from arpent.sources.workspace import stage

APPLIED_REQUESTS = "applied_app_requests"
APPLIED_PROFILE_REQUESTS = "applied_profile_requests"
REPORT = "applied_requests_report.json"

_REQUEST_KINDS = (
    *history_deletion.TABLE_OF_KIND,
    "geocode",
    "predict",
    "set_role",
    "delete_account",
    "register",
)


def _record_addresses(queue: DataFrame, txn: Transaction) -> DataFrame:
    resolved = geocoding.resolve_addresses(queue)
    responses = stage(geocoding.flag_saved(resolved, txn.read(ACCOUNTS)))
    geocoding.record_addresses(responses, txn)
    return responses.selectExpr("if(saved, 'recorded', statut) AS outcome")


def _record_estimates(
    queue: DataFrame, txn: Transaction, load_model: Callable[[], PriceModel]
) -> DataFrame:
    requests = select_requests(
        queue, "predict", "received_at", "user_id", *scoring.REQUEST_FIELDS
    )
    validated = stage(scoring.add_request_outcome(requests, txn.read(ACCOUNTS)))
    if not validated.where("outcome = 'recorded'").isEmpty():
        scoring.record_estimates(validated, txn, load_model())
    return validated


def apply_requests(
    queue: DataFrame,
    profile_queue: DataFrame,
    store: Store,
    load_model: Callable[[], PriceModel],
    owner_email: str,
    now: datetime,
) -> None:
    """Apply unprocessed requests and write a report of counts by kind and outcome.

    Order matters: each request kind sees the writes of the kinds processed before it. A demoted
    admin therefore cannot delete accounts, and deleting an account also removes its newly added
    history and frees its email for registration.
    """
    with store.transaction() as txn:
        queue = filter_unprocessed_requests(txn, APPLIED_REQUESTS, queue, "received_at")
        profile_queue = filter_unprocessed_requests(
            txn, APPLIED_PROFILE_REQUESTS, profile_queue, "received_at"
        )
        row_deletions = history_deletion.delete_history_rows(queue, txn)
        outcomes_by_kind = {
            "update_profile": profiles.apply_profile_changes(profile_queue, txn, now),
            "geocode": _record_addresses(queue, txn),
            "predict": _record_estimates(queue, txn, load_model),
            "set_role": administration.apply_role_changes(queue, txn, owner_email, now),
            "delete_account": administration.delete_accounts(queue, txn),
            "register": registration.register(queue, txn),
            "unknown": queue.where(~F.col("kind").isin(*_REQUEST_KINDS))
            .selectExpr("request_id", "'ignored' AS outcome")
            .distinct(),
        }
        record_processed_requests(txn, APPLIED_REQUESTS, queue, "received_at")
        record_processed_requests(
            txn, APPLIED_PROFILE_REQUESTS, profile_queue, "received_at"
        )
        tagged = (
            outcomes_by_kind[kind].select(F.lit(kind).alias("kind"), "outcome")
            for kind in outcomes_by_kind
        )
        counts = (
            union_by_name([row_deletions, *tagged])
            .groupBy("kind", "outcome")
            .count()
            .collect()
        )
        txn.write_json(REPORT, [row.asDict() for row in sorted(counts)])


def accounts_with_origin(snapshot: Snapshot) -> DataFrame:
    """Return each account with its origin and history row counts.

    ``origin_id`` is the registration request ID if there is one, otherwise the account ID.
    """
    registered = snapshot.read(registration.REGISTERED_ACCOUNTS)
    accounts = snapshot.read(ACCOUNTS).join(registered, "id", "left")
    for table, column in ((PREDICTIONS, "predictions"), (ADDRESSES, "addresses")):
        user_counts = snapshot.read(table).groupBy("user_id").count().toDF("id", column)
        accounts = accounts.join(user_counts, "id", "left").fillna(0, [column])
    return accounts.selectExpr(
        "if(request_id IS NULL, 'stored', 'registered') AS origin",
        "coalesce(request_id, id) AS origin_id",
        "email",
        "first_name",
        "last_name",
        "role",
        "is_active",
        "predictions",
        "addresses",
    )
