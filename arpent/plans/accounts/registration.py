"""Create accounts from a batch of registration requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.text import SPACE, empty_to_null, normalize_text, trim_whitespace
from arpent.operators.joins import left_join_bypassing_null_keys
from arpent.operators.loading import append_with_new_ids
from arpent.plans.accounts.tables import ACCOUNTS, reserve_all_ids
from arpent.plans.requests import EARLIEST_REQUEST, select_requests
from arpent.sources.store import Transaction
from arpent.sources.workspace import stage

OUTCOMES = "registration_outcomes"
REGISTERED_ACCOUNTS = "registered_accounts"

_EMAIL_PATTERN = rf"^[^@{SPACE}]+@[^@{SPACE}]+\.[^@{SPACE}]+\z"
# Length limits apply to the raw input values. Users cannot set their own role.
_WITHIN_LENGTH_LIMITS = """
    length(email) BETWEEN 5 AND 255
    AND coalesce(greatest(length(first_name), length(last_name)), 0) <= 100
    AND role IS NULL
"""
_OUTCOME_SQL = """
    CASE
        WHEN valid_email IS NULL THEN 'invalid'
        WHEN is_taken THEN 'exists'
        WHEN request_id = earliest_id THEN 'created'
        ELSE 'duplicate'
    END
"""


def _get_requested_emails(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per valid email, with its earliest request ID and whether it is already in use."""
    existing_emails = accounts.selectExpr(
        "lower(email) AS valid_email", "true AS is_taken"
    ).distinct()
    return (
        requests.where("valid_email IS NOT NULL")
        .groupBy("valid_email")
        .agg(F.expr(f"{EARLIEST_REQUEST} AS earliest_id"))
        .join(existing_emails, "valid_email", "left")
    )


def validate_registrations(queue: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each normalized registration with its outcome.

    Only the earliest valid request for a new email is accepted.
    """
    email = normalize_text("email")
    requests = select_requests(
        queue, "register", "received_at", "email", "first_name", "last_name", "role"
    ).withColumns(
        {
            "valid_email": F.when(
                F.expr(_WITHIN_LENGTH_LIMITS) & email.rlike(_EMAIL_PATTERN), email
            ),
            "email": email,
            "first_name": empty_to_null(trim_whitespace("first_name")),
            "last_name": empty_to_null(trim_whitespace("last_name")),
        }
    )
    requested_emails = stage(_get_requested_emails(requests, accounts))
    return left_join_bypassing_null_keys(
        requests, requested_emails, "valid_email"
    ).selectExpr(
        "request_id",
        "received_at",
        "email",
        "first_name",
        "last_name",
        f"{_OUTCOME_SQL} AS outcome",
    )


def register(queue: DataFrame, txn: Transaction) -> DataFrame:
    """Create an active user account for each successful registration and return the outcomes.

    Account IDs are never reused, even those that only appear in a history table. Rerunning a batch
    creates no accounts because its emails already exist. Emails and names are stored only in the
    accounts table.
    """
    validated = stage(validate_registrations(queue, txn.read(ACCOUNTS)))
    txn.append(OUTCOMES, validated.select("request_id", "received_at", "outcome"))
    new_accounts = validated.where("outcome = 'created'").selectExpr(
        "*",
        "'user' AS role",
        "true AS is_active",
        "received_at AS created_at",
        "received_at AS updated_at",
    )
    reserve_all_ids(txn)
    new_accounts = append_with_new_ids(
        txn, ACCOUNTS, new_accounts, identity=["request_id"]
    )
    txn.append(REGISTERED_ACCOUNTS, new_accounts.select("request_id", "id"))
    return validated.drop("received_at")
