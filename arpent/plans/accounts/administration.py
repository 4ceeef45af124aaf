"""Batch processing of admin-only requests: role changes and account deletions.

All requests are validated against the state of the accounts before the batch. The outcomes are
appended to an audit table in the same transaction as the changes they cause.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.moments import timestamp_ntz_literal
from arpent.plans.accounts.tables import (
    ACCOUNTS,
    ADDRESSES,
    HISTORIES,
    PREDICTIONS,
    delete_by_keys,
)
from arpent.plans.requests import flag_earliest, select_requests, with_caller_role
from arpent.sources.store import Transaction
from arpent.sources.workspace import materialize

ROLE_OUTCOMES = "role_change_outcomes"
DELETION_OUTCOMES = "account_deletion_outcomes"


def _with_refusal_reason(
    requests: DataFrame, accounts: DataFrame, is_valid: str = "true"
) -> DataFrame:
    """Add a ``refusal`` column: why the caller cannot modify ``target_user_id``, or null if allowed."""
    targets = accounts.selectExpr("id AS target_user_id", "role AS target_role")
    refusal_sql = f"""
        CASE
            WHEN (caller_role IN ('admin', 'super_admin')) IS NOT TRUE THEN 'forbidden'
            WHEN ({is_valid}) IS NOT TRUE THEN 'invalid'
            WHEN target_user_id = user_id THEN 'self'
            WHEN target_role IS NULL THEN 'not_found'
            WHEN target_role = 'super_admin' THEN 'protected'
        END
    """
    enriched = with_caller_role(requests, accounts).join(
        targets, "target_user_id", "left"
    )
    return enriched.selectExpr(*requests.columns, f"{refusal_sql} AS refusal")


def promote_owner_to_super_admin(
    accounts: DataFrame, owner_email: str, now: datetime
) -> DataFrame:
    """Return all accounts, making those that match the owner's email active super admins."""
    needs_promotion = (F.lower("email") == owner_email.strip().lower()) & F.expr(
        "NOT (is_active AND role = 'super_admin')"
    )
    new_values = {
        "role": "super_admin",
        "is_active": True,
        "updated_at": timestamp_ntz_literal(now),
    }
    return accounts.withColumns(
        {
            name: F.when(needs_promotion, value).otherwise(F.col(name))
            for name, value in new_values.items()
        }
    )


def apply_role_changes(
    queue: DataFrame, txn: Transaction, owner_email: str, now: datetime
) -> DataFrame:
    """Promote the owner, apply the authorized role changes, and return each request's outcome.

    If an account has multiple changes, the latest one takes precedence.
    """
    accounts = promote_owner_to_super_admin(txn.read(ACCOUNTS), owner_email, now)
    requests = select_requests(
        queue, "set_role", "received_at", "user_id", "target_user_id", "role"
    )
    validated = _with_refusal_reason(
        requests, accounts, is_valid="role IN ('user', 'admin')"
    )
    validated = validated.selectExpr(
        *requests.columns, "coalesce(refusal, 'applied') AS outcome"
    )
    outcomes = txn.append(ROLE_OUTCOMES, validated)
    latest_roles = (
        outcomes.where("outcome = 'applied'")
        .groupBy(F.expr("target_user_id AS id"))
        .agg(F.expr("max_by(role, struct(received_at, request_id)) AS new_role"))
    )
    merged = accounts.join(latest_roles, "id", "left").withColumns(
        {
            "role": F.coalesce("new_role", "role"),
            "updated_at": F.nvl2("new_role", timestamp_ntz_literal(now), "updated_at"),
        }
    )
    txn.replace(ACCOUNTS, merged.select(*accounts.columns))
    final_roles = txn.read(ACCOUNTS).selectExpr(
        "id AS target_user_id", "role AS final_role"
    )
    return outcomes.join(final_roles, "target_user_id", "left").select(
        "request_id", "target_user_id", "outcome", "final_role"
    )


def validate_account_deletions(queue: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each deletion request with its outcome. Repeat deletions of an account get 'not_found'."""
    requests = select_requests(
        queue, "delete_account", "received_at", "user_id", "target_user_id"
    )
    validated = materialize(_with_refusal_reason(requests, accounts))
    return flag_earliest(validated, "refusal IS NULL", "target_user_id").selectExpr(
        *requests.columns,
        "coalesce(refusal, if(is_earliest, 'deleted', 'not_found')) AS outcome",
    )


def delete_accounts(queue: DataFrame, txn: Transaction) -> DataFrame:
    """Apply authorized account deletions, cascade to the history tables, and return the outcomes."""
    outcomes = txn.append(
        DELETION_OUTCOMES, validate_account_deletions(queue, txn.read(ACCOUNTS))
    )
    account_ids = outcomes.where("outcome = 'deleted'").select("target_user_id")
    history_keys = dict.fromkeys(HISTORIES, account_ids.toDF("user_id"))
    delete_by_keys(txn, {ACCOUNTS: account_ids.toDF("id"), **history_keys})
    return outcomes


def with_deleted_history_counts(
    outcomes: DataFrame, histories_before: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each request's deleted row counts, computed from the pre-deletion history tables."""
    deleted = outcomes.where("outcome = 'deleted'").select(
        "request_id", "target_user_id"
    )
    report = outcomes.select("request_id", "target_user_id", "outcome")
    for table, column in (
        (PREDICTIONS, "predictions_deleted"),
        (ADDRESSES, "addresses_deleted"),
    ):
        user_counts = (
            histories_before[table].groupBy(F.expr("user_id AS target_user_id")).count()
        )
        counts = deleted.join(user_counts, "target_user_id")
        counts = counts.selectExpr("request_id", f"count AS {column}")
        report = report.join(counts, "request_id", "left").fillna(0, [column])
    return report
