"""Batch processing of profile name updates. Callers can only update their own account."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.moments import timestamp_ntz_literal
from arpent.functions.text import empty_to_null, trim_whitespace
from arpent.operators.joins import left_join_bypassing_null_keys
from arpent.plans.accounts.tables import ACCOUNTS
from arpent.plans.requests import with_caller_role
from arpent.sources.store import Transaction
from arpent.sources.workspace import stage

OUTCOMES = "profile_change_outcomes"

_NAME_COLUMNS = ("first_name", "last_name")
_OUTCOME_SQL = """
    CASE
        WHEN caller_role IS NULL THEN 'forbidden'
        WHEN exists(sent_fields, field -> (field IN ('first_name', 'last_name')) IS NOT TRUE)
            OR array_contains(sent_fields, 'first_name') AND length(first_name) > 100
            OR array_contains(sent_fields, 'last_name') AND length(last_name) > 100 THEN 'invalid'
        WHEN coalesce(array_size(sent_fields), 0) = 0 THEN 'empty'
        ELSE 'applied'
    END
"""


def validate_profile_changes(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate requests and add their outcomes. Only fields in ``sent_fields`` count as submitted."""
    enriched = with_caller_role(requests.distinct(), accounts)
    return enriched.selectExpr(*requests.columns, f"{_OUTCOME_SQL} AS outcome")


def with_updated_names(
    accounts: DataFrame, updates: DataFrame, now: datetime
) -> DataFrame:
    """Set each name column to its latest submitted value. A null or blank value clears the name."""

    def get_latest_update(column: str) -> Column:
        value = empty_to_null(trim_whitespace(column)).alias("value")
        sortable_update = F.struct("received_at", "request_id", value)
        submitted = F.when(F.array_contains("sent_fields", column), sortable_update)
        return F.max(submitted).alias(f"sent_{column}")

    latest_updates = updates.groupBy(F.col("user_id").alias("id")).agg(
        *map(get_latest_update, _NAME_COLUMNS)
    )
    merged = accounts.join(
        latest_updates.withColumn("changed_at", timestamp_ntz_literal(now)),
        "id",
        "left",
    )
    name_exprs = {
        name: F.nvl2(f"sent_{name}", f"sent_{name}.value", name)
        for name in _NAME_COLUMNS
    }
    updated = merged.withColumns(
        name_exprs | {"updated_at": F.coalesce("changed_at", "updated_at")}
    )
    return updated.select(*accounts.columns)


def apply_profile_changes(
    requests: DataFrame, txn: Transaction, now: datetime
) -> DataFrame:
    """Apply the valid updates and return each request's outcome with the caller's final names."""
    validated = stage(validate_profile_changes(requests, txn.read(ACCOUNTS)))
    outcomes = txn.append(
        OUTCOMES, validated.select("request_id", "user_id", "outcome")
    )
    updates = validated.where("outcome = 'applied'")
    if not updates.isEmpty():
        txn.replace(ACCOUNTS, with_updated_names(txn.read(ACCOUNTS), updates, now))
    column_mapping = {name: f"final_{name}" for name in _NAME_COLUMNS}
    callers = txn.read(ACCOUNTS).withColumnsRenamed({"id": "user_id", **column_mapping})
    return left_join_bypassing_null_keys(outcomes, callers, "user_id").select(
        *outcomes.columns, *column_mapping.values()
    )
