"""Delete individual history rows at their owner's request."""

from pyspark.sql import DataFrame

from arpent.operators.combine import union_by_name
from arpent.plans.accounts.tables import (
    ACCOUNTS,
    ADDRESSES,
    PREDICTIONS,
    delete_by_keys,
)
from arpent.plans.requests import flag_earliest, select_requests, with_caller_role
from arpent.sources.store import Snapshot, Transaction
from arpent.sources.workspace import materialize

OUTCOMES = "history_deletion_outcomes"

TABLE_OF_KIND = {"delete_prediction": PREDICTIONS, "delete_address": ADDRESSES}
_OUTCOME_SQL = """
    CASE WHEN caller_role IS NULL THEN 'forbidden' WHEN is_earliest THEN 'deleted'
    ELSE 'not_found' END
"""


def validate_history_deletions(queue: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each history deletion request with its outcome.

    Requests for another user's row get 'not_found' to prevent ID enumeration.
    """
    requests = select_requests(
        queue,
        tuple(TABLE_OF_KIND),
        "received_at",
        "kind",
        "user_id",
        "if(kind = 'delete_prediction', prediction_id, address_id) AS target_id",
    )
    owners = union_by_name(
        snapshot.read(table).selectExpr(
            f"'{kind}' AS kind", "id AS target_id", "user_id AS owner_id"
        )
        for kind, table in TABLE_OF_KIND.items()
    )
    enriched = with_caller_role(requests, snapshot.read(ACCOUNTS))
    enriched = materialize(enriched.join(owners, ["kind", "target_id"], "left"))
    is_authorized = "caller_role IS NOT NULL AND owner_id = user_id"
    return flag_earliest(enriched, is_authorized, "kind", "target_id").selectExpr(
        *requests.columns, f"{_OUTCOME_SQL} AS outcome"
    )


def delete_history_rows(queue: DataFrame, txn: Transaction) -> DataFrame:
    """Delete the requested rows from both history tables and return the outcomes."""
    outcomes = txn.append(OUTCOMES, validate_history_deletions(queue, txn))
    to_delete = outcomes.where("outcome = 'deleted'").withColumnRenamed(
        "target_id", "id"
    )
    deletions_by_table = {
        table: to_delete.where(to_delete.kind == kind)
        for kind, table in TABLE_OF_KIND.items()
    }
    delete_by_keys(
        txn, {table: df.select("id") for table, df in deletions_by_table.items()}
    )
    return outcomes.select("request_id", "kind", "target_id", "outcome")
