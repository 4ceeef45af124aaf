"""Account and history table names, with helpers to append and delete rows.

History tables are partitioned by month, so a delete rewrites only the affected partitions. IDs are
never reused. The ledgers of recorded requests contain only IDs. Deleting an address history row
cascades to the stored responses for its request.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.operators.loading import append_with_new_ids, reserve_ids
from arpent.session import run_concurrently
from arpent.sources.formats import JSON_LINES
from arpent.sources.store import UNPARTITIONED, Transaction
from arpent.sources.workspace import stage

ACCOUNTS = "accounts"
PREDICTIONS = "prediction_history"
ADDRESSES = "address_history"
HISTORIES = (PREDICTIONS, ADDRESSES)
LEDGERS = {history: f"{history}_requests" for history in HISTORIES}
SURROUNDINGS = "address_surroundings"
LOOKUPS = "address_lookups"

MONTH_PARTITION_SQL = "coalesce(year(created_at) * 100 + month(created_at), 0)"


def reserve_all_ids(txn: Transaction) -> None:
    """Reserve the IDs in existing tables to prevent reuse, including orphaned history user IDs."""
    histories = [table for table in HISTORIES if txn.has(table)]
    actions = [partial(reserve_ids, txn, table) for table in histories]
    if txn.has(ACCOUNTS):
        owner_ids = [txn.read(table).select("user_id") for table in histories]
        actions.append(partial(reserve_ids, txn, ACCOUNTS, *owner_ids))
    run_concurrently(txn.spark, *actions)


def append_history(txn: Transaction, table: str, requests: DataFrame) -> DataFrame:
    """Append one history row per staged request and return the requests with their new ``id``."""
    return append_with_new_ids(
        txn, table, requests, ["request_id"], F.expr(MONTH_PARTITION_SQL)
    )


def _rewrite_month_partitions(
    txn: Transaction,
    table: str,
    to_delete: DataFrame,
    filter_retained: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the monthly partitions affected by ``to_delete`` with only the retained rows.

    Any unpartitioned data copied from the input is partitioned by month in the same rewrite.
    """
    months = [
        month
        for (month,) in to_delete.selectExpr(MONTH_PARTITION_SQL).distinct().collect()
    ]
    if months:
        affected_partitions = [*months, UNPARTITIONED]
        retained = filter_retained(txn.read(table, affected_partitions)).select(
            *txn.schema(table).names
        )
        txn.drop_partitions(table, affected_partitions)
        txn.append(
            table,
            retained.withColumn("month", F.expr(MONTH_PARTITION_SQL)),
            partition_by="month",
        )


def _delete_responses(txn: Transaction, addresses: DataFrame) -> None:
    """Delete the stored responses to the requests that created these address history rows."""
    if not (txn.has(LEDGERS[ADDRESSES]) and any(map(txn.has, (LOOKUPS, SURROUNDINGS)))):
        return
    ledger_entries = txn.read(LEDGERS[ADDRESSES]).join(addresses, "id")
    requests = stage(ledger_entries.select("request_id", "created_at"))

    def filter_retained(responses: DataFrame) -> DataFrame:
        return responses.join(requests, "request_id", "left_anti")

    if txn.has(LOOKUPS):
        _rewrite_month_partitions(txn, LOOKUPS, requests, filter_retained)
    if txn.has(SURROUNDINGS) and not requests.isEmpty():
        txn.replace(SURROUNDINGS, filter_retained(txn.read(SURROUNDINGS)), JSON_LINES)


def _delete_rows(
    txn: Transaction,
    table: str,
    to_delete: DataFrame,
    filter_retained: Callable[[DataFrame], DataFrame],
) -> None:
    if table == ADDRESSES:
        _delete_responses(txn, to_delete)
    if table in HISTORIES:
        _rewrite_month_partitions(txn, table, to_delete, filter_retained)
    elif not to_delete.isEmpty():
        txn.replace(table, filter_retained(txn.read(table)))


def delete_expired_responses(txn: Transaction, expired: Column) -> None:
    """Delete expired address lookup responses, including those with no matching history row."""
    if txn.has(LOOKUPS):
        to_delete = txn.read(LOOKUPS).where(expired)
        _rewrite_month_partitions(
            txn, LOOKUPS, to_delete, lambda responses: responses.where(~expired)
        )


def delete_where(txn: Transaction, table: str, condition: Column) -> None:
    """Delete the rows that match the condition. Call ``reserve_all_ids`` first."""
    is_retained = ~condition.eqNullSafe(True)
    _delete_rows(
        txn, table, txn.read(table).where(condition), lambda df: df.where(is_retained)
    )


def delete_by_keys(txn: Transaction, keys_by_table: dict[str, DataFrame]) -> None:
    """Delete the rows of each table that match its single-column DataFrame of keys."""

    def delete_from_table(table: str, keys: DataFrame) -> None:
        to_delete = txn.read(table).join(keys, keys.columns, "left_semi")
        _delete_rows(
            txn, table, to_delete, lambda df: df.join(keys, keys.columns, "left_anti")
        )

    reserve_all_ids(txn)
    run_concurrently(
        txn.spark,
        *(partial(delete_from_table, *item) for item in keys_by_table.items()),
    )
