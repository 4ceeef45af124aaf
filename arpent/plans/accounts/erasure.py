"""Erase deleted accounts and deleted, orphaned or expired history, then verify the data files."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import IncompleteErasureError
from arpent.operators.combine import union_by_name
from arpent.plans.accounts.administration import validate_account_deletions
from arpent.plans.accounts.history_deletion import (
    TABLE_OF_KIND,
    validate_history_deletions,
)
from arpent.plans.accounts.retention import PURGE_REPORT, is_expired
from arpent.plans.accounts.tables import (
    ACCOUNTS,
    ADDRESSES,
    HISTORIES,
    LOOKUPS,
    SURROUNDINGS,
    delete_by_keys,
    delete_expired_responses,
)
from arpent.sources.files import Files
from arpent.sources.store import Snapshot, Store
from arpent.sources.workspace import stage

ERASURE_LOG = "erasure_log"
ERASURE_REPORT = "erasure_report.json"

# Tables that contain personal data, mapped to their key columns.
_ROW_KEYS = {ACCOUNTS: "id"} | dict.fromkeys(HISTORIES, "id")
_RESPONSE_KEYS = dict.fromkeys((LOOKUPS, SURROUNDINGS), "request_id")


def find_rows_to_erase(
    queue: DataFrame, snapshot: Snapshot, cutoffs: Mapping[str, datetime]
) -> DataFrame:
    """Return ``table_name``, ``id`` and the first matching ``reason`` for each row to erase."""
    accounts = snapshot.read(ACCOUNTS).select("id")
    account_deletions = validate_account_deletions(
        queue, snapshot.read(ACCOUNTS)
    ).where("outcome = 'deleted'")
    account_deletions = stage(
        account_deletions.selectExpr(
            "target_user_id AS id", "'account_deleted' AS reason"
        )
    )
    history_deletions = stage(
        validate_history_deletions(queue, snapshot).where("outcome = 'deleted'")
    )
    owners = accounts.join(account_deletions, "id", "left")
    owners = stage(
        owners.selectExpr("id AS user_id", "reason IS NOT NULL AS is_closed")
    )

    def get_erasure_reasons(kind: str, table: str) -> DataFrame:
        requested = history_deletions.where(F.col("kind") == kind).selectExpr(
            "target_id AS id", "request_id"
        )
        reason = (
            F.when(F.col("is_closed"), "account_deleted")
            .when(F.col("request_id").isNotNull(), "owner_deleted")
            .when(F.col("is_closed").isNull(), "no_account")
            .when(is_expired(cutoffs[table]), "expired")
        )
        joined = (
            snapshot.read(table)
            .join(requested, "id", "left")
            .join(owners, "user_id", "left")
        )
        return joined.select(
            F.lit(table).alias("table_name"), "id", reason.alias("reason")
        )

    histories = [get_erasure_reasons(*item) for item in TABLE_OF_KIND.items()]
    candidates = union_by_name(
        [*histories, account_deletions.withColumn("table_name", F.lit(ACCOUNTS))]
    )
    return candidates.where("reason IS NOT NULL")


def find_folders_with_erased_rows(store: Store) -> list[str]:
    """Return the current or superseded store folders that still contain erased rows.

    Superseded purge reports contain sample rows and incomplete writes are unreadable, so both are
    flagged regardless of their contents.
    """
    fs = Files(store.spark, store.root)
    superseded = store.superseded()
    erasure_log = store.read(ERASURE_LOG)
    residual_dfs = []

    def get_superseded_paths(name: str) -> list[str]:
        return [
            path for path in superseded if path.startswith(f"{store.folder_of(name)}/")
        ]

    def with_source_folder(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "folder", F.regexp_replace(F.input_file_name(), "/[^/]*$", "")
        )

    unverified_paths = get_superseded_paths(PURGE_REPORT)
    for table, key in (_ROW_KEYS | _RESPONSE_KEYS).items():
        if table in _ROW_KEYS:
            erased = erasure_log.where(F.col("table_name") == table)
            residual_dfs.append(
                with_source_folder(store.read(table)).join(erased, key, "left_semi")
            )
        if old_paths := get_superseded_paths(table):
            unverified_paths += [
                path for path in old_paths if fs.exists(f"{path}/_temporary")
            ]
            old_rows = with_source_folder(store.read_folders(table, old_paths))
            residual_dfs.append(old_rows.join(store.read(table), key, "left_anti"))
    folder_rows = (
        union_by_name(df.select("folder") for df in residual_dfs).distinct().collect()
    )
    return sorted(
        {*unverified_paths, *(fs.absolute(row.folder) for row in folder_rows)}
    )


def erase_personal_data(
    queue: DataFrame,
    store: Store,
    cutoffs: Mapping[str, datetime],
    execute: bool = False,
) -> DataFrame:
    """Run ``find_rows_to_erase`` and write a report; if ``execute`` is set, also erase the rows.

    The tables, their dependent responses and the erasure log are updated atomically. The store's
    files are then scanned for residual data. This function never removes folders written by earlier
    runs: while any of them contains an erased row, it lists them in the report and raises
    ``IncompleteErasureError``.
    """
    to_erase = stage(find_rows_to_erase(queue, store, cutoffs))
    folders_to_remove = []
    if execute:
        with store.transaction() as txn:
            txn.append(ERASURE_LOG, to_erase)
            ids_by_table = {
                name: to_erase.where(to_erase.table_name == name).select("id")
                for name in _ROW_KEYS
            }
            delete_by_keys(txn, ids_by_table)
            delete_expired_responses(txn, is_expired(cutoffs[ADDRESSES]))
            if (
                txn.has(PURGE_REPORT)
                and (purge_report := txn.read_json(PURGE_REPORT))["apercu"]
            ):
                txn.write_json(PURGE_REPORT, purge_report | {"apercu": []})
        folders_to_remove = find_folders_with_erased_rows(store)
    counts = to_erase.groupBy("table_name", "reason").count().collect()
    report = {
        "mode": "execution" if execute else "simulation",
        "erased": [row.asDict() for row in sorted(counts)],
        "folders_to_remove": folders_to_remove,
    }
    with store.transaction() as txn:
        txn.write_json(ERASURE_REPORT, report)
    if folders_to_remove:
        raise IncompleteErasureError(
            f"{len(folders_to_remove)} folders still hold erased rows; see {store.path(ERASURE_REPORT)}"
        )
    return to_erase
