"""Purge history rows that are older than the retention period."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError
from arpent.functions.moments import as_utc, timestamp_ntz_literal
from arpent.functions.text import mask
from arpent.operators.combine import union_by_name
from arpent.operators.ranking import paginate_by_time
from arpent.plans.accounts.tables import (
    ADDRESSES,
    PREDICTIONS,
    delete_where,
    delete_expired_responses,
    reserve_all_ids,
)
from arpent.session import run_concurrently
from arpent.sources.store import Store
from arpent.sources.tables import cast_decimals_to_double

PURGE_REPORT = "purge_report.json"
RETENTION_DAYS = 365
PREVIEW_ROWS = 10


class PurgeResult(NamedTuple):
    """Purge statistics for one table: expired, deleted and remaining rows."""

    mode: str
    table_name: str
    date_limite: datetime
    lignes_concernees: int
    lignes_supprimees: int
    lignes_restantes: int
    oldest_remaining: datetime | None


def get_retention_cutoffs(
    now: datetime | None, address_days: int, prediction_days: int
) -> dict[str, datetime]:
    """Return the retention cutoff timestamp for each history table."""
    if min(address_days, prediction_days) < 1:
        raise InvalidOptionError("History must be kept for at least one day")
    now = as_utc(now)
    return {
        ADDRESSES: now - timedelta(days=address_days),
        PREDICTIONS: now - timedelta(days=prediction_days),
    }


def is_expired(cutoff: datetime) -> Column:
    """Return a predicate matching rows created strictly before the cutoff."""
    return F.col("created_at") < timestamp_ntz_literal(cutoff)


def preview_purge(
    histories: Mapping[str, DataFrame],
    cutoffs: Mapping[str, datetime],
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return each history table's oldest expired rows, masking addresses and omitting coordinates."""
    preview_columns = {
        ADDRESSES: [mask(F.col("address")).alias("address_apercu")],
        PREDICTIONS: ["surface", "nb_pieces", "arrondissement", "predicted_price"],
    }

    def get_oldest_expired(table: str) -> DataFrame:
        expired = histories[table].where(is_expired(cutoffs[table]))
        return paginate_by_time(
            expired, "created_at", [F.asc("id")], num_rows, newest_first=False
        ).select(
            F.lit(table).alias("table_name"),
            "position",
            "id",
            "user_id",
            "created_at",
            *preview_columns[table],
        )

    return cast_decimals_to_double(
        union_by_name(map(get_oldest_expired, preview_columns))
    )


def purge_expired_rows(
    store: Store, cutoffs: Mapping[str, datetime], execute: bool = False
) -> list[PurgeResult]:
    """Count the expired rows and write a report; if ``execute`` is set, also delete them.

    Both tables and the report are committed atomically. Monthly partitions with no expired rows
    are not rewritten.
    """
    mode = "execution" if execute else "simulation"
    histories = {table: store.read(table) for table in cutoffs}
    with store.transaction() as txn:
        if execute:
            reserve_all_ids(txn)
            delete_expired_responses(txn, is_expired(cutoffs[ADDRESSES]))

        def purge_table(table: str, cutoff: datetime) -> PurgeResult:
            expired = is_expired(cutoff)
            retained = ~expired if execute else F.lit(True)
            expired_count, remaining_count, oldest_remaining = (
                histories[table]
                .agg(
                    F.count_if(expired),
                    F.count_if(retained),
                    F.min(F.when(retained, F.col("created_at"))),
                )
                .first()
            )
            deleted_count = expired_count if execute else 0
            if deleted_count:
                delete_where(txn, table, expired)
            return PurgeResult(
                mode,
                table,
                cutoff,
                expired_count,
                deleted_count,
                remaining_count,
                oldest_remaining,
            )

        preview_rows, *results = run_concurrently(
            store.spark,
            preview_purge(histories, cutoffs).collect,
            *(partial(purge_table, *item) for item in cutoffs.items()),
        )
        report = {
            "mode": mode,
            "tables": [result._asdict() for result in results],
            "apercu": [row.asDict() for row in preview_rows],
        }
        txn.write_json(PURGE_REPORT, report)
    return results
