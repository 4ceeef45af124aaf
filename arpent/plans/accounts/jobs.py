"""Job entry points for the account and history tables.

Jobs that modify tables write to the store. Each table is initialized from a copy of its input
table, and later runs against the same store continue from the updated state.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.moments import as_utc
from arpent.plans.accounts import (
    administration,
    day_batch,
    erasure,
    history_deletion,
    profiles,
    registration,
    retention,
    views,
)
from arpent.plans.accounts.retention import PREVIEW_ROWS, RETENTION_DAYS
from arpent.plans.accounts.tables import ACCOUNTS, HISTORIES
from arpent.plans.pricing.service import model_in_service
from arpent.sources.inputs import read_table
from arpent.sources.store import Store, open_store
from arpent.sources.tables import create_small_df

OWNER_EMAIL = "owner@office.example"
# Default as-of date for the retention reports.
REPORTING_DATE = datetime(2026, 6, 16)

_PURGE_SCHEMA = """
    mode string, table_name string, date_limite timestamp_ntz, lignes_concernees bigint,
    lignes_supprimees bigint, lignes_restantes bigint, oldest_remaining timestamp_ntz
"""


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _init_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    return open_store(spark, store_dir).start_from(data_dir, ACCOUNTS, *HISTORIES)


def accounts_register(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Create accounts for valid registrations with a new email and return each request's outcome."""
    queue = read_table(spark, data_dir, "app_requests")
    with _init_store(spark, data_dir, store_dir).transaction() as txn:
        return registration.register(queue, txn)


def accounts_profile_update(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply name updates to the callers' own accounts and return each request's outcome."""
    requests = read_table(spark, data_dir, "profile_requests")
    with _init_store(spark, data_dir, store_dir).transaction() as txn:
        return profiles.apply_profile_changes(requests, txn, now=as_utc())


def accounts_role_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    owner_email: str = OWNER_EMAIL,
) -> DataFrame:
    """Promote the owner to super admin, apply authorized role changes, and return the outcomes."""
    queue = read_table(spark, data_dir, "app_requests")
    with _init_store(spark, data_dir, store_dir).transaction() as txn:
        return administration.apply_role_changes(queue, txn, owner_email, now=as_utc())


def accounts_delete_cascade(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete accounts and their history as requested by admins, and return the outcomes."""
    queue = read_table(spark, data_dir, "app_requests")
    with _init_store(spark, data_dir, store_dir).transaction() as txn:
        histories_before = {table: txn.read(table) for table in HISTORIES}
        outcomes = administration.delete_accounts(queue, txn)
    return administration.with_deleted_history_counts(outcomes, histories_before)


def history_owner_delete(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete history rows as requested by their owners and return the outcomes."""
    queue = read_table(spark, data_dir, "app_requests")
    with _init_store(spark, data_dir, store_dir).transaction() as txn:
        return history_deletion.delete_history_rows(queue, txn)


def app_requests_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    owner_email: str = OWNER_EMAIL,
) -> DataFrame:
    """Apply all queued requests in one transaction and return the resulting accounts."""
    queues = _read_tables(spark, data_dir, "app_requests", "profile_requests")
    store = _init_store(spark, data_dir, store_dir)
    load_model = partial(model_in_service, spark, data_dir, store_dir)
    day_batch.apply_requests(*queues, store, load_model, owner_email, now=as_utc())
    return day_batch.accounts_with_origin(store)


def personal_data_erase(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
    address_days: int = RETENTION_DAYS,
    prediction_days: int = RETENTION_DAYS,
    execute: bool = False,
) -> DataFrame:
    """Erase deleted, orphaned and expired rows. Without ``execute``, only list them (dry run)."""
    cutoffs = retention.get_retention_cutoffs(now, address_days, prediction_days)
    queue = read_table(spark, data_dir, "app_requests")
    return erasure.erase_personal_data(
        queue, _init_store(spark, data_dir, store_dir), cutoffs, execute
    )


def personal_data_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORTING_DATE,
    address_days: int = RETENTION_DAYS,
    prediction_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Run a full erasure on temporary copies of the tables and list the erased rows with reasons."""
    retention_options = {
        "address_days": address_days,
        "prediction_days": prediction_days,
    }
    return personal_data_erase(
        spark, data_dir, now=now, execute=True, **retention_options
    )


def history_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
    address_days: int = RETENTION_DAYS,
    prediction_days: int = RETENTION_DAYS,
    execute: bool = False,
) -> DataFrame:
    """Purge history that has expired as of ``now``. This is a dry run unless ``execute`` is set."""
    cutoffs = retention.get_retention_cutoffs(now, address_days, prediction_days)
    results = retention.purge_expired_rows(
        _init_store(spark, data_dir, store_dir), cutoffs, execute
    )
    return create_small_df(spark, results, _PURGE_SCHEMA)


def history_retention_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORTING_DATE,
    address_days: int = RETENTION_DAYS,
    prediction_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Perform a dry run and then an actual purge on temporary copies of the history tables."""
    cutoffs = retention.get_retention_cutoffs(now, address_days, prediction_days)
    temp_store = _init_store(spark, data_dir, store_dir=None)
    results = retention.purge_expired_rows(
        temp_store, cutoffs
    ) + retention.purge_expired_rows(temp_store, cutoffs, execute=True)
    return create_small_df(spark, results, _PURGE_SCHEMA)


def history_purge_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORTING_DATE,
    address_days: int = RETENTION_DAYS,
    prediction_days: int = RETENTION_DAYS,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return a masked preview of the oldest rows that a purge would delete."""
    cutoffs = retention.get_retention_cutoffs(now, address_days, prediction_days)
    histories = {table: read_table(spark, data_dir, table) for table in HISTORIES}
    return retention.preview_purge(histories, cutoffs, rows)


def admin_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary counts for the admin page."""
    return views.build_overview(*_read_tables(spark, data_dir, ACCOUNTS, *HISTORIES))


def admin_recent_activity(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the latest price predictions and address lookups with user details."""
    return views.get_recent_activity(
        *_read_tables(spark, data_dir, ACCOUNTS, *HISTORIES), limit
    )


def admin_newest_accounts(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the most recently created accounts."""
    return views.get_latest_accounts(read_table(spark, data_dir, ACCOUNTS), limit)


def user_histories(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Return the full history of all users, or only ``user_id``, ranked in display order."""
    histories = _read_tables(spark, data_dir, *HISTORIES)
    if user_id is not None:
        histories = [df.where(df.user_id == user_id) for df in histories]
    return views.rank_history_rows(*histories)
