"""Test how the account batch jobs and the retention purge update the stored tables.

All accounts and email addresses are synthetic.
"""

from datetime import datetime

import pytest

from arpent.errors import InvalidOptionError
from arpent.plans.accounts import jobs, registration, retention, views
from arpent.plans.requests import with_caller_role
from arpent.sources.store import Transaction
from tests.awkward import (
    NOON,
    make_account,
    address,
    make_name_change,
    add_sequential_ids,
    prediction,
    make_request,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    SKEW_JOIN_SETTINGS,
    get_test_data_dir,
    deliver,
    get_executed_plan,
    make_df,
    collect_rows,
)

LONG_AGO = datetime(2024, 1, 1)
ACCOUNTS = [
    make_account(1, "admin"),
    make_account(2),
    make_account(3),
    make_account(4, is_active=False),
]


@pytest.fixture
def apply(spark, data_dir, store_dir):
    """Seed accounts and histories, and return a function that queues requests and runs a job."""
    deliver(data_dir, "accounts", ACCOUNTS)
    entries = [(2, NOON), (2, NOON), (3, LONG_AGO), (99, NOON)]
    deliver(
        data_dir,
        "prediction_history",
        add_sequential_ids("id", [prediction(*entry) for entry in entries]),
    )
    deliver(
        data_dir,
        "address_history",
        add_sequential_ids("id", [address(*entry) for entry in entries]),
    )

    def run_job(job, *requests, **options):
        deliver(data_dir, "app_requests", add_sequential_ids("request_id", requests))
        return job(spark, data_dir, store_dir=store_dir, **options)

    return run_job


@pytest.fixture
def stored(data_dir, published):
    """Return a function that reads a table's published rows, keyed by ID."""

    def read_table(table: str) -> dict[int, dict]:
        rows = published().start_from(data_dir, table).read(table).collect()
        assert len({row.id for row in rows}) == len(rows)
        return {row.id: row.asDict() for row in rows}

    return read_table


def collect_outcomes(result) -> list[str]:
    return [
        outcome for _, outcome in sorted(collect_rows(result, "request_id", "outcome"))
    ]


def test_registration_deduplicates_by_email(apply, stored):
    before = stored("accounts")
    emails = [" New@Mail.example", "new@mail.example", "USER4@mail.example"]
    first_run = apply(
        jobs.accounts_register,
        *(make_request("register", email=email) for email in emails),
    )
    assert collect_outcomes(first_run) == ["created", "duplicate", "exists"]
    assert collect_outcomes(apply(jobs.accounts_register)) == ["exists"] * 3
    after = stored("accounts")
    new_account = after.pop(max(after))
    assert after == before
    assert (new_account["email"], new_account["role"], new_account["is_active"]) == (
        "new@mail.example",
        "user",
        True,
    )


def test_registration_does_not_reuse_deleted_or_orphaned_user_ids(
    apply, stored, data_dir
):
    deliver(data_dir, "accounts", [make_account(5_000)])
    deliver(data_dir, "address_history", [address(9_000, LONG_AGO, id=5)])
    apply(
        jobs.accounts_delete_cascade,
        make_request("delete_account", 1, target_user_id=5_000),
    )
    apply(jobs.history_purge, now=NOON, execute=True)
    apply(jobs.accounts_register, make_request("register", email="new@mail.example"))
    assert len(stored("accounts")) == 5 and max(stored("accounts")) > 9_000


def test_new_accounts_have_no_history_in_sample_data(spark, store_dir, published):
    jobs.accounts_register(spark, get_test_data_dir("sf0.1"), store_dir=store_dir)
    new_accounts = (
        published().read(registration.REGISTERED_ACCOUNTS).selectExpr("id AS user_id")
    )
    assert not new_accounts.isEmpty()
    for history_table in ("prediction_history", "address_history"):
        assert new_accounts.join(published().read(history_table), "user_id").isEmpty()


def test_profile_update_changes_only_name_fields_submitted_by_caller(
    apply, stored, data_dir
):
    before = stored("accounts")
    changes = [
        make_name_change(2, ["first_name", "last_name"], "Old", " Kept\xa0"),
        make_name_change(2, ["first_name"], " ", "Unsent"),
        make_name_change(3, ["role"], "No"),
        make_name_change(3, []),
        make_name_change(4, ["first_name"], "No"),
    ]
    deliver(data_dir, "profile_requests", add_sequential_ids("request_id", changes))
    for _ in range(2):
        result = apply(jobs.accounts_profile_update)
        assert collect_outcomes(result) == [
            "applied",
            "applied",
            "invalid",
            "empty",
            "forbidden",
        ]
        after = stored("accounts")
        assert after[2]["updated_at"] > before[2]["updated_at"]
        updated_fields = {"last_name": "Kept", "updated_at": after[2]["updated_at"]}
        assert after == before | {2: before[2] | updated_fields}


def test_delete_rewrites_only_affected_month_partitions(apply, published):
    def get_partition_dirs() -> dict[str, list[str]]:
        store, table = published(), "address_history"
        return {
            month: store.folders(table, [month]) for month in store.partitions(table)
        }

    apply(jobs.history_owner_delete, make_request("delete_address", 2, address_id=1))
    before = get_partition_dirs()
    assert before.keys() == {"202401", "202606"}
    assert not published().has_changed("prediction_history")
    apply(
        jobs.accounts_delete_cascade,
        make_request("delete_account", 1, target_user_id=2),
    )
    assert (
        get_partition_dirs()["202401"] == before["202401"]
        and get_partition_dirs()["202606"] != before["202606"]
    )
    before = get_partition_dirs()
    apply(jobs.history_purge, now=NOON, execute=True)
    assert get_partition_dirs() == {"202606": before["202606"]}


def test_user_history_filter_is_pushed_down_to_scan(spark, apply, data_dir):
    history = jobs.user_histories(spark, data_dir, user_id=3)
    actual = collect_rows(history, "kind", "id", "position")
    assert sorted(actual) == [("address", 3, 1), ("prediction", 3, 1)]
    assert "EqualTo(user_id,3)" in get_executed_plan(history)


def test_role_merge_updates_only_target_accounts_and_owner(apply, stored):
    before = stored("accounts")
    apply(
        jobs.accounts_role_merge,
        make_request("set_role", 1, minute=1, target_user_id=2, role="admin"),
        make_request("set_role", 4, target_user_id=2, role="user"),
        make_request("set_role", 2, minute=2, target_user_id=3, role="admin"),
        owner_email="User4@mail.example",
    )
    after = stored("accounts")
    timestamp_update = {"updated_at": after[2]["updated_at"]}
    assert timestamp_update["updated_at"] > before[2]["updated_at"]
    assert after == before | {
        2: before[2] | {"role": "admin"} | timestamp_update,
        4: before[4] | {"role": "super_admin", "is_active": True} | timestamp_update,
    }


def test_cascade_delete_is_atomic_across_tables(apply, stored, monkeypatch):
    tables = ("accounts", "prediction_history", "address_history")
    original_append = Transaction.append

    def fail_on_addresses(transaction, name, rows, **options):
        if name == "address_history":
            raise InterruptedError
        return original_append(transaction, name, rows, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "append", fail_on_addresses)
        apply(
            jobs.accounts_delete_cascade,
            make_request("delete_account", 1, target_user_id=2),
        )
    assert [sorted(stored(table)) for table in tables] == [[1, 2, 3, 4]] * 3
    assert collect_rows(apply(jobs.accounts_delete_cascade)) == [
        (1, 2, "deleted", 2, 2)
    ]
    assert [sorted(stored(table)) for table in tables] == [[1, 3, 4], [3, 4], [3, 4]]


def test_history_delete_enforces_ownership_and_is_idempotent(apply, stored):
    first_run = apply(
        jobs.history_owner_delete,
        make_request("delete_prediction", 2, prediction_id=1),
        make_request("delete_address", 2, address_id=2),
        make_request("delete_address", 1, address_id=3),
    )
    assert collect_outcomes(first_run) == ["deleted", "deleted", "not_found"]
    assert collect_outcomes(apply(jobs.history_owner_delete)) == ["not_found"] * 3
    assert sorted(stored("prediction_history")) == [2, 3, 4]
    assert sorted(stored("address_history")) == [1, 3, 4]


def test_purge_is_dry_run_unless_execute_is_set(apply, stored, published):
    def purge(**options):
        result = apply(jobs.history_purge, now=NOON, prediction_days=1000, **options)
        return collect_rows(
            result, "table_name", "lignes_concernees", "lignes_supprimees"
        )

    before = stored("address_history")
    assert purge() == [("address_history", 1, 0), ("prediction_history", 0, 0)]
    assert stored("address_history") == before
    report = published().read_text(retention.PURGE_REPORT)
    assert "71 Rue d..." in report and "Essais" not in report and "48.86" not in report

    assert purge(execute=True) == [
        ("address_history", 1, 1),
        ("prediction_history", 0, 0),
    ]
    assert purge(execute=True) == [
        ("address_history", 0, 0),
        ("prediction_history", 0, 0),
    ]
    del before[3]
    assert (
        stored("address_history") == before and len(stored("prediction_history")) == 4
    )
    with pytest.raises(InvalidOptionError):
        purge(address_days=0)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["small", "large"]
)
def test_recent_activity_excludes_orphaned_rows_before_applying_limit(
    spark, configure, settings
):
    configure(settings)
    rows = add_sequential_ids("id", [prediction(2, LONG_AGO), *[prediction(99)] * 50])
    activity = views.get_recent_activity(
        make_df(spark, "accounts", ACCOUNTS),
        make_df(spark, "prediction_history", rows),
        make_df(spark, "address_history", []),
        limit=1,
    )
    assert collect_rows(activity, "kind", "id") == [("prediction", 1)]


def test_caller_role_join_splits_skewed_partitions(spark, configure):
    configure(SKEW_JOIN_SETTINGS)
    requests = spark.range(30_000).selectExpr(
        "id AS request_id", "if(id % 2 = 0, 7, id) AS user_id"
    )
    accounts = spark.range(30_000).selectExpr(
        "id", "'user' AS role", "true AS is_active"
    )
    assert "skew=true" in get_executed_plan(with_caller_role(requests, accounts))
