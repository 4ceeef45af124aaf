"""Tests that personal data is deleted from all current tables and remaining copies are reported.

All accounts and addresses are synthetic.
"""

import shutil
from datetime import datetime, timedelta

import pytest

from arpent.errors import IncompleteErasureError
from arpent.plans.accounts import erasure, jobs
from arpent.plans.neighbourhood.jobs import address_surroundings_report
from arpent.streaming.jobs import stream_address_lookups
from tests.awkward import (
    NOON,
    make_account,
    address,
    candidate,
    add_sequential_ids,
    prediction,
    make_request,
)
from tests.support import deliver, local_path, collect_rows

LONG_AGO = datetime(2024, 1, 1)


@pytest.fixture
def run(spark, data_dir, store_dir):
    """Return a function that runs a job on a store, with one input row per erasure reason."""
    geocode_request = make_request(
        "geocode", 2, adresse="1 rue", candidates=[candidate(label="Secret Lane")]
    )
    requests = [
        geocode_request,
        geocode_request
        | {"candidates": [candidate(label="Unrecorded Lane", lon=1234.5)]},
        make_request("delete_account", 1, target_user_id=2),
        make_request("delete_address", 3, address_id=2),
    ]
    address_args = [
        (2, LONG_AGO),
        (3, LONG_AGO),
        (99, LONG_AGO),
        (3, LONG_AGO),
        (3, NOON),
    ]
    deliver(
        data_dir,
        "accounts",
        [make_account(1, "admin"), make_account(2), make_account(3)],
    )
    deliver(
        data_dir,
        "address_history",
        add_sequential_ids("id", [address(*args) for args in address_args]),
    )
    deliver(data_dir, "prediction_history", [prediction(3, id=2)])
    deliver(data_dir, "app_requests", add_sequential_ids("request_id", requests))
    return lambda job, **options: job(spark, data_dir, store_dir=store_dir, **options)


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (jobs.accounts_delete_cascade, {}),
        (jobs.history_purge, {"now": NOON + timedelta(days=400), "execute": True}),
    ],
)
def test_deleted_address_is_removed_from_all_current_tables(
    run, published, job, options
):
    def find_tables_containing(text: str = "Secret Lane") -> set[str]:
        tables = (name for name in published().locations() if "." not in name)
        return {
            name for name in tables if text in str(published().read(name).collect())
        }

    run(stream_address_lookups)
    run(address_surroundings_report)
    assert find_tables_containing() == {
        "address_history",
        "address_lookups",
        "address_surroundings",
    }
    assert published().read("address_surroundings").first().erreurs == [
        "transports",
        "equipements",
    ]
    run(job, **options)
    assert find_tables_containing() == set()
    # An address never saved to a history is not linked to an account, so it is purged on expiry.
    unpurged_tables = set() if job is jobs.history_purge else {"address_lookups"}
    assert find_tables_containing("Unrecorded Lane") == {
        "address_surroundings",
        *unpurged_tables,
    }


def test_erasure_supports_dry_run_and_is_idempotent(run, published):
    expected = [
        ("accounts", 2, "account_deleted"),
        ("address_history", 1, "account_deleted"),
        ("address_history", 2, "owner_deleted"),
        ("address_history", 3, "no_account"),
        ("address_history", 4, "expired"),
    ]
    for execute, remaining in ((False, 5), (True, 1)):
        assert (
            sorted(
                collect_rows(run(jobs.personal_data_erase, now=NOON, execute=execute))
            )
            == expected
        )
        assert published().read("address_history").count() == remaining
        counts = published().read_json(erasure.ERASURE_REPORT)["erased"]
        assert [entry["count"] for entry in counts] == [1] * 5
    assert collect_rows(run(jobs.personal_data_erase, now=NOON, execute=True)) == []
    assert collect_rows(published().read("prediction_history"), "id") == [(2,)]


def test_erasure_fails_until_superseded_directories_are_removed(
    run, published, store_dir
):
    run(stream_address_lookups)
    run(jobs.history_purge, now=NOON)
    with pytest.raises(IncompleteErasureError):
        run(jobs.personal_data_erase, now=NOON, execute=True)
    for stale_dir in published().read_json(erasure.ERASURE_REPORT)["folders_to_remove"]:
        assert local_path(stale_dir).is_relative_to(store_dir)
        shutil.rmtree(local_path(stale_dir))
    assert collect_rows(run(jobs.personal_data_erase, now=NOON, execute=True)) == []
    files = [path for path in local_path(store_dir).rglob("*") if path.is_file()]
    assert not [path for path in files if b"Secret Lane" in path.read_bytes()]
    assert collect_rows(published().read("address_history"), "id") == [(5,)]
