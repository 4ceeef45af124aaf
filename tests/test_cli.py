"""Tests for CLI options and exit codes."""

from datetime import datetime

import pytest

from arpent import cli
from arpent.catalogue import get_all_jobs
from arpent.plans.market.filters import SalesFilter
from arpent.plans.pricing import model, service
from arpent.streaming.runner import Pace
from tests.awkward import document, add_sequential_ids
from tests.support import assert_matches_sql, get_test_data_dir, deliver, collect_rows


def parse_job_options(command: str) -> dict:
    args = cli.build_parser(get_all_jobs()).parse_args(
        [*command.split(), "--data", "tables"]
    )
    return cli.build_job_options(get_all_jobs()[args.job], vars(args))


def test_parses_flags_into_job_options():
    assert parse_job_options("sales_summary") == {}
    assert parse_job_options("sales_summary --no-filter") == {"where": SalesFilter()}
    assert parse_job_options(
        "sales_map_points --rooms 2 --max-area 40.5 --limit 3"
    ) == {
        "where": SalesFilter(rooms=2, max_area=40.5),
        "limit": 3,
    }
    assert parse_job_options("history_purge --store s --now 2026-06-16 --execute") == {
        "store_dir": "s",
        "now": datetime(2026, 6, 16),
        "execute": True,
    }
    assert parse_job_options(
        "collection_run --store s --only sales site_a --no-continue-on-error"
    ) == {
        "store_dir": "s",
        "only": ["sales", "site_a"],
        "continue_on_error": False,
    }
    assert parse_job_options("stream_error_share --store s --poll-seconds 30")[
        "pace"
    ] == Pace(poll_seconds=30)


def test_help_lists_every_job_with_description():
    help_text = cli.build_parser(get_all_jobs()).format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in get_all_jobs().items()
    )


def test_writes_parquet_output_and_refuses_to_overwrite(spark, tmp_path):
    input_dir = get_test_data_dir("sf0.001")
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(["admin_overview", "--data", input_dir, "--output", output_dir], spark)
        == 0
    )
    assert (
        cli.main(
            ["admin_newest_accounts", "--data", input_dir, "--output", output_dir],
            spark,
        )
        == 2
    )
    assert_matches_sql(spark.read.parquet(output_dir), "admin_overview", input_dir)


def test_reports_missing_table_without_traceback(spark, data_dir, capsys):
    assert cli.main(["sales_summary", "--data", data_dir], spark) == 2
    assert "no table flat_sales" in capsys.readouterr().err


def test_reports_read_tables_published_to_store(spark, store_dir, published, capsys):
    delete_args = [
        "listings_anomaly_delete",
        "--data",
        get_test_data_dir("sf0.001"),
        "--store",
        store_dir,
    ]
    assert cli.main(delete_args, spark) == 0
    (first_path,) = published().folders("published_listings")
    assert f"published published_listings: {first_path}" in capsys.readouterr().out
    assert get_all_jobs()["listings_anomaly_rows"](spark, store_dir).count() == 0

    assert cli.main(delete_args, spark) == 0
    (second_path,) = published().folders("published_listings")
    assert collect_rows(get_all_jobs()["store_contents"](spark, store_dir)) == [
        ("current", "published_listings", second_path),
        ("superseded", None, first_path),
    ]


@pytest.mark.parametrize(
    ("command", "status"),
    [
        ("training_data_gate", 1),
        ("sales_landing_check --store {store}", 1),
        ("sales_landing_check --store {store} --years 2024 2025", 0),
        ("shop_census_snapshot --store {store}", 0),
        ("collection_run --store {store} --dry-run", 0),
        ("collection_run --store {store} --only unknown", 2),
        ("price_requests_score --store {store}", 2),
        ("request_traffic_series --period-minutes 0", 2),
        ("address_nearby_totals --radius-metres -5", 2),
        ("price_model_delivery --store {store} --minimum-r2 0.1", 0),
        ("price_model_delivery --store {store} --minimum-r2 0.999", 1),
    ],
)
def test_exit_status(spark, store_dir, monkeypatch, command, status):
    monkeypatch.setattr(service, "boosted_trees", lambda: model.boosted_trees(2))
    args = [
        *command.format(store=store_dir).split(),
        "--data",
        get_test_data_dir("sf0.001"),
    ]
    assert cli.main(args, spark) == status


@pytest.mark.parametrize("job", ["shop_census_snapshot", "collection_run"])
def test_malformed_census_fails_job(spark, data_dir, store_dir, job):
    deliver(
        data_dir,
        "open_data_files",
        add_sequential_ids("file_id", [document("shop_census", "{")]),
    )
    extra_args = ["--only", "shop_census"] if job == "collection_run" else []
    assert (
        cli.main([job, "--data", data_dir, "--store", store_dir, *extra_args], spark)
        == 1
    )
