"""Tests that streaming jobs match batch results across micro-batch splits, stops and restarts."""

import random
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arpent.errors import InvalidOptionError
from arpent.sources.files import Files
from arpent.sources.tables import table_path
from arpent.streaming import jobs, listings, request_log, sales
from arpent.streaming.runner import Pace
from tests.awkward import (
    NOON,
    TABLES,
    make_account,
    candidate,
    document,
    log_line,
    add_sequential_ids,
    raw_advert,
    make_request,
    sale_record,
)
from tests.support import assert_matches_sql, get_test_data_dir, deliver, collect_rows

ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)
INPUTS = {
    jobs.stream_request_log_ingest: "api_log",
    jobs.stream_request_counts: "api_log",
    jobs.stream_route_mean_latency: "api_log",
    jobs.stream_latency_p95: "api_log",
    jobs.stream_alert_episodes: "api_log",
    jobs.stream_health_outages: "api_log",
    jobs.stream_availability_alerts: "api_log",
    jobs.stream_service_incidents: "api_log",
    jobs.stream_sales_monthly_upsert: "sale_records",
    jobs.stream_listings_refresh: "scraped_listings",
    jobs.stream_district_predictions: "prediction_history",
}


@pytest.mark.parametrize(("job", "table"), INPUTS.items())
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, data_dir, store_dir, job, table
):
    source_table = pq.read_table(table_path(get_test_data_dir("sf0.01"), table))
    shuffled_indices = random.Random(4).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    deliver(data_dir, table, source_table.take(shuffled_indices[0::3]))
    deliver(data_dir, table, source_table.take(shuffled_indices[1::3]))
    job(spark, data_dir, store_dir=store_dir, pace=ONE_FILE_AT_A_TIME)
    deliver(data_dir, table, source_table.take(shuffled_indices[2::3]))
    assert_matches_sql(
        job(spark, data_dir, store_dir=store_dir), job.__name__, data_dir
    )


@pytest.mark.parametrize("is_published", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, data_dir, store_dir, published, monkeypatch, is_published
):
    deliver(data_dir, "api_log", TABLES["api_log"])
    original_rename = Files.rename_if_free

    def interrupt_commit(fs, path, target):
        if is_published:
            original_rename(fs, path, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "rename_if_free", interrupt_commit)
        jobs.stream_request_counts(spark, data_dir, store_dir=store_dir)
    assert published().has("request_counts") == is_published
    resumed_df = jobs.stream_request_counts(spark, data_dir, store_dir=store_dir)
    assert_matches_sql(resumed_df, "stream_request_counts", data_dir)


@pytest.mark.parametrize(
    "job", [jobs.stream_alert_episodes, jobs.stream_request_log_ingest]
)
def test_stream_can_start_with_empty_source_dir(spark, tmp_path, store_dir, job):
    (tmp_path / "api_log.parquet").mkdir()
    assert collect_rows(job(spark, str(tmp_path), store_dir=store_dir)) == []
    deliver(tmp_path, "api_log", TABLES["api_log"])
    assert_matches_sql(
        job(spark, str(tmp_path), store_dir=store_dir), job.__name__, tmp_path
    )


@pytest.fixture
def feed_log(spark, data_dir, store_dir):
    """Return a helper that writes synthetic log lines and runs a streaming job to process them."""

    def write_logs_and_run(job, *lines):
        deliver(
            data_dir,
            "api_log",
            add_sequential_ids("line_id", [{"line": line} for line in lines]),
        )
        return job(spark, data_dir, store_dir=store_dir)

    return write_logs_and_run


def test_rejected_lines_are_stored_verbatim(feed_log, published):
    feed_log(
        jobs.stream_request_log_ingest,
        log_line(),
        ' {"cut off',
        log_line(event="startup"),
    )
    rejected_df = request_log.read_ingested(published()).where("status = 'rejected'")
    assert collect_rows(rejected_df, "line_id", "line") == [(2, ' {"cut off')]


def test_p95_is_interpolated_and_breaches_only_above_threshold(feed_log):
    def make_log_lines(
        offset_seconds: int, num_fast: int, num_slow: int, slow_ms: int = 2_000
    ) -> list[str]:
        return [
            log_line(offset_seconds, duration_ms=ms)
            for ms in [1_000] * num_fast + [slow_ms] * num_slow
        ]

    lines = [
        *make_log_lines(0, 90, 10),
        *make_log_lines(600, 85, 15),
        *make_log_lines(1200, 0, 1, slow_ms=99_000),
    ]
    actual = collect_rows(
        feed_log(jobs.stream_latency_p95, *lines), "p95_seconds", "breach"
    )
    assert (
        sorted(actual) == [(1.75, False)] * 5 + [(2.0, False)] * 5 + [(10.0, True)] * 5
    )


def test_late_data_can_retract_alert_episode(feed_log):
    def make_timestamps(*minute_offsets: int) -> tuple:
        return tuple(NOON + timedelta(minutes=offset) for offset in minute_offsets)

    episodes_df = feed_log(jobs.stream_alert_episodes, log_line(http_status_code=500))
    assert collect_rows(episodes_df) == [("http_errors", *make_timestamps(1, 3, 6))]
    assert (
        collect_rows(feed_log(jobs.stream_alert_episodes, *[log_line(120)] * 19)) == []
    )


def test_combined_and_standalone_monitors_can_share_store(feed_log, published):
    feed_log(jobs.stream_request_counts, log_line())
    feed_log(jobs.stream_service_incidents, log_line())
    for table, expected_count in {
        "request_counts": 1,
        "service_request_counts": 2,
    }.items():
        assert collect_rows(published().read(table), "requests") == [(expected_count,)]


def test_late_successful_health_check_splits_outage(feed_log):
    def process_health_checks(*checks: tuple[int, int]):
        lines = [
            log_line(offset, http_route="/health", http_status_code=code)
            for offset, code in checks
        ]
        outages_df = feed_log(jobs.stream_health_outages, *lines)
        return sorted(collect_rows(outages_df, "gap_seconds", "failed_checks", "cause"))

    assert process_health_checks((0, 200), (65, 503), (75, 503), (200, 200)) == [
        (200.0, 2, "database")
    ]
    assert process_health_checks((75, 200)) == [
        (75.0, 1, "database"),
        (125.0, 0, "silent"),
    ]


def test_sales_upsert_rewrites_only_affected_year_partitions(
    spark, data_dir, store_dir, published
):
    def upsert_sales(*records):
        deliver(data_dir, "sale_records", records)
        stats_df = jobs.stream_sales_monthly_upsert(
            spark, data_dir, store_dir=store_dir
        )
        return sorted(
            collect_rows(stats_df, "annee_vente", "nombre_ventes", "prix_m2_median")
        )

    initial_sales = [
        sale_record(date_mutation=day) for day in ("2022-01-01", "2023-03-15", None)
    ]
    assert upsert_sales(*initial_sales) == [(2022, 1, 10_000.0), (2023, 1, 10_000.0)]
    unaffected_dirs = published().folders(sales.MONTHLY_STATS, [2022])
    late_sale = sale_record(valeur_fonciere="600000", file_year=2025)
    assert upsert_sales(*initial_sales, late_sale) == [
        (2022, 1, 10_000.0),
        (2023, 2, 11_000.0),
    ]
    assert published().folders(sales.MONTHLY_STATS, [2022]) == unaffected_dirs
    assert published().read(sales.STREAMED_SALES).count() == 4


def test_listings_refresh_updates_existing_listings_and_is_idempotent(
    spark, data_dir, store_dir, published
):
    def refresh_listings(*records, **options):
        deliver(data_dir, "scraped_listings", records)
        golden_df = jobs.stream_listings_refresh(
            spark, data_dir, store_dir=store_dir, **options
        )
        return sorted(collect_rows(golden_df, "id", "date_scraping"))

    later_ts = NOON + timedelta(days=400)
    undated_listing = raw_advert(id=6, details="Autre", date_scraping=None)
    assert refresh_listings(
        raw_advert(id=5, date_scraping=later_ts), undated_listing
    ) == [(5, later_ts), (6, None)]
    backfill_dirs = published().folders(listings.STREAMED_LISTINGS)
    second_batch = [raw_advert(id=2, prix="550000"), raw_advert(id=9, details="Autre")]
    for _ in range(2):
        assert refresh_listings(*second_batch) == [(2, later_ts), (6, NOON)]
        assert published().folders(listings.STREAMED_LISTINGS)[:1] == backfill_dirs
    assert refresh_listings(compact=True) == [(2, later_ts), (6, NOON)]
    assert published().read(listings.STREAMED_LISTINGS).count() == 2


def test_ongoing_outage_is_reported_and_resolved_by_later_logs(feed_log):
    def make_timestamp(minute: int):
        return NOON + timedelta(minutes=minute)

    def make_health_log(minute: int, status_code: int) -> str:
        return log_line(60 * minute, http_route="/health", http_status_code=status_code)

    def evaluate_alerts_at(minute: int, *lines: str) -> list[tuple]:
        job = partial(jobs.stream_availability_alerts, now=make_timestamp(minute))
        return sorted(collect_rows(feed_log(job, *lines)))

    database_down = ("database_down", make_timestamp(2), make_timestamp(3))
    assert (
        evaluate_alerts_at(
            2,
            make_health_log(0, 200),
            make_health_log(1, 200),
            make_health_log(1, 503),
            log_line(120),
        )
        == []
    )
    assert evaluate_alerts_at(3) == [(*database_down, None)]
    assert (*database_down, None) in collect_rows(
        feed_log(jobs.stream_service_incidents)
    )
    service_down = ("service_down", make_timestamp(4), make_timestamp(5))
    assert evaluate_alerts_at(9) == [
        (*database_down, make_timestamp(4)),
        (*service_down, None),
    ]
    assert evaluate_alerts_at(9, make_health_log(7, 200)) == [
        (*database_down, make_timestamp(4)),
        (*service_down, make_timestamp(8)),
    ]


def test_stream_rejects_source_table_modified_in_store(
    spark, data_dir, store_dir, published
):
    deliver(data_dir, "prediction_history", TABLES["prediction_history"])
    with published().start_from(data_dir, "prediction_history").transaction():
        pass
    assert not jobs.stream_district_predictions(spark, store_dir).isEmpty()
    with published().transaction() as txn:
        txn.replace("prediction_history", txn.read("prediction_history").limit(0))
    with pytest.raises(InvalidOptionError, match="has changed prediction_history"):
        jobs.stream_district_predictions(spark, store_dir)


def test_address_requests_are_processed_once_using_available_sources(
    spark, data_dir, store_dir, published
):
    deliver(data_dir, "accounts", [make_account(1)])
    deliver(data_dir, "address_history", [])

    def run_lookup(request_id: int) -> tuple:
        request = make_request("geocode", 1, adresse="1 rue", candidates=[candidate()])
        deliver(
            data_dir,
            "app_requests",
            add_sequential_ids("request_id", [request] * request_id),
        )
        responses = sorted(
            collect_rows(
                jobs.stream_address_lookups(spark, data_dir, store_dir=store_dir)
            )
        )
        assert (
            len(responses) == published().read("address_history").count() == request_id
        )
        return responses[-1][3:]

    assert run_lookup(1) == (True, None, 0, 0, 0, 0, ["transports", "equipements"])
    transit_stop = {"stop_id": "s", "stop_lat": "48.861", "stop_lon": "2.35"}
    files = add_sequential_ids(
        "file_id", [document("stop_lines", {"results": [transit_stop]})]
    )
    deliver(data_dir, "open_data_files", files)
    assert run_lookup(2) == (True, "stop_lines", 1, 0, 0, 0, ["equipements"])
    (nearby_place,) = (
        published().read("address_lookups").where("request_id = 2").first().lieux
    )
    assert (nearby_place.place_id, nearby_place.distance_metres) == ("s", 111)
