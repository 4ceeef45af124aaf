"""Tests for the service monitoring reports. All log lines are synthetic."""

from datetime import timedelta, timezone

import pytest

from arpent.plans.monitoring import jobs
from arpent.plans.monitoring.time_range import TimeRange
from tests.awkward import NOON, log_line, add_sequential_ids, prediction
from tests.support import deliver, collect_rows

SECOND = timedelta(seconds=1)
FIRST_TEN_SECONDS = TimeRange(since=NOON, until=NOON + 10 * SECOND)


def write_log_batch(data_dir: str, *lines: str) -> None:
    deliver(
        data_dir,
        "api_log",
        add_sequential_ids("line_id", [{"line": line} for line in lines]),
    )


def test_time_range_includes_start_and_excludes_end(spark, data_dir):
    write_log_batch(data_dir, *map(log_line, (-0.000001, 0, 9.999999, 10)))
    noon_in_paris = NOON.replace(hour=14, tzinfo=timezone(timedelta(hours=2)))
    expected = {
        FIRST_TEN_SECONDS: 2,
        TimeRange(since=noon_in_paris): 3,
        TimeRange(until=NOON): 1,
    }
    for time_range, request_count in expected.items():
        assert (
            jobs.service_dashboard(spark, data_dir, during=time_range).first().requests
            == request_count
        )


def test_in_flight_includes_request_ending_after_range(spark, data_dir):
    write_log_batch(data_dir, log_line(60, duration_ms=120_000))
    in_flight_df = jobs.requests_in_flight(spark, data_dir, during=FIRST_TEN_SECONDS)
    assert sorted(collect_rows(in_flight_df, "tick", "in_flight")) == [
        (NOON, 1),
        (NOON + 5 * SECOND, 1),
    ]


@pytest.mark.parametrize("duration_ms", [2e13, 1e300])
def test_in_flight_clamps_extreme_durations_to_range(spark, data_dir, duration_ms):
    write_log_batch(data_dir, log_line(3_600, duration_ms=duration_ms))
    in_flight_df = jobs.requests_in_flight(
        spark, data_dir, during=TimeRange(NOON, NOON + 60 * SECOND)
    )
    assert sorted(collect_rows(in_flight_df, "tick")) == [
        (NOON + offset * SECOND,) for offset in range(0, 60, 5)
    ]


def test_request_spanning_multiple_blocks_is_counted_once_per_tick(spark, data_dir):
    write_log_batch(data_dir, log_line(duration_ms=1e9))
    in_flight_df = jobs.requests_in_flight(spark, data_dir)
    assert collect_rows(in_flight_df.selectExpr("count(*)", "max(in_flight)")) == [
        (200_000, 1)
    ]


def test_district_totals_filter_by_range_and_report_latest_prediction(spark, data_dir):
    history = [
        prediction(1, NOON, predicted_price=1),
        prediction(1, NOON, predicted_price=2),
        prediction(1, NOON + 10 * SECOND, predicted_price=3),
        prediction(1, NOON - SECOND, arrondissement=12),
    ]
    deliver(data_dir, "prediction_history", add_sequential_ids("id", history))
    totals_df = jobs.district_prediction_totals(
        spark, data_dir, during=FIRST_TEN_SECONDS
    )
    assert collect_rows(totals_df) == [(11, 2, NOON, 2.0, 40.0)]


def test_exception_counts_include_unicode_escaped_event_names(spark, data_dir):
    failed_line = log_line(event="api_request_failed", exception="KeyError: made up")
    write_log_batch(
        data_dir,
        failed_line,
        failed_line.replace("_failed", "_f\\u0061iled"),
        log_line(),
    )
    exceptions_df = jobs.request_exceptions_by_type(spark, data_dir)
    assert collect_rows(exceptions_df) == [("GET", "/annonces", "KeyError", 2)]
