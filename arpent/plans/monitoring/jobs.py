"""Batch jobs for service monitoring. See ``arpent.streaming`` for the streaming jobs.

Each job covers the full history unless ``during`` restricts it to a time range.
"""

from pyspark.sql import DataFrame, SparkSession

from arpent.plans.monitoring import estimates, reports
from arpent.plans.monitoring.request_log import (
    EXCEPTION_EVENT,
    prefilter_lines,
    parse_requests,
)
from arpent.plans.monitoring.time_range import ALL_TIME, TimeRange
from arpent.sources.inputs import read_table


def _read_api_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_log").select("line")


def _requests(spark: SparkSession, data_dir: str, during: TimeRange) -> DataFrame:
    return during.apply(parse_requests(_read_api_log(spark, data_dir)), "ts")


def request_latency_buckets(
    spark: SparkSession, data_dir: str, *, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return a cumulative latency histogram per method and route."""
    return reports.compute_latency_buckets(_requests(spark, data_dir, during))


def request_latency_totals(
    spark: SparkSession, data_dir: str, *, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return latency statistics for the whole service, the price model and the text summary."""
    return reports.summarize_latency(_requests(spark, data_dir, during))


def request_traffic_series(
    spark: SparkSession,
    data_dir: str,
    *,
    during: TimeRange = ALL_TIME,
    period_minutes: int = 15
) -> DataFrame:
    """Return the dashboard's request count time series, by route and by status."""
    return reports.compute_traffic_series(
        _requests(spark, data_dir, during), period_minutes
    )


def requests_in_flight(
    spark: SparkSession,
    data_dir: str,
    *,
    during: TimeRange = ALL_TIME,
    tick_seconds: int = 5
) -> DataFrame:
    """Return in-flight request counts over time, equivalent to a gauge sampled at each tick."""
    # No upper bound: a request that ended after the range may have been in flight during it.
    requests = _requests(spark, data_dir, TimeRange(since=during.since))
    return reports.in_flight(requests, tick_seconds, during)


def request_exceptions_by_type(
    spark: SparkSession, data_dir: str, *, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Count unhandled exceptions by method, route and exception type."""
    requests = parse_requests(
        prefilter_lines(_read_api_log(spark, data_dir), EXCEPTION_EVENT), ["exception"]
    )
    return reports.count_exceptions_by_type(during.apply(requests, "ts"))


def service_dashboard(
    spark: SparkSession, data_dir: str, *, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the summary metrics for the service dashboard."""
    return reports.build_dashboard(_requests(spark, data_dir, during))


def district_prediction_totals(
    spark: SparkSession, data_dir: str, *, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the prediction count and latest prediction for each district that has any."""
    history = during.apply(
        read_table(spark, data_dir, "prediction_history"), "created_at"
    )
    return estimates.with_latest_estimate(estimates.aggregate_estimates(history))
