"""Runnable streaming jobs.

Each job streams the files of its input table, processes all available data, and returns the
current output table. Rerunning with the same ``store_dir`` processes only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.moments import as_utc
from arpent.plans.accounts.tables import ACCOUNTS, ADDRESSES, PREDICTIONS
from arpent.plans.monitoring import windows
from arpent.plans.monitoring.request_log import REQUEST_COLUMNS, prefilter_lines
from arpent.plans.neighbourhood import places
from arpent.plans.pricing.service import model_in_service
from arpent.sources.inputs import read_table_or_empty, stream_table
from arpent.sources.store import open_store
from arpent.streaming import addresses, listings, predictions, request_log, sales
from arpent.streaming.runner import DEFAULT_STREAM_CONFIG, Pace

# Default cutoff time for evaluating the critical alerts.
REPORTING_TIME = datetime(2026, 6, 15, 2, 5)


def _run_log_monitor(
    monitor: request_log.Monitor,
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    pace: Pace,
) -> DataFrame:
    lines = stream_table(spark, data_dir, "api_log", pace.files_per_batch)
    return monitor.follow(lines, open_store(spark, store_dir), pace)


def stream_request_log_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Parse log lines and classify them as typed requests, other messages or rejected lines."""
    store = open_store(spark, store_dir)
    request_log.ingest(
        stream_table(spark, data_dir, "api_log", pace.files_per_batch), store, pace
    )
    ingested = request_log.read_ingested(store)
    return ingested.select("line_id", "status", *REQUEST_COLUMNS, "client_ip")


def stream_request_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Aggregate request traffic by minute, method, route and status."""
    return _run_log_monitor(
        request_log.REQUEST_COUNTS, spark, data_dir, store_dir, pace
    )


def stream_route_mean_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Compute mean latency per route over a five-minute window sliding every minute."""
    window_sums = _run_log_monitor(
        request_log.ROUTE_WINDOWS, spark, data_dir, store_dir, pace
    )
    return windows.compute_mean_latency(window_sums)


def stream_error_share(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Compute the server error rate over a five-minute window sliding every minute."""
    window_sums = _run_log_monitor(
        request_log.SCOPE_WINDOWS, spark, data_dir, store_dir, pace
    )
    return windows.compute_error_rate(window_sums)


def stream_latency_p95(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Compute p95 latency per monitored scope over a window sliding every minute."""
    window_sums = _run_log_monitor(
        request_log.SCOPE_WINDOWS, spark, data_dir, store_dir, pace
    )
    return windows.compute_latency_p95(window_sums)


def stream_service_error_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Track price model and text summary failures over a window sliding every minute."""
    window_sums = _run_log_monitor(
        request_log.SCOPE_WINDOWS, spark, data_dir, store_dir, pace
    )
    return windows.find_error_bursts(window_sums)


def stream_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Track when each error and latency alert fired and resolved."""
    return _run_log_monitor(request_log.ALERTS, spark, data_dir, store_dir, pace)


def stream_health_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Track periods with no successful health check."""
    health_checks = prefilter_lines(
        stream_table(spark, data_dir, "api_log", pace.files_per_batch), "health"
    )
    return request_log.HEALTH.follow(health_checks, open_store(spark, store_dir), pace)


def stream_availability_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    now: datetime = REPORTING_TIME,
) -> DataFrame:
    """Track service and database outages, including ongoing ones.

    A one-off run evaluates alerts up to ``now``; a polling run uses the current time.
    """
    lines = stream_table(spark, data_dir, "api_log", pace.files_per_batch)
    clock = as_utc if pace.poll_seconds else lambda: now
    return request_log.monitor_availability(
        lines, open_store(spark, store_dir), clock, pace
    )


def stream_service_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Update all monitoring metrics in one pass over the log and return the alerts and outages."""
    lines = stream_table(spark, data_dir, "api_log", pace.files_per_batch)
    return request_log.monitor_service(lines, open_store(spark, store_dir), pace)


def stream_sales_monthly_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Clean and store incoming sales, and upsert their statistics by month and district."""
    records = stream_table(spark, data_dir, "sale_records", pace.files_per_batch)
    return sales.ingest_sales(records, open_store(spark, store_dir), pace)


def stream_listings_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
    compact: bool = False,
) -> DataFrame:
    """Update the golden listings table as scraped listings arrive.

    Run with ``compact`` periodically to merge repeated observations into one row per listing.
    """
    raw = stream_table(spark, data_dir, "scraped_listings", pace.files_per_batch)
    return listings.ingest_listings(raw, open_store(spark, store_dir), pace, compact)


def stream_price_history_append(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Score signed-in users' incoming price requests and append the estimates to their history."""
    model = model_in_service(spark, data_dir, store_dir)
    store = open_store(spark, store_dir).start_from(data_dir, ACCOUNTS, PREDICTIONS)
    request_stream = stream_table(spark, data_dir, "app_requests", pace.files_per_batch)
    return predictions.record_estimates(request_stream, model, store, pace)


def stream_address_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Process incoming address requests using whichever place source tables are available."""

    def read_catalogue() -> places.Catalogue:
        tables = (
            read_table_or_empty(spark, data_dir, name) for name in places.SOURCE_TABLES
        )
        return places.build_available_catalogue(*tables, ["stop_areas", "stop_lines"])

    store = open_store(spark, store_dir).start_from(data_dir, ACCOUNTS, ADDRESSES)
    request_stream = stream_table(spark, data_dir, "app_requests", pace.files_per_batch)
    return addresses.process_address_requests(
        request_stream, read_catalogue, store, pace
    )


def stream_district_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain the estimate count and the latest estimate per day and district."""
    history = stream_table(spark, data_dir, PREDICTIONS, pace.files_per_batch)
    return predictions.aggregate_district_predictions(
        history, open_store(spark, store_dir), pace
    )
