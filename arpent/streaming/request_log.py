"""Streaming ingestion of the service log into a typed request table and monitoring metrics."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from arpent.functions.moments import utc_date_sql
from arpent.operators.evaluation import cached
from arpent.plans.monitoring import alerts, availability, outages, windows
from arpent.plans.monitoring.request_log import (
    REQUEST_COLUMNS,
    parse_lines,
    parse_requests,
)
from arpent.session import run_concurrently
from arpent.sources.store import Store, Transaction
from arpent.streaming.rollups import Rollup
from arpent.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Pace,
    apply_batches,
    run_stream,
)

INGESTED_LOG = "request_log"
_INGESTED_SCHEMA = """
    line_id bigint, ts timestamp, event string, http_method string, http_route string,
    http_status_code int, duration_ms double, client_ip string, line string, status string
"""


def ingest(
    lines: DataFrame, store: Store, config: Pace = DEFAULT_STREAM_CONFIG
) -> None:
    """Append each log line exactly once to a Parquet table partitioned by status.

    ``status=request`` is the typed request table; ``status=rejected`` preserves the raw lines.
    Both are written in one pass, and Spark's file sink makes each batch exactly-once.
    """
    fields = (*REQUEST_COLUMNS, "client_ip")
    parsed = parse_lines(lines, ["client_ip"]).selectExpr(
        "line_id",
        *(f"if(status = 'request', {name}, NULL) AS {name}" for name in fields),
        "if(status = 'rejected', line, NULL) AS line",
        "status",
    )
    writer = parsed.writeStream.format("parquet").partitionBy("status")
    run_stream(
        writer.option("path", f"{store.root}/{INGESTED_LOG}"),
        store,
        INGESTED_LOG,
        config,
    )


def read_ingested(store: Store) -> DataFrame:
    """Read the table written by ``ingest``. Filtering on ``status`` prunes partitions."""
    return store.spark.read.schema(_INGESTED_SCHEMA).parquet(
        f"{store.root}/{INGESTED_LOG}"
    )


@dataclass(frozen=True)
class Monitor:
    """An incrementally updated request summary, with optional findings such as alerts or outages.

    Findings are recomputed from the summary after each batch, because late data can split, merge
    or invalidate earlier ones. This reads a few rows per minute of log, regardless of traffic.
    """

    summary: Rollup
    summarize: Callable[[DataFrame], DataFrame]
    findings: tuple[str, Callable[[DataFrame], DataFrame]] | None = None

    def renamed(self, prefix: str) -> "Monitor":
        """Return a copy with prefixed table names, since only one stream can write to a table."""
        summary = replace(self.summary, table=prefix + self.summary.table)
        findings = self.findings and (prefix + self.findings[0], self.findings[1])
        return replace(self, summary=summary, findings=findings)

    def absorb(self, txn: Transaction, requests: DataFrame) -> None:
        """Merge a batch of requests into the summary and recompute any findings."""
        self.summary.absorb(txn, self.summarize(requests))
        if self.findings:
            self.draw_findings(txn)

    def draw_findings(self, txn: Transaction) -> None:
        """Recompute the findings from the current summary and overwrite their table."""
        table, compute_findings = self.findings
        txn.replace(table, compute_findings(txn.read(self.summary.table)))

    def read(self, store: Store) -> DataFrame:
        """Read the findings table if one is configured, otherwise the summary table."""
        return store.read(self.findings[0] if self.findings else self.summary.table)

    def follow(
        self, lines: DataFrame, store: Store, config: Pace = DEFAULT_STREAM_CONFIG
    ) -> DataFrame:
        """Process new lines from a log stream and return the result of ``read``."""

        def process_batch(txn: Transaction, batch: DataFrame) -> None:
            self.absorb(txn, parse_requests(batch))

        apply_batches(lines, store, self.summary.table, process_batch, config)
        return self.read(store)


REQUEST_COUNTS = Monitor(
    Rollup(
        "request_counts",
        ["window_start", "http_method", "http_route", "http_status_code"],
        utc_date_sql("window_start"),
    ),
    windows.minute_sums,
)
ROUTE_WINDOWS = Monitor(
    Rollup("route_windows", ["window_end", "http_route"], utc_date_sql("window_end")),
    windows.route_sums,
)
SCOPE_WINDOWS = Monitor(
    Rollup("scope_windows", ["window_end", "scope"], utc_date_sql("window_end")),
    windows.scope_sums,
)
ALERTS = Monitor(
    Rollup("alert_windows", ["window_end", "scope"], utc_date_sql("window_end")),
    windows.scope_sums,
    findings=("alert_episodes", alerts.alert_episodes),
)
HEALTH = Monitor(
    Rollup(
        "health_checks",
        ["minute", "failed_at"],
        utc_date_sql("minute"),
        combine={"first_ok": "min", "last_ok": "max"},
    ),
    outages.check_summary,
    findings=("health_outages", outages.health_outages),
)


def build_availability_monitor(now: Callable[[], datetime | None]) -> Monitor:
    """Build the monitor for the two critical alerts, using ``now()`` as each evaluation's cutoff."""
    return Monitor(
        Rollup("active_minutes", ["at"], utc_date_sql("at"), combine={"check": "max"}),
        availability.minute_summary,
        (
            "availability_alerts",
            lambda minutes: availability.find_availability_episodes(minutes, now()),
        ),
    )


def monitor_availability(
    lines: DataFrame,
    store: Store,
    now: Callable[[], datetime],
    config: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Update the critical alerts and return their episodes.

    A service that is down writes no logs and so triggers no batch. Alerts are therefore evaluated
    after every poll, even when there are no new lines.
    """
    monitor = build_availability_monitor(now)
    while True:
        replace(monitor, findings=None).follow(
            lines, store, replace(config, poll_seconds=None)
        )
        with store.transaction() as txn:
            monitor.draw_findings(txn)
        if not config.poll_seconds:
            return monitor.read(store)
        time.sleep(config.poll_seconds)


def monitor_service(
    lines: DataFrame, store: Store, config: Pace = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Update all monitors together, in ``service_``-prefixed tables, and return the incidents.

    Parsing dominates a monitor's cost, so each line is parsed once and shared across monitors.
    The critical alerts are evaluated up to the last minute in the log.
    """
    base_monitors = (
        ALERTS,
        build_availability_monitor(lambda: None),
        HEALTH,
        REQUEST_COUNTS,
        ROUTE_WINDOWS,
    )
    monitors = [monitor.renamed("service_") for monitor in base_monitors]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(parse_requests(batch)) as requests:
            run_concurrently(
                store.spark,
                *(partial(monitor.absorb, txn, requests) for monitor in monitors),
            )

    apply_batches(lines, store, "service_monitors", process_batch, config)
    warning_monitor, critical_monitor, *_ = monitors
    return warning_monitor.read(store).unionByName(critical_monitor.read(store))
