"""Request metrics per minute and over sliding windows.

The ``*_sums`` functions return only additive aggregates (counts and sums), so partial results can
be merged. This lets a streaming job update them incrementally, however late the data arrives.
Rates, means and percentiles are then derived from these aggregates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.moments import period_start_sql
from arpent.plans.monitoring.request_log import IS_SERVER_ERROR
from arpent.plans.monitoring.scopes import (
    ALL_BOUNDS_MS,
    API,
    bucket_count_exprs,
    build_scope_case_sql,
    with_p95,
    explode_scopes,
)

_ROUTE_WINDOW_MINUTES = 5

# Error threshold predicates for the output of ``scope_sums``.
HAS_HIGH_ERROR_RATE = "100 * errors > 5 * requests"
HAS_ERROR_BURST = "errors >= 3"


def _aggregate_per_minute(
    requests: DataFrame, keys: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    aggregates = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()
    )
    minute = F.expr(period_start_sql("ts", 60)).alias("window_start")
    return requests.groupBy(minute, *keys).agg(*aggregates)


def _sum_sliding_windows(
    per_minute: DataFrame,
    key: str,
    metrics: Mapping[str, str],
    window_minutes: int | str,
) -> DataFrame:
    """Roll up per-minute aggregates into windows of ``window_minutes`` that slide by one minute.

    Explodes the aggregates rather than the raw requests, so the cost doesn't grow with traffic.
    """
    window_end = (
        "timestamp_seconds(unix_seconds(window_start) + 60 * ahead) AS window_end"
    )
    return (
        per_minute.selectExpr("*", f"explode(sequence(1, {window_minutes})) AS ahead")
        .groupBy(F.expr(window_end), key)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in metrics))
    )


def minute_sums(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per minute (``window_start``), method, route and status code."""
    keys = ["http_method", "http_route", "http_status_code"]
    return _aggregate_per_minute(requests, keys, {"requests": "count(*)"})


def route_sums(requests: DataFrame) -> DataFrame:
    """Aggregate ``requests`` and ``total_ms`` per route and five-minute window (``window_end``)."""
    metrics = {"requests": "count(*)", "total_ms": "sum(duration_ms)"}
    per_minute = _aggregate_per_minute(requests, ["http_route"], metrics)
    return _sum_sliding_windows(
        per_minute, "http_route", metrics, _ROUTE_WINDOW_MINUTES
    )


def scope_sums(requests: DataFrame) -> DataFrame:
    """Aggregate ``requests``, ``errors`` and latency buckets per ``scope`` and ``window_end``."""
    metrics = {"requests": "count(*)", "errors": f"count_if({IS_SERVER_ERROR})"}
    metrics |= bucket_count_exprs(ALL_BOUNDS_MS)
    per_minute = explode_scopes(
        _aggregate_per_minute(requests, ["http_route"], metrics)
    )
    return _sum_sliding_windows(
        per_minute,
        "scope",
        metrics,
        build_scope_case_sql(lambda scope: scope.window_minutes),
    )


def compute_mean_latency(route_windows: DataFrame) -> DataFrame:
    """Compute the mean latency per route and window from ``route_sums``."""
    return route_windows.selectExpr(
        "window_end",
        "http_route",
        "requests",
        "total_ms / requests / 1000 AS mean_seconds",
    )


def compute_error_rate(scope_windows: DataFrame) -> DataFrame:
    """Compute the service-wide 5xx error rate from ``scope_sums``, flagging rates above 5%."""
    return scope_windows.where(f"scope = '{API.name}'").selectExpr(
        "window_end",
        "requests",
        "errors",
        "100 * errors / requests AS error_pct",
        f"{HAS_HIGH_ERROR_RATE} AS breach",
    )


def find_error_bursts(scope_windows: DataFrame) -> DataFrame:
    """Return the route-level ``scope_sums`` windows with errors, flagging those with 3 or more."""
    return scope_windows.where(f"scope != '{API.name}' AND errors > 0").selectExpr(
        "scope", "window_end", "errors", f"{HAS_ERROR_BURST} AS breach"
    )


def compute_latency_p95(scope_windows: DataFrame) -> DataFrame:
    """Compute p95 latency from ``scope_sums``, flagging windows above the scope's threshold."""
    return with_p95(scope_windows).selectExpr(
        "scope", "window_end", "requests", "p95_seconds", "is_slow AS breach"
    )
