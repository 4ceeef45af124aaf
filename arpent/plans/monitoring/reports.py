"""Aggregate reports over the request log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import require_positive
from arpent.functions.moments import (
    MICROS_PER_SECOND,
    as_utc,
    period_index_sql,
    period_start_sql,
)
from arpent.functions.text import empty_to_null, trim_whitespace
from arpent.plans.monitoring.request_log import IS_EXCEPTION, IS_SERVER_ERROR
from arpent.plans.monitoring.scopes import (
    ALL_BOUNDS_MS,
    API,
    MODEL_ROUTE,
    SUMMARY_ROUTE,
    bucket_column,
    bucket_count_exprs,
    with_p95,
    explode_scopes,
)
from arpent.plans.monitoring.time_range import ALL_TIME, TimeRange
from arpent.session import get_parallelism

_TICKS_PER_BLOCK = 65_536


def _api_bucket_exprs() -> list[str]:
    return [
        f"{expr} AS {name}" for name, expr in bucket_count_exprs(API.bounds_ms).items()
    ]


def compute_latency_buckets(requests: DataFrame) -> DataFrame:
    """Count requests at or below each latency bound ``le`` (in seconds), per method and route."""
    agg_exprs = [
        "count(*) AS all_requests",
        "sum(duration_ms) / 1000 AS sum_seconds",
        *_api_bucket_exprs(),
    ]
    buckets = [f"'{bound / 1000}', {bucket_column(bound)}" for bound in API.bounds_ms]
    buckets.append("'+Inf', all_requests")
    return (
        requests.groupBy("http_method", "http_route")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "http_method",
            "http_route",
            f"stack({len(buckets)}, {', '.join(buckets)}) AS (le, requests)",
            "sum_seconds",
        )
    )


def summarize_latency(requests: DataFrame) -> DataFrame:
    """Return the request count, mean latency and p95 latency for each scope with requests."""
    agg_exprs = {
        "requests": "count(*)",
        "total_ms": "sum(duration_ms)",
    } | bucket_count_exprs(ALL_BOUNDS_MS)
    per_route = requests.groupBy("http_route").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    per_scope = (
        explode_scopes(per_route)
        .groupBy("scope")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in agg_exprs))
    )
    return with_p95(per_scope).selectExpr(
        "scope", "requests", "total_ms / requests / 1000 AS mean_seconds", "p95_seconds"
    )


def compute_traffic_series(requests: DataFrame, period_minutes: int) -> DataFrame:
    """Count requests per period along two dimensions, 'route' and 'status'."""
    require_positive(period_minutes=period_minutes)
    period_start = F.expr(period_start_sql("ts", 60 * period_minutes)).alias(
        "period_start"
    )
    unpivot_sql = (
        "stack(2, 'route', http_route, 'status', CAST(http_status_code AS string))"
    )
    return (
        requests.groupBy(period_start, "http_route", "http_status_code")
        .count()
        .selectExpr("period_start", f"{unpivot_sql} AS (dimension, label)", "count")
        .groupBy("period_start", "dimension", "label")
        .agg(F.expr("sum(count) AS requests"))
    )


def _ceil_to_tick(timestamp: datetime, tick_seconds: int) -> int:
    return -(
        (datetime(1970, 1, 1) - as_utc(timestamp)) // timedelta(seconds=tick_seconds)
    )


def in_flight(
    requests: DataFrame, tick_seconds: int, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Count in-flight requests per method at each tick in the time range.

    Request intervals are clipped to the range, then grouped by the ticks they cover. To avoid
    skew, long intervals are split into blocks and repartitioned before being exploded into ticks.
    """
    require_positive(tick_seconds=tick_seconds)
    min_tick = _ceil_to_tick(during.since or datetime.min, tick_seconds)
    max_tick = _ceil_to_tick(during.until or datetime.max, tick_seconds) - 1
    # Subtract one microsecond to find the last tick strictly before a timestamp.
    ts_template = "timestamp_micros(unix_micros(ts) - 1 - {})"
    # A duration that would overflow implies a start before any range. Make it null so that
    # greatest() falls back to the start of the range.
    duration_micros = (
        "if(duration_ms < 1e15, CAST(duration_ms * 1000 + 0.5D AS bigint), NULL)"
    )
    first_tick = (
        f"{period_index_sql(ts_template.format(duration_micros), tick_seconds)} + 1"
    )
    intervals = requests.selectExpr(
        "http_method",
        f"greatest({first_tick}, {min_tick}) AS first_tick",
        f"least({period_index_sql(ts_template.format(0), tick_seconds)}, {max_tick}) AS last_tick",
    )
    block_end = f"least(block + {_TICKS_PER_BLOCK - 1}, last_tick)"
    tick = F.expr(
        f"timestamp_micros(number * {tick_seconds * MICROS_PER_SECOND}) AS tick"
    )
    return (
        intervals.where("first_tick <= last_tick")
        .groupBy(*intervals.columns)
        .count()
        .selectExpr(
            "*",
            f"explode(sequence(first_tick, last_tick, {_TICKS_PER_BLOCK})) AS block",
        )
        .repartition(get_parallelism(requests.sparkSession), "block")
        .selectExpr("*", f"explode(sequence(block, {block_end})) AS number")
        .groupBy(tick, "http_method")
        .agg(F.expr("sum(count) AS in_flight"))
    )


def count_exceptions_by_type(requests: DataFrame) -> DataFrame:
    """Count unhandled exceptions by method, route and exception type.

    The type is the class name parsed from the last line of the ``exception`` column.
    """
    last_line = F.substring_index(
        F.translate(trim_whitespace("exception"), "\r", "\n"), "\n", -1
    )
    class_name = trim_whitespace(
        F.substring_index(F.substring_index(last_line, ":", 1), ".", -1)
    )
    exception_type = F.coalesce(empty_to_null(class_name), F.lit("unknown")).alias(
        "exception_type"
    )
    grouped = requests.where(IS_EXCEPTION).groupBy(
        "http_method", "http_route", exception_type
    )
    return grouped.agg(F.expr("count(*) AS exceptions"))


def build_dashboard(requests: DataFrame) -> DataFrame:
    """Return one row of metrics for the service, the price model and the text summary."""
    is_model = f"http_route = '{MODEL_ROUTE}'"
    is_summary = f"http_route = '{SUMMARY_ROUTE}'"
    totals = requests.selectExpr(
        f"'{API.name}' AS scope",
        "count(*) AS requests",
        f"count_if({IS_SERVER_ERROR}) AS errors",
        f"count_if({IS_EXCEPTION}) AS exceptions",
        f"count_if({is_model} AND http_status_code = 200) AS predictions",
        f"count_if({is_model} AND {IS_SERVER_ERROR}) AS prediction_errors",
        f"count_if({is_summary} AND http_status_code = 200) AS summaries",
        f"count_if({is_summary} AND {IS_SERVER_ERROR}) AS summary_errors",
        *_api_bucket_exprs(),
    )
    return with_p95(totals, [API]).selectExpr(
        "requests",
        "100 * errors / greatest(requests, 1) AS error_pct",
        "coalesce(p95_seconds, 0) AS p95_seconds",
        "exceptions",
        "predictions",
        "prediction_errors",
        "100 * prediction_errors / greatest(predictions, 1) AS prediction_error_pct",
        "summaries + summary_errors AS summary_calls",
        "summary_errors",
    )
