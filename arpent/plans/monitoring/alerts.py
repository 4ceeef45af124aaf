"""Alert episodes: consecutive minutes in which an error or latency threshold was breached."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.plans.monitoring.scopes import API, MODEL, SUMMARY, with_p95
from arpent.plans.monitoring.windows import HAS_ERROR_BURST, HAS_HIGH_ERROR_RATE

# Alert name -> (scope, breach condition, minutes the breach must last before the alert fires).
ALERTS = {
    "http_errors": (API, HAS_HIGH_ERROR_RATE, 2),
    "http_latency": (API, "is_slow", 2),
    "model_errors": (MODEL, HAS_ERROR_BURST, 1),
    "model_latency": (MODEL, "is_slow", 2),
    "summary_errors": (SUMMARY, HAS_ERROR_BURST, 1),
    "summary_latency": (SUMMARY, "is_slow", 2),
}


def _find_breaches(scope_windows: DataFrame) -> DataFrame:
    """Return one row per ``alert`` and minute in breach.

    ``at`` is the window end in epoch seconds and ``hold`` is the pending period in seconds.
    """
    stack_args = ", ".join(
        f"'{alert}', {60 * hold_minutes}, scope = '{scope.name}' AND {condition}"
        for alert, (scope, condition, hold_minutes) in ALERTS.items()
    )
    evaluations = with_p95(scope_windows).selectExpr(
        "unix_seconds(window_end) AS at",
        f"stack({len(ALERTS)}, {stack_args}) AS (alert, hold, breach)",
    )
    return evaluations.where("breach")


def merge_breach_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent breach intervals per ``alert`` and keep those longer than its ``hold``.

    Each interval emits +1 at ``since`` and -1 at ``until``, both in epoch seconds. Shared
    boundaries cancel out, so only the start and exclusive end of each merged interval are sorted.
    """
    boundaries = (
        intervals.selectExpr(
            "alert", "hold", "stack(2, since, 1, until, -1) AS (at, step)"
        )
        .groupBy("alert", "hold", "at")
        .agg(F.expr("sum(step) AS step"))
        .where("step != 0")
    )
    next_boundary = F.lead("at").over(Window.partitionBy("alert").orderBy("at"))
    merged = boundaries.withColumn("next_at", next_boundary).where("step = 1")
    return merged.where("next_at > at + hold").selectExpr(
        "alert",
        "timestamp_seconds(at) AS pending_at",
        "timestamp_seconds(at + hold) AS firing_at",
        "timestamp_seconds(next_at) AS resolved_at",
    )


def alert_episodes(scope_windows: DataFrame) -> DataFrame:
    """Return each fired alert's pending, firing and resolved times from ``scope_sums`` output."""
    return merge_breach_intervals(
        _find_breaches(scope_windows).selectExpr("*", "at AS since", "at + 60 AS until")
    )
