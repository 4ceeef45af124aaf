"""Monitoring scopes and their histogram-based p95 latency."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_ROUTE = "/prediction/prix"
SUMMARY_ROUTE = "/geocodage/adresse"


def bucket_column(bound_ms: int) -> str:
    """Return the name of the column that counts requests taking at most ``bound_ms``."""
    return f"within_{bound_ms}_ms"


def bucket_count_exprs(bounds_ms: Iterable[int]) -> dict[str, str]:
    """Map each cumulative histogram bucket column to its SQL aggregate expression."""
    return {
        bucket_column(bound): f"count_if(duration_ms <= {bound})" for bound in bounds_ms
    }


@dataclass(frozen=True)
class Scope:
    """Sliding window, latency buckets and p95 threshold for one route, or for all routes."""

    name: str
    route: str | None
    window_minutes: int
    bounds_ms: tuple[int, ...]
    p95_limit_ms: int


API = Scope(
    name="api",
    route=None,
    window_minutes=5,
    bounds_ms=(50, 100, 250, 500, 1_000, 2_500, 5_000, 10_000),
    p95_limit_ms=2_000,
)
MODEL = Scope(
    name="model",
    route=MODEL_ROUTE,
    window_minutes=10,
    bounds_ms=(
        5,
        10,
        25,
        50,
        75,
        100,
        250,
        500,
        750,
        1_000,
        2_500,
        5_000,
        7_500,
        10_000,
    ),
    p95_limit_ms=2_000,
)
SUMMARY = Scope(
    name="summary",
    route=SUMMARY_ROUTE,
    window_minutes=10,
    bounds_ms=(500, 1_000, 2_500, 5_000, 10_000, 20_000, 30_000, 60_000),
    p95_limit_ms=20_000,
)
SCOPES = (API, MODEL, SUMMARY)
ALL_BOUNDS_MS = sorted({bound for scope in SCOPES for bound in scope.bounds_ms})


def build_scope_case_sql(
    value_fn: Callable[[Scope], object], scopes: Sequence[Scope] = SCOPES
) -> str:
    """Build a CASE expression on the ``scope`` column; ``value_fn`` returns each branch's SQL."""
    cases = (f"WHEN '{scope.name}' THEN {value_fn(scope)}" for scope in scopes)
    return f"CASE scope {' '.join(cases)} END"


def explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``scope`` that covers its ``http_route``."""
    route_scopes = (scope for scope in SCOPES if scope.route)
    cases = " ".join(
        f"WHEN '{s.route}' THEN array('{API.name}', '{s.name}')" for s in route_scopes
    )
    scopes_sql = f"CASE http_route {cases} ELSE array('{API.name}') END"
    return df.selectExpr("*", f"explode({scopes_sql}) AS scope")


def _build_cumulative_curve_sql(scope: Scope) -> str:
    """Build SQL for the cumulative latency histogram as an array of (``ms``, ``within``) points.

    ``within`` counts the requests taking at most ``ms``. The curve starts at zero, and requests
    slower than the highest bound are clamped to it.
    """
    buckets = [(bound, bucket_column(bound)) for bound in scope.bounds_ms]
    points = [(0, "0L"), *buckets, (scope.bounds_ms[-1], "requests")]
    return f"array({', '.join(f'struct({ms} AS ms, {count} AS within)' for ms, count in points)})"


def with_p95(histograms: DataFrame, scopes: Sequence[Scope] = SCOPES) -> DataFrame:
    """Add ``p95_seconds`` and ``is_slow`` from the ``scope``, ``requests`` and bucket columns.

    The percentile is linearly interpolated within its bucket. It is kept as a ratio of integers
    so that the comparison with the scope's threshold has no rounding error.
    """
    bucket_count = "20 * (above.within - below.within)"
    rank_in_bucket = "(19 * requests - 20 * below.within)"
    numerator = (
        f"(below.ms * {bucket_count} + (above.ms - below.ms) * {rank_in_bucket})"
    )
    threshold = build_scope_case_sql(lambda scope: scope.p95_limit_ms, scopes)
    return (
        histograms.withColumn(
            "curve", F.expr(build_scope_case_sql(_build_cumulative_curve_sql, scopes))
        )
        .withColumn(
            "passed",
            F.expr("size(filter(curve, one -> 20 * one.within < 19 * requests))"),
        )
        .selectExpr(
            "*", "get(curve, passed - 1) AS below", "get(curve, passed) AS above"
        )
        .selectExpr(
            *histograms.columns,
            f"try_divide({numerator}, 1000 * {bucket_count}) AS p95_seconds",
            f"{numerator} > {threshold} * {bucket_count} AS is_slow",
        )
    )
