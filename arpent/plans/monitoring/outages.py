"""Outage detection: gaps of more than a minute between consecutive successful health checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.moments import MICROS_PER_SECOND, period_start_sql, utc_date_sql
from arpent.operators.combine import union_by_name
from arpent.plans.monitoring.request_log import IS_SERVER_ERROR

IS_HEALTH_CHECK = (
    f"http_route = '/health' AND (http_status_code = 200 OR {IS_SERVER_ERROR})"
)


def check_summary(requests: DataFrame) -> DataFrame:
    """Pre-aggregate health checks by ``minute`` and ``failed_at`` for outage detection.

    Outages last longer than a minute, so each minute's successes reduce to ``first_ok`` and
    ``last_ok`` in a row with a null ``failed_at``. ``failures`` are counted per timestamp, since
    a late-arriving success may fall between any two of them.
    """
    checks = requests.where(IS_HEALTH_CHECK)
    failed_at = F.expr("if(http_status_code = 200, NULL, ts) AS failed_at")
    return checks.groupBy(
        F.expr(period_start_sql("ts", 60)).alias("minute"), failed_at
    ).agg(
        F.expr("min(if(http_status_code = 200, ts, NULL)) AS first_ok"),
        F.expr("max(if(http_status_code = 200, ts, NULL)) AS last_ok"),
        F.expr("count_if(http_status_code != 200) AS failures"),
    )


def _build_timeline(summary: DataFrame) -> DataFrame:
    """Build a timeline with up to three rows per minute, timestamped by ``at``.

    They hold the failures before the first success, the successes, and the failures after the last.
    """
    successes = summary.where("failed_at IS NULL").select(
        "minute", "first_ok", "last_ok"
    )
    failures = (
        summary.where("failed_at IS NOT NULL")
        .select("minute", "failed_at", "failures")
        .join(successes, "minute", "left")
        .where("first_ok IS NULL OR failed_at < first_ok OR failed_at > last_ok")
        .groupBy("minute", F.expr("failed_at > last_ok"))
        .agg(F.expr("min(failed_at) AS at"), F.expr("sum(failures) AS failures"))
    )
    return union_by_name(
        [
            successes.withColumn("at", F.col("first_ok")),
            failures.select("at", "failures"),
        ]
    )


def with_preceding_max(timeline: DataFrame, **columns: str) -> DataFrame:
    """For each ``name=column``, add the running max over preceding rows, ordered by ``at``.

    Each day is sorted in its own partition. Values from prior days are carried forward through
    an aggregate with one row per day.
    """
    with_day = timeline.withColumn("day", F.expr(utc_date_sql("at")))
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    intraday_window = Window.partitionBy("day").orderBy("at")
    intraday_window = intraday_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_days_max = with_day.groupBy("day").agg(
        *(
            F.max(F.max(column)).over(prior_days_window).alias(name)
            for name, column in columns.items()
        )
    )
    return with_day.join(prior_days_max, "day").withColumns(
        {
            name: F.coalesce(F.max(columns[name]).over(intraday_window), name)
            for name in columns
        }
    )


def health_outages(summary: DataFrame) -> DataFrame:
    """Detect outages in the output of ``check_summary``.

    The cause is 'database' if any health check failed during the outage, otherwise 'silent'.
    """
    gaps = (
        with_preceding_max(_build_timeline(summary), previous_ok="last_ok")
        .groupBy("previous_ok")
        .agg(F.expr("min(first_ok) AS next_ok"), F.expr("sum(failures) AS failures"))
    )
    return gaps.selectExpr(
        "previous_ok AS last_ok",
        "next_ok",
        f"(unix_micros(next_ok) - unix_micros(previous_ok)) / {MICROS_PER_SECOND} AS gap_seconds",
        "coalesce(failures, 0) AS failed_checks",
        "if(failures > 0, 'database', 'silent') AS cause",
    ).where("gap_seconds > 60")
