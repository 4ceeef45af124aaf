"""The two critical availability alerts: no requests for a minute, and a failed health check.

Both are evaluated at every whole minute up to the present, so they fire during an ongoing outage.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.moments import as_utc, period_index_sql
from arpent.operators.combine import union_by_name
from arpent.plans.monitoring.alerts import merge_breach_intervals
from arpent.plans.monitoring.outages import IS_HEALTH_CHECK, with_preceding_max
from arpent.sources.tables import create_small_df


def minute_summary(requests: DataFrame) -> DataFrame:
    """Return the end time (``at``) and latest health ``check`` of each minute with requests."""
    minute_end = F.expr(
        f"timestamp_seconds(({period_index_sql('ts', 60)} + 1) * 60) AS at"
    )
    check_sql = f"if({IS_HEALTH_CHECK}, struct(ts, line_id, http_status_code != 200 AS failed), NULL)"
    return requests.groupBy(minute_end).agg(F.expr(f"max({check_sql}) AS check"))


def find_availability_episodes(
    summary: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Find availability alert episodes up to ``now`` in the output of ``minute_summary``.

    ``now`` defaults to the last minute in the log. Ongoing episodes have a null ``resolved_at``.
    A gap in traffic is represented by a single row regardless of its length.
    """
    if now is None:
        cutoff = summary.selectExpr("unix_seconds(max(at))").first()[0] or 0
    else:
        cutoff = int(as_utc(now).replace(tzinfo=UTC).timestamp() // 60 * 60)
    # A sentinel row one minute after the cutoff closes any ongoing gap in traffic.
    sentinel = create_small_df(summary.sparkSession, [(cutoff + 60,)], "second bigint")
    minutes = union_by_name(
        [summary.selectExpr("unix_seconds(at) AS second", "check"), sentinel]
    )
    minutes = minutes.withColumn("at", F.timestamp_seconds("second"))
    with_previous = with_preceding_max(
        minutes, previous_second="second", previous_check="check"
    )
    intervals = with_previous.selectExpr(
        "60 AS hold",
        f"""stack(2,
            'service_down', previous_second + 60, least(second, {cutoff + 60}L),
            'database_down', second, if(coalesce(check, previous_check).failed, second + 60, NULL)
        ) AS (alert, since, until)""",
    )
    episodes = merge_breach_intervals(
        intervals.where(f"since < until AND since <= {cutoff}")
    )
    resolved_at = F.nullif("resolved_at", F.timestamp_seconds(F.lit(cutoff + 60)))
    return episodes.withColumn("resolved_at", resolved_at)
