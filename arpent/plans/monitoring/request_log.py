"""Parse the service's request log. Works on both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.json_values import parse_object, unwrap_parsed_object
from arpent.functions.parsing import parse_iso_timestamp
from arpent.operators.evaluation import evaluate_once

REQUEST_COLUMNS = (
    "ts",
    "event",
    "http_method",
    "http_route",
    "http_status_code",
    "duration_ms",
)

IS_SERVER_ERROR = "http_status_code BETWEEN 500 AND 599"
EXCEPTION_EVENT = "api_request_failed"
IS_EXCEPTION = f"event = '{EXCEPTION_EVENT}'"

_LOG_SCHEMA = """
    timestamp string, event string, http_method string, http_route string, http_status_code int,
    duration_ms double
"""
# Scrapes of /metrics are monitoring traffic, so they don't count as requests.
_STATUS_SQL = """
    CASE
        WHEN NOT is_object THEN 'rejected'
        WHEN (event IN ('api_request_completed', 'api_request_failed')) IS NOT TRUE
            OR http_route = '/metrics' THEN 'other'
        WHEN ts IS NOT NULL AND http_method IS NOT NULL AND http_route IS NOT NULL
            AND http_status_code IS NOT NULL AND duration_ms >= 0
            AND duration_ms < double('inf') THEN 'request'
        ELSE 'rejected'
    END
"""


def prefilter_lines(lines: DataFrame, keyword: str) -> DataFrame:
    """Filter to lines whose JSON values could contain ``keyword``, to reduce parsing cost.

    Lines with Unicode escapes are also kept, since that is the only other way JSON can encode
    letters, digits and underscores.
    """
    return lines.where(F.col("line").contains(keyword) | F.col("line").contains("\\u"))


def parse_lines(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Parse each log line and add its ``status`` ('request', 'other' or 'rejected').

    The parsed columns are ``REQUEST_COLUMNS`` plus the string fields in ``extra_fields``. They are
    only reliable when ``status`` is 'request'.
    """
    schema = _LOG_SCHEMA + "".join(f", {name} string" for name in extra_fields)
    entries = (
        lines.withColumn("parsed", parse_object(F.col("line"), schema))
        .withColumn("entry", unwrap_parsed_object(F.col("parsed")))
        .selectExpr(*lines.columns, "entry IS NOT NULL AS is_object", "entry.*")
        .withColumn("ts", parse_iso_timestamp(F.col("timestamp")))
    )
    status_sql = f"{_STATUS_SQL} AS status"
    return entries.selectExpr(
        *lines.columns, status_sql, *REQUEST_COLUMNS, *extra_fields
    )


def parse_requests(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Extract the served requests from the log. ``ts`` is the request's end time."""
    parsed = parse_lines(lines, extra_fields).drop("line")
    return evaluate_once(parsed).where("status = 'request'").drop("status")
