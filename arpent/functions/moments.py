"""Timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def as_utc(moment: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC. Naive inputs are assumed to be UTC."""
    moment = moment or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a datetime as a UTC ``TIMESTAMP_NTZ`` literal, the type that the tables store."""
    return F.expr(f"TIMESTAMP_NTZ'{as_utc(moment).isoformat()}'")


def period_index_sql(timestamp_sql: str, seconds: int) -> str:
    """Build SQL for the number of whole periods between the Unix epoch and the timestamp."""
    micros = f"unix_micros({timestamp_sql})"
    period_micros = seconds * MICROS_PER_SECOND
    return f"(({micros} - pmod({micros}, {period_micros})) DIV {period_micros})"


def period_start_sql(timestamp_sql: str, seconds: int) -> str:
    """Build SQL that truncates the timestamp to its minute, hour or other UTC period."""
    return f"timestamp_seconds({period_index_sql(timestamp_sql, seconds)} * {seconds})"


def utc_date_sql(timestamp_sql: str) -> str:
    """Build SQL for the UTC date of the timestamp."""
    return (
        f"date_from_unix_date(CAST({period_index_sql(timestamp_sql, 86_400)} AS int))"
    )
