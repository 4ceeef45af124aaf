"""Time range filtering for reports."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from arpent.functions.moments import as_utc, timestamp_ntz_literal


@dataclass(frozen=True)
class TimeRange:
    """Half-open interval ``[since, until)``. None means unbounded; naive datetimes are UTC."""

    since: datetime | None = None
    until: datetime | None = None

    def apply(self, rows: DataFrame, timestamp_col: str) -> DataFrame:
        """Filter rows to this range on ``timestamp_col``, a TIMESTAMP or a TIMESTAMP_NTZ in UTC."""

        def to_literal(bound: datetime) -> Column:
            is_ntz = isinstance(rows.schema[timestamp_col].dataType, TimestampNTZType)
            return (
                timestamp_ntz_literal(bound)
                if is_ntz
                else F.lit(as_utc(bound).replace(tzinfo=UTC))
            )

        if self.since:
            rows = rows.where(F.col(timestamp_col) >= to_literal(self.since))
        if self.until:
            rows = rows.where(F.col(timestamp_col) < to_literal(self.until))
        return rows


ALL_TIME = TimeRange()
