"""Strict parsers for numbers, dates and timestamps. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOT_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The canonical timestamp format, which Spark can cast directly.
_STRICT_ISO_TIMESTAMP = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z"
)
# All accepted formats: separators, seconds, fraction and offset are optional.
_LENIENT_ISO_TIMESTAMP = (
    r"^(?!0000)(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d++))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_dot_decimal(text: Column) -> Column:
    """Parse a finite dot-decimal number; a sign, an exponent and surrounding spaces are allowed.

    A plain cast would also accept ``NaN``, ``inf``, ``12d`` and hexadecimal numbers.
    """
    return F.when(text.rlike(_DOT_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to microsecond precision. The offset defaults to UTC."""
    seconds, fraction, offset = (
        F.regexp_extract(text, _LENIENT_ISO_TIMESTAMP, group) for group in (6, 7, 8)
    )
    normalized = F.concat(
        F.regexp_replace(text, _LENIENT_ISO_TIMESTAMP, "$1-$2-$3T$4:$5:"),
        F.concat_ws(".", F.lpad(seconds, 2, "0"), F.rpad(fraction, 6, "0")),
        F.when(offset == "", "Z").otherwise(offset),
    )
    parseable = F.when(text.rlike(_STRICT_ISO_TIMESTAMP), text).when(
        text.rlike(_LENIENT_ISO_TIMESTAMP), normalized
    )
    return parseable.try_cast("timestamp")
