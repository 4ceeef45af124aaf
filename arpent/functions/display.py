"""French-locale display formatting. Rounding is half-even, and nulls are shown as a dash."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_VALUE = "—"


def _format_with_unit(text: Column, unit: str = "") -> Column:
    return F.coalesce(F.concat(text, F.lit(unit)), F.lit(NO_VALUE))


def format_integer(number: Column | str, unit: str = "") -> Column:
    """Format a number as an integer, e.g. ``550000.4`` as ``550 000``."""
    return _format_with_unit(
        F.translate(F.format_number(F.bround(number), 0), ",", " "), unit
    )


def format_euros(amount: Column | str) -> Column:
    """Format an amount in whole euros, e.g. ``550000.4`` as ``550 000 €``."""
    return format_integer(amount, " €")


def format_one_decimal(number: Column | str, unit: str = "") -> Column:
    """Format a number to one decimal place, e.g. ``54.46`` as ``54,5``."""
    digits = F.bround(number, 1).cast("decimal(38, 1)").cast("string")
    return _format_with_unit(F.translate(digits, ".", ","), unit)


def format_date(value: Column | str) -> Column:
    """Format a date or timestamp as dd/MM/yyyy, e.g. ``31/12/2025``."""
    return _format_with_unit(F.date_format(F.to_date(value), "dd/MM/yyyy"))
