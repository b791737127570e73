"""Numeric parsing and HTTP status code classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
)


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with optional sign and whitespace as a 32-bit integer; null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def coerce_numeric(text: Column) -> Column:
    """Parse a finite decimal with optional exponent as a double; null for ``NaN``, ``95ms``, etc."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def status_code() -> Column:
    """Parse the ``response`` column as an integer; null if invalid."""
    return parse_int(F.col("response"))


def is_error(min_status: int = 400) -> Column:
    """Return whether the status is at least ``min_status``; false if unparseable, never null."""
    return F.coalesce(status_code() >= min_status, F.lit(False))


def is_server_error() -> Column:
    """Return whether the status is in the range 500-599; never null."""
    return _has_status("5[0-9][0-9]")


def is_success() -> Column:
    """Return whether the status is in the range 200-399; never null."""
    return _has_status("[23][0-9][0-9]")


def _has_status(pattern: str) -> Column:
    # Use one regex match per row; a range check on `status_code` would parse once per bound.
    return F.coalesce(
        F.col("response").rlike(rf"\A\s*\+?0*{pattern}\s*\z"), F.lit(False)
    )
