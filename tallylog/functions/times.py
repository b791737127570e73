"""Column expressions for UTC ``TIMESTAMP_NTZ`` values.

These avoid ``date_trunc``, ``date_format`` and casts to ``TIMESTAMP``, which convert through the
session time zone and shift timestamps that fall in its daylight saving time gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylog.functions.numbers import floor_div

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?\z"
)


def duration(microseconds: Column | int) -> Column:
    """Convert microseconds to an interval for timestamp arithmetic and comparisons."""
    return F.expr("INTERVAL '0.000001' SECOND") * microseconds


def interval_seconds(interval: Column) -> Column:
    """Convert the interval between two timestamps to fractional seconds."""
    return interval.cast("decimal(19, 6)").cast("double")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return ((end - start).cast("decimal(19, 6)") * SECOND).cast("bigint")


def micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), time)


def from_micros(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + duration(microseconds)


def period_number(time: Column, period_micros: int) -> Column:
    """Return the number of whole periods since the Unix epoch; adjacent periods differ by one."""
    return floor_div(micros(time), period_micros)


def period_start(period_micros: int, time: str = "time") -> Column:
    """Return the start of the row's tumbling window, which is the fastest key to group by.

    Uses Spark's ``window``, which drops rows with a null timestamp and supports only one window
    duration per transformation.
    """
    return F.window(time, f"{period_micros} microseconds")["start"]


def floor_time(time: Column, period_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``period_micros``, preserving nulls."""
    return time - duration(F.pmod(micros(time), F.lit(period_micros)))


def floor_minute(time: Column) -> Column:
    """Truncate a timestamp to the minute, preserving nulls."""
    return time - F.make_dt_interval(secs=F.extract(F.lit("second"), time))


def minute_bucket(time: Column) -> Column:
    """Format a timestamp as the sortable minute bucket key ``yyyy-MM-dd-HH-mm``."""
    hour, minute = (
        F.lpad(extract(time).cast("string"), 2, "0") for extract in (F.hour, F.minute)
    )
    return F.concat(
        time.cast("date").cast("string"), F.lit("-"), hour, F.lit("-"), minute
    )


def utc_date(time: str = "time") -> Column:
    """Return the UTC date of a timestamp column."""
    return F.col(time).cast("date")


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, truncated to microseconds; null if invalid.

    Seconds are required, and a missing offset means UTC. Date-only and time-only values are
    rejected, whereas a plain cast would fill in the missing part, using today's date for the latter.
    """
    local_time = F.regexp_extract(text, _ISO_TIME_PATTERN, 1)
    offset = F.replace(F.substr(text, F.length(local_time) + 1), F.lit(":"), F.lit(""))
    hhmm = F.when(F.length(offset) == 5, offset.try_cast("int")).otherwise(0)
    offset_interval = F.make_dt_interval(
        hours=(hhmm / 100).cast("int"), mins=hhmm % 100
    )
    return local_time.try_cast("timestamp_ntz") - offset_interval


def format_time(time: Column) -> Column:
    """Format as ISO 8601 with a UTC offset and six fractional digits (none for whole seconds)."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(
        text.contains("."), F.rpad(text, len("yyyy-MM-ddTHH:mm:ss.ffffff"), "0")
    )
    return F.concat(padded.otherwise(text), F.lit("+00:00"))


def to_instant(time: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, as watermarks and connectors require."""
    return F.timestamp_micros(micros(time))


def from_instant(instant: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return from_micros(F.unix_micros(instant))


def as_utc(dt: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Build a UTC ``TIMESTAMP_NTZ`` literal for comparison with timestamp columns."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def current_bucket(as_of: datetime | None = None) -> str:
    """Return the minute bucket key for ``as_of``, which defaults to the current time."""
    return as_utc(as_of or datetime.now(UTC)).strftime("%Y-%m-%d-%H-%M")
