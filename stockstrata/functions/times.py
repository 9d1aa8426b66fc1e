"""Column expressions for UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts
values that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a timezone-aware timestamp, such as a file's modification time, to a UTC ``timestamp_ntz``."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp}) * INTERVAL 1 MICROSECOND"
    )


def parse_iso_time(text: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds and ``Z``, returning null if invalid."""
    pattern = rf"^{DATE_PATTERN}T{TIME_PATTERN}(\.\d+)?Z?\z"
    return expr(
        f"IF({text} RLIKE r'{pattern}', try_cast({text} AS timestamp_ntz), NULL)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return expr(f"CAST({end} - {start} AS decimal(18, 6))")


def hours_between(start: str, end: str) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def hour_start(timestamp: str) -> Column:
    return expr(
        f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )


def format_seconds(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return expr(f"substring_index(string({timestamp}), '.', 1)")
