"""Date and time arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` are deliberately avoided: they convert via
the session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d"
    rf"(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
)


def parse_event_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]`` to UTC, or return null if invalid.

    Timestamps without an offset are assumed to be UTC. Fractional seconds are truncated.
    """
    text = _to_column(text)
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.substring(text, -6, 6)
    has_offset = F.substring(offset, 1, 1).isin("+", "-")
    utc_time = F.when(
        has_offset, local_time - offset.try_cast("interval hour to minute")
    ).otherwise(local_time)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc_time)


def event_day(time: Column | str = "created_at") -> Column:
    """Return the date of a timestamp."""
    return _to_column(time).cast("date")


def event_month(time: Column | str = "created_at") -> Column:
    """Return the month of a timestamp or date as a YYYYMM integer, e.g. 202402."""
    return F.year(time) * 100 + F.month(time)


def previous_month(month: Column | str) -> Column:
    """Return the previous YYYYMM month, e.g. 202312 for 202401."""
    month = _to_column(month)
    return F.when(month % 100 == 1, month - 100 + 11).otherwise(month - 1)


def week_start(time: Column | str = "created_at") -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(event_day(time), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("long")


def time_slot(time: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's epoch-aligned tumbling window of length ``seconds``."""
    return F.floor(seconds_between(F.expr(_EPOCH), time) / seconds)


def slot_start(slot: Column | str, seconds: int) -> Column:
    """Return the start timestamp of a ``time_slot`` window."""
    return F.expr(_EPOCH) + _to_column(slot) * F.expr(f"INTERVAL {seconds:d} SECONDS")


def hour_start(time: Column | str = "created_at") -> Column:
    """Truncate a timestamp to the hour."""
    return slot_start(time_slot(time, HOUR_SECONDS), HOUR_SECONDS)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
