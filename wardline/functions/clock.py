"""Date and time helpers that do not depend on the session time zone."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(_DAY_SECONDS)) / 3600).cast(
        "int"
    )


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the date of a timestamp in ``zone``, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _to_utc_ntz(timestamp)).cast(
        "date"
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, truncating fractional seconds."""
    return F.substring_index(_to_utc_ntz(timestamp).cast("string"), ".", 1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds. Subtracting timestamps would use wall-clock time in the session time zone."""
    return F.unix_micros(end) - F.unix_micros(start)


def in_half_open_range(
    value: Column, since: datetime | None, until: datetime | None
) -> Column:
    """Check whether ``since <= value < until``. ``None`` leaves that side unbounded."""
    meets_lower_bound = F.lit(True) if since is None else value >= F.lit(since)
    return (
        meets_lower_bound
        if until is None
        else meets_lower_bound & (value < F.lit(until))
    )


def in_date_range(
    column: str, first_day: date | None, last_day: date | None, zone: str = "UTC"
) -> Column:
    """Check whether a timestamp column falls within an inclusive date range in ``zone``.

    The predicate compares timestamps directly, which allows data skipping during scans.
    """
    since = first_day and datetime.combine(first_day, time(), ZoneInfo(zone))
    until = last_day and datetime.combine(
        last_day + timedelta(days=1), time(), ZoneInfo(zone)
    )
    return in_half_open_range(F.col(column), since, until)


def _to_utc_ntz(timestamp: Column | str) -> Column:
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
