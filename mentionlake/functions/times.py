"""Date and time helpers for TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    expr,
    isnotnull,
    lit,
    make_dt_interval,
    raise_error,
    regexp_extract,
    timestamp_micros,
    to_date,
    unix_micros,
    weekday,
    when,
    zeroifnull,
)

_EPOCH = datetime(1970, 1, 1)

# Epoch seconds at the start of the years 1 and 10000.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800

# An ISO 8601 date, or a datetime with optional fractional seconds and UTC offset.
_ISO = r"\A(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)?\z"
_ISO_WITHOUT_OFFSET = r"\A.{10}(T[\d:.]+)?"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def moment(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A timezone-aware `value` is converted to UTC first."""
    if value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_of(timestamp: Column | str) -> Column:
    return to_date(timestamp)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    day = day_of(timestamp)
    return date_sub(day, weekday(day))


def date_range(start_date: date, end_date: date) -> Column:
    """Return an array of dates from `start_date` to `end_date`, inclusive."""
    return expr(f"sequence(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)")


def date_spine(as_of: datetime, days: int = 7) -> Column:
    """Return an ascending array of `days` consecutive dates ending on the date of `as_of`."""
    return date_range(as_of.date() - timedelta(days=days - 1), as_of.date())


def window_bounds(as_of: datetime, hours: int) -> tuple[datetime, datetime]:
    """Return the start and end of the trailing window of `hours` ending at `as_of`."""
    return as_of - timedelta(hours=hours), as_of


def interval_to_seconds(interval: Column) -> Column:
    """Convert a day-time interval to exact decimal seconds with microsecond precision."""
    return interval.cast("decimal(18,6)")


def time_bucket(timestamp: str, bucket_size: timedelta) -> Column:
    """Return the index of the bucket containing the timestamp. `bucket_size` is truncated to whole seconds."""
    elapsed_seconds = f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01' AS BIGINT)"
    return expr(f"{elapsed_seconds} DIV {int(bucket_size.total_seconds())}")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, preserving fractional seconds; null outside the years 1 to 9999."""
    decimal_seconds = seconds.try_cast("decimal(18,6)")
    in_range = (decimal_seconds >= _MIN_EPOCH_SECONDS) & (
        decimal_seconds < _MAX_EPOCH_SECONDS_EXCLUSIVE
    )
    return when(in_range, moment(_EPOCH) + make_dt_interval(secs=decimal_seconds))


def parse_published(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, or return null if invalid. Any UTC offset is ignored, not applied."""
    local_part = regexp_extract(text, _ISO_WITHOUT_OFFSET, 0)
    return when(text.rlike(_ISO), local_part.try_cast("timestamp_ntz"))


def to_instant(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to TIMESTAMP_LTZ, which watermarks require."""
    micros = interval_to_seconds(col(timestamp_col) - moment(_EPOCH)) * 1_000_000
    return timestamp_micros(micros.cast("bigint"))


def from_instant(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_LTZ to TIMESTAMP_NTZ in UTC. This is the inverse of `to_instant`."""
    return from_epoch(unix_micros(timestamp_col).cast("decimal(19,0)") / 1_000_000)


def parse_interval(col_name: str) -> Column:
    """Parse strings such as `24:00:00` or `1 day 02:30:00` as intervals. Other formats raise an error."""
    pattern = r"\A(?=.)(?:(\d+) days? ?)?(?:(\d+):(\d\d):(\d\d(?:\.\d{1,6})?))?\z"
    parts = (
        zeroifnull(regexp_extract(col_name, pattern, n).try_cast("decimal(18,6)"))
        for n in (1, 2, 3, 4)
    )
    parse_error = raise_error(
        concat(lit("not an interval of days and hours: "), col_name)
    )
    return when(col(col_name).rlike(pattern), make_dt_interval(*parts)).when(
        isnotnull(col_name), parse_error
    )
