"""Column expressions for wall-clock timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    floor,
    lit,
    make_date,
    make_dt_interval,
    regexp_substr,
    split,
    substring,
    to_date,
    try_make_timestamp_ntz,
    when,
)

from stackwarden.functions.text import matches

SECONDS_PER_DAY = 86_400

# Month abbreviations used in the web container's logs.
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

_YEAR = r"(?!0000)\d{4}"
_APPLICATION_TIME = rf"^{_YEAR}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
CONTAINER_TIME = rf"^(?:{'|'.join(_MONTHS)}) \d\d, {_YEAR} (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M(?= )"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Create a `date` literal, dropping any time component."""
    return make_date(lit(value.year), lit(value.month), lit(value.day))


def application_time(line: Column | str) -> Column:
    """The time that opens a line as '2025-01-05 10:11:12'; null unless it is exact and valid."""
    ts_text = substring(line, 1, 19)
    return when(matches(ts_text, _APPLICATION_TIME), ts_text.try_cast("timestamp_ntz"))


def container_time(line: Column | str) -> Column:
    """Strictly parse a leading timestamp like 'Jan 05, 2025 1:00:00 AM '; null if invalid."""
    parts = split(regexp_substr(line, lit(CONTAINER_TIME)), "[ ,:]+")
    day, year, hour, minute, second = (
        parts[index].cast("int") for index in range(1, 6)
    )
    month = array_position(lit(_MONTHS), parts[0]).cast("int")
    hour_of_day = hour % 12 + when(parts[6] == "PM", 12).otherwise(0)
    return try_make_timestamp_ntz(year, month, day, hour_of_day, minute, second)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def add_seconds(ts: Column, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return ts + make_dt_interval(secs=lit(seconds))


def epoch_seconds(ts: Column) -> Column:
    """Return the exact number of seconds since the Unix epoch as a decimal."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), ts)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `ts`."""
    return floor(floor(epoch_seconds(ts)).cast("bigint") / seconds)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=F.hour(ts))
