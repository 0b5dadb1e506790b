"""UTC time arithmetic on epoch microseconds, independent of the session and host time zones."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations are expressed in microseconds throughout this library.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Regex fragments for an ISO-8601 timestamp in extended format.
_DATE = r"\A\d{4}-\d\d-\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# A timestamp with seconds, optional separators and either a period or a comma before the fraction.
_ANY_FORMAT = r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d):?(\d\d)(?:[.,](\d+))?"


def format_interval(length: int) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    seconds, remainder = divmod(length, SECOND)
    return f"{length} microseconds" if remainder else f"{seconds} seconds"


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_lit(dt: datetime) -> Column:
    """Build a timestamp literal, treating naive datetimes as UTC. `lit` would use the host time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(time: Column | str, length: int) -> Column:
    """Return the index of the epoch-aligned period of `length` microseconds that contains `time`."""
    return floor_div(F.unix_micros(time), length)


def period_start(index: Column, length: int) -> Column:
    """Return the start timestamp of the period at `index`."""
    return F.timestamp_micros(index.cast("long") * length)


def floor_time(time: Column | str, length: int) -> Column:
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(length)))


def shift_time(time: Column | str, length: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + length)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def is_on_date(time: str, day: date) -> Column:
    """Check whether `time` falls on a UTC date, using a range filter to allow predicate pushdown."""
    midnight = datetime(day.year, day.month, day.day)
    return (F.col(time) >= timestamp_lit(midnight)) & (
        F.col(time) < timestamp_lit(midnight + timedelta(days=1))
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because a plain cast also accepts "2025" and resolves "10:30" against
    the current date, so a replay would produce different rows than the original run.
    """
    with_seconds = F.overlay(text, F.lit(":00"), len("2025-01-31T08:00") + 1, 0)
    extended = F.regexp_replace(text, _ANY_FORMAT, r"$1-$2-$3T$4:$5:$6.$7\0")
    normalized = (
        F.when(
            text.rlike(rf"{_DATE}{_MINUTES}{_SECONDS}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE}{_MINUTES}{_SECONDS}{_ZONE}\z"), text)
        .when(text.rlike(rf"{_DATE}{_MINUTES}\z"), F.concat(with_seconds, F.lit("Z")))
        .when(text.rlike(rf"{_DATE}{_MINUTES}{_ZONE}\z"), with_seconds)
        .when(text.rlike(rf"{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"{_ANY_FORMAT}\z"), F.concat(extended, F.lit("Z")))
        .when(text.rlike(rf"{_ANY_FORMAT}{_ZONE}\z"), extended)
    )
    return normalized.try_cast("timestamp")


def format_timestamp(time: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. 2025-01-31T08:00:00.250000, omitting the zone and any zero fraction."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    wall_clock = F.timestamp_add("SECOND", period_index(time, SECOND), epoch).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(time), F.lit(SECOND))
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.replace(wall_clock, F.lit(" "), F.lit("T")),
        F.when(micros > 0, fraction).otherwise(""),
    )
