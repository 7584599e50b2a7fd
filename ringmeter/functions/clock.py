"""UTC clock arithmetic on whole microseconds, independent of the session's time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

RFC_3339_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def now() -> datetime:
    """The wall clock."""
    return datetime.now(UTC)


def to_micros(span: timedelta) -> int:
    """The length of ``span`` in microseconds."""
    return span // MICROSECOND


def ceil_datetime(moment: datetime, length: timedelta) -> datetime:
    """The first slot start at or after ``moment``."""
    return moment + (EPOCH - moment) % length


def midnight(day: date) -> datetime:
    """The start of a UTC day."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def from_micros(instant: int | None) -> datetime | None:
    """The time of a collected ``unix_micros``. A collected timestamp would be in the machine's own zone."""
    return None if instant is None else EPOCH + instant * MICROSECOND


def get_time_range(rows: DataFrame, column: str) -> tuple[datetime, datetime] | None:
    """The earliest and latest value of a timestamp column, or None without any. Runs a job."""
    earliest, latest = rows.selectExpr(
        f"unix_micros(min({column}))", f"unix_micros(max({column}))"
    ).first()
    return None if earliest is None else (from_micros(earliest), from_micros(latest))


def get_max_timestamp(rows: DataFrame, column: str) -> datetime | None:
    """The latest value of a timestamp column, to be used as a literal that scans can prune by."""
    bounds = get_time_range(rows, column)
    return bounds[1] if bounds else None


def integer_divide(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Exact integer division, truncated toward zero."""
    return call_function(
        "div", dividend, lit(divisor) if isinstance(divisor, int) else divisor
    )


def interval_index(time: Column | str, length: timedelta) -> Column:
    """The number of the slot holding ``time``, counting slots of ``length`` from the epoch."""
    instant = unix_micros(time)
    return integer_divide(instant - pmod(instant, to_micros(length)), to_micros(length))


def floor_to(time: Column | str, length: timedelta) -> Column:
    """The start of the slot holding ``time``."""
    instant = unix_micros(time)
    return timestamp_micros(instant - pmod(instant, to_micros(length)))


def ceil_to(time: Column | str, length: timedelta) -> Column:
    """The first slot start at or after ``time``."""
    instant = unix_micros(time)
    return timestamp_micros(instant + pmod(-instant, to_micros(length)))


def shift_timestamp(time: Column | str, span: timedelta) -> Column:
    """``time`` moved by exactly ``span``; a day is 24 hours in every zone."""
    return timestamp_micros(unix_micros(time) + to_micros(span))


def timestamp_sequence(
    first: Column | str, last: Column | str, step: timedelta
) -> Column:
    """The array of times from ``first`` up to ``last``, ``step`` apart; null if there are none."""
    if step >= DAY:
        raise ValueError("a step of a day or more would follow the session's time zone")
    return when(
        unix_micros(first) <= unix_micros(last), sequence(first, last, lit(step))
    )


def utc_day(time: Column | str) -> Column:
    """The UTC date of ``time``."""
    return date_from_unix_date(interval_index(time, DAY).cast("int"))


def utc_hour_of_day(time: Column | str) -> Column:
    """The UTC hour of ``time``, 0 to 23."""
    return pmod(interval_index(time, HOUR), 24)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, with fractions."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def format_rfc3339(time: Column | str) -> Column:
    """``time`` as RFC 3339 text in UTC, to the microsecond."""
    # Unlike date_format, to_csv can be told which zone to write in.
    return to_csv(struct(time), RFC_3339_OPTIONS)
