"""Time arithmetic in UTC, aligned to the epoch and independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_micros(seconds: float) -> int:
    return round(seconds * 1_000_000)


def floor_to(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def ceil_to(number: Column, step: int) -> Column:
    """Round ``number`` up to a multiple of ``step``."""
    return number + pmod(-number, lit(step))


def floor_time(timestamp: Column | str, seconds: float) -> Column:
    return timestamp_micros(floor_to(unix_micros(timestamp), to_micros(seconds)))


def ceil_time(timestamp: Column | str, seconds: float) -> Column:
    return timestamp_micros(ceil_to(unix_micros(timestamp), to_micros(seconds)))


def shift(timestamp: Column | str, seconds: float) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6


def time_steps(first: Column | str, last: Column | str, seconds: float) -> Column:
    """Return an array of timestamps from ``first`` to ``last`` inclusive, spaced ``seconds`` apart.

    An empty range returns null, which explodes to no rows.
    """
    start = unix_micros(first)
    stop = unix_micros(last)
    return when(
        start <= stop,
        transform(sequence(start, stop, lit(to_micros(seconds))), timestamp_micros),
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY))


def parse_iso_time(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp, defaulting to UTC. Return null for anything else, including date-only text."""
    zoned_text = when(text.rlike(_DATE_TIME + _ZONE + r"\z"), text).when(
        text.rlike(_DATE_TIME + r"\z"), concat(text, lit("Z"))
    )
    return zoned_text.try_cast("timestamp_ltz")
