"""Timestamp parsing, arithmetic and bucketing with microsecond precision."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\d[T ]{_TIME_PATTERN}(\.\d{{1,6}})?"
# Epoch millisecond bounds for the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_time_text(text: Column) -> Column:
    """Parse timestamps like `2026-03-05T10:00:00.5+01`, `2026/03/05 10:00:00` or `05 Mar 2026 10:00:00`.

    The time zone defaults to UTC. Unsupported formats and invalid dates return null.
    """
    utc_text = F.concat(text, F.lit("Z"))
    return (
        F.when(
            text.rlike(_ISO_TIMESTAMP_PATTERN + r"(Z|[+-]\d\d(:\d\d)?)\z"),
            text.try_cast("timestamp"),
        )
        .when(
            text.rlike(_ISO_TIMESTAMP_PATTERN + r"\z"), utc_text.try_cast("timestamp")
        )
        .when(
            text.rlike(rf"^\d{{4}}/\d\d/\d\d {_TIME_PATTERN}\z"),
            F.try_to_timestamp(utc_text, F.lit("yyyy/MM/dd HH:mm:ssX")),
        )
        .when(
            text.rlike(rf"^\d\d [A-Za-z]{{3}} \d{{4}} {_TIME_PATTERN}\z"),
            F.try_to_timestamp(utc_text, F.lit("dd MMM yyyy HH:mm:ssX")),
        )
    )


def epoch_micros(timestamp: datetime) -> int:
    return (timestamp.astimezone(UTC) - EPOCH) // timedelta(microseconds=1)


def from_epoch_millis(value: Column) -> Column:
    """Convert integer epoch milliseconds to a timestamp, or null if invalid or out of range."""
    millis = value.try_cast("bigint")
    return F.when(millis.between(*_EPOCH_MILLIS_RANGE), F.timestamp_millis(millis))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional milliseconds from `start` to `end`. Clock skew can make this negative."""
    return F.try_subtract(F.unix_micros(end), F.unix_micros(start)) / 1000.0


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / float(MICROS_PER_SECOND)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of daylight saving transitions."""
    micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def bucket_start(
    timestamp: Column | str, seconds: int, origin: Column | None = None
) -> Column:
    """Floor `timestamp` to the start of its time bucket, aligned to `origin` (default: the epoch)."""
    micros = F.unix_micros(timestamp)
    offset = micros if origin is None else micros - F.unix_micros(origin)
    return F.timestamp_micros(
        micros - F.pmod(offset, F.lit(seconds * MICROS_PER_SECOND))
    )


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to milliseconds to match the precision of the Kafka feed."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )
