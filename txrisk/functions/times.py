"""Event time and UTC calendar expressions, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from txrisk.functions.columns import ColumnOrName, as_column, reusable

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY
THIRTY_DAYS = 30 * DAY

# Maximum difference, in seconds, between arrival and event time before a row counts as late or clock-skewed.
ALLOWED_LATENESS = 600

# Strictly ``yyyy-MM-dd HH:mm:ss``. Spark's cast also accepts plain dates, fractional seconds and unpadded fields.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


@reusable
def parse_event_time(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as UTC. Return null for any other format or an invalid time."""
    text = as_column(text)
    # TIMESTAMP_NTZ arithmetic avoids a time zone lookup for every row.
    since_epoch = text.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    return when(
        text.rlike(_TIMESTAMP_PATTERN), timestamp_seconds(since_epoch.cast("bigint"))
    )


def epoch_seconds(instant: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down. Trailing window frames are defined over this value."""
    return unix_seconds(instant)


def lag_micros(arrival: ColumnOrName, event_time: ColumnOrName) -> Column:
    """Return the lag from event time to arrival in microseconds. Negative when the producer's clock is ahead."""
    return unix_micros(arrival) - unix_micros(event_time)


@reusable
def is_on_time(
    arrival: ColumnOrName, event_time: ColumnOrName, lateness: int = ALLOWED_LATENESS
) -> Column:
    """Check whether arrival and event time differ by at most ``lateness`` seconds in either direction."""
    return F.abs(lag_micros(arrival, event_time)) <= lateness * MICROS_PER_SECOND


@reusable
def period_number(second: ColumnOrName, length: Column | int) -> Column:
    """Return the index of the ``length``-second period containing ``second``, counted from the Unix epoch."""
    return floor(as_column(second) / length)


@reusable
def utc_hour(instant: ColumnOrName) -> Column:
    return timestamp_seconds(period_number(epoch_seconds(instant), HOUR) * HOUR)


@reusable
def utc_date(instant: ColumnOrName) -> Column:
    return date_from_unix_date(period_number(epoch_seconds(instant), DAY).cast("int"))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(instant), "month")
