"""Column expressions for UTC date arithmetic on epoch seconds and for YYYYMMDD run dates."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    timestamp_seconds,
    trunc,
    try_to_date,
    unix_date,
    unix_micros,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
# The first second of year 1 and the last second of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def valid_epoch_or_null(seconds: Column) -> Column:
    """Return the epoch seconds, or null if outside years 1 to 9999 (e.g. values sent in milliseconds)."""
    return when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / DAY_SECONDS).cast("int"))


def event_time_columns() -> dict[str, Column]:
    """Derive ``event_ts``, ``event_date`` and ``event_hour`` from ``unix_timestamp``, for use in ``withColumns``."""
    seconds = col("unix_timestamp")
    return {
        "event_ts": timestamp_seconds(seconds),
        "event_date": utc_date(seconds),
        "event_hour": (pmod(seconds, DAY_SECONDS) / HOUR_SECONDS).cast("int"),
    }


def timestamp_at_hour(date: Column, hours: Column | int) -> Column:
    """Return the timestamp ``hours`` after midnight UTC on the given date."""
    return timestamp_seconds(
        unix_date(date).cast("long") * DAY_SECONDS + hours * HOUR_SECONDS
    )


def delay_seconds(timestamp: Column, start: Column) -> Column:
    """Return the whole seconds from ``start`` to ``timestamp``, clamping negatives to 0 and propagating nulls."""
    elapsed = floor((unix_micros(timestamp) - unix_micros(start)) / 1_000_000)
    return when(elapsed < 0, 0).otherwise(elapsed)


def period_start(date: Column, grain: str) -> Column:
    """Truncate a date to the start of its ``day``, ``week`` (Monday) or ``month``."""
    return date if grain == "day" else trunc(date, grain)


def parse_run_date(text: Column) -> Column:
    """Parse a YYYYMMDD string, returning null for malformed input or invalid dates."""
    return when(text.rlike(r"^(?!0000)[0-9]{8}\z"), try_to_date(text, "yyyyMMdd"))


def format_run_date(date: Column) -> Column:
    """Format a date as YYYYMMDD."""
    return replace(date.cast("string"), lit("-"), lit(""))


def aggregate_run_date(
    agg_func: Callable[[Column], Column], column_name: str = "_run_date"
) -> Column:
    """Aggregate run dates with ``F.min`` or ``F.max``, casting to int because strings force a sort-based aggregate."""
    return lpad(agg_func(col(column_name).cast("int")).cast("string"), 8, "0")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, returning null for any other input."""
    pattern = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
    with_seconds = regexp_replace(text, r"(?<=T\d\d:\d\d)(?!:)", ":00")
    return when(text.rlike(pattern), with_seconds.try_cast("timestamp_ltz"))
