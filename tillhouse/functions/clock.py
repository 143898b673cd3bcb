"""UTC time arithmetic on epoch numbers, so that no result depends on the session's time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_millis,
    to_csv,
    trunc,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The first and last millisecond of years 1 to 9999. Anything outside is a broken clock, not a time.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999

# SQL text rather than columns, because the staging view is stored in the catalog as text.
HAS_VALID_TIME_SQL = f"event_ts >= {EARLIEST_MS} AND event_ts <= {LATEST_MS}"
EVENT_TIME_SQL = f"CASE WHEN {HAS_VALID_TIME_SQL} THEN timestamp_millis(event_ts) END"
EVENT_DATE_SQL = f"CASE WHEN {HAS_VALID_TIME_SQL} THEN date_add(DATE '0001-01-01', int((event_ts - {EARLIEST_MS}) div {DAY_MS})) END"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def has_valid_time() -> Column:
    """Whether `event_ts` is a usable time; null where it is null."""
    return expr(HAS_VALID_TIME_SQL)


def event_time() -> Column:
    """`event_ts` as an instant, or null if it is not a usable time."""
    return expr(EVENT_TIME_SQL)


def event_date() -> Column:
    """The UTC date of `event_ts`, or null if it is not a usable time."""
    return expr(EVENT_DATE_SQL)


def _since_epoch(moment: datetime) -> timedelta:
    return (moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)) - _EPOCH


def epoch_ms(moment: datetime) -> int:
    """`moment` in epoch milliseconds. A value without a zone is taken as UTC."""
    return _since_epoch(moment) // timedelta(milliseconds=1)


def instant(moment: datetime) -> Column:
    """`moment` as a timestamp literal. A value without a zone is taken as UTC."""
    return timestamp_micros(lit(_since_epoch(moment) // timedelta(microseconds=1)))


def floor_div(number: Column, divisor: int) -> Column:
    """Exact integer division towards negative infinity, which keeps times before 1970 in their own period."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def utc_date(millis: Column) -> Column:
    """The UTC date of epoch milliseconds."""
    return date_from_unix_date(floor_div(millis, DAY_MS).cast("int"))


def hour_start(millis: Column) -> Column:
    """The instant at which the UTC hour of epoch milliseconds starts."""
    return timestamp_millis(millis - pmod(millis, lit(HOUR_MS)))


def week_start(date: Column) -> Column:
    """The Monday of a date's week."""
    return trunc(date, "week")


def format_utc_timestamp(moment: Column) -> Column:
    """An instant written in UTC with six decimals, as in ``2024-03-11 00:00:00.000000``."""
    return to_csv(
        struct(moment),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
