"""Time expressions based on epoch values, so results are UTC in any session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The range of epoch milliseconds that falls in years 1 to 9999 after truncation to seconds.
MIN_VALID_EPOCH_MILLIS = -62_135_596_800_999
MAX_VALID_EPOCH_MILLIS = 253_402_300_799_999
# A timestamp outside this range indicates an unset clock or a unit other than milliseconds.
PLAUSIBLE_TIME_RANGE = (
    datetime(2020, 1, 1, tzinfo=UTC),
    datetime(2040, 1, 1, tzinfo=UTC),
)


def to_seconds(span: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return span // timedelta(seconds=1)


def to_millis(span: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return span // timedelta(milliseconds=1)


def to_micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // timedelta(microseconds=1)


def interval(span: timedelta) -> str:
    """Format a duration as a Spark interval string for windows, watermarks and triggers."""
    return f"{to_millis(span)} milliseconds"


def is_valid_time(epoch_millis: str = "timestamp") -> Column:
    """Check that the year is 1 to 9999. Micro- or nanosecond timestamps are far out of range."""
    return F.col(epoch_millis).between(MIN_VALID_EPOCH_MILLIS, MAX_VALID_EPOCH_MILLIS)


def to_epoch_seconds(epoch_millis: str = "timestamp") -> Column:
    """Convert epoch milliseconds to seconds, truncating toward zero."""
    return F.call_function("div", F.col(epoch_millis), F.lit(1000))


def event_time(epoch_millis: str = "timestamp") -> Column:
    """Convert epoch milliseconds to a second-precision timestamp; null outside years 1 to 9999."""
    return F.when(
        is_valid_time(epoch_millis), F.timestamp_seconds(to_epoch_seconds(epoch_millis))
    )


def floor_to(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def floor_time(time_col: Column | str, size: timedelta) -> Column:
    """Round ``time_col`` down to the start of its epoch-aligned period of length ``size``."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(time_col), to_seconds(size)))


def shift_time(time_col: Column | str, span: timedelta) -> Column:
    """Truncate ``time_col`` to whole seconds and add ``span``."""
    return F.timestamp_seconds(F.unix_seconds(time_col) + to_seconds(span))


def period_number(time_col: Column | str, size: timedelta) -> Column:
    """Return the number of whole periods of length ``size`` from the epoch to ``time_col``."""
    return F.floor(F.unix_seconds(time_col) / to_seconds(size))


def utc_date(time_col: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_number(time_col, DAY).cast("int"))


def utc_hour(time_col: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(period_number(time_col, HOUR), F.lit(24)).cast("int")


def explode_calendar_periods(time_col: Column | str) -> Column:
    """Explode ``time_col`` into hour, day and month rows with ``grain`` and ``period_start``."""
    first_of_month = F.unix_date(F.trunc(utc_date(time_col), "month")).cast("bigint")
    period_starts = {
        "hour": floor_time(time_col, HOUR),
        "day": floor_time(time_col, DAY),
        "month": F.timestamp_seconds(first_of_month * to_seconds(DAY)),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return F.inline(F.array(*periods))
