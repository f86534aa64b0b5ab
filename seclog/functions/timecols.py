"""Time arithmetic on microseconds since the epoch, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_UNITS = {
    "microsecond": 1, "microseconds": 1,
    "second": SECOND_US, "seconds": SECOND_US,
    "minute": MINUTE_US, "minutes": MINUTE_US,
    "hour": HOUR_US, "hours": HOUR_US,
    "day": DAY_US, "days": DAY_US,
}


def duration_us(text: str | int) -> int:
    """'10 minutes' -> 600000000. Integers are taken as microseconds already."""
    if isinstance(text, int):
        return text
    amount, unit = text.split()
    return int(float(amount) * _UNITS[unit.lower()])


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c) -> Column:
    return F.unix_micros(col_of(c))


def floor_time(c, step_us: int) -> Column:
    m = micros(c)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_us)))


def utc_day(c) -> Column:
    """UTC calendar day of a timestamp."""
    m = micros(c)
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))


def in_utc_days(c, first, last) -> Column:
    """Whether a timestamp falls on the UTC days ``first`` to ``last``, as a range the scan can use."""
    import datetime as dt
    return (col_of(c) >= F.lit(as_utc(first))) & (col_of(c) < F.lit(as_utc(last) + dt.timedelta(days=1)))


def utc_hour(c) -> Column:
    return floor_time(c, HOUR_US)


def utc_minute(c) -> Column:
    return floor_time(c, MINUTE_US)


def iso_millis(c) -> Column:
    """UTC text 'yyyy-MM-ddTHH:mm:ss.SSSZ', milliseconds truncated."""
    m = micros(c)
    ms_of_day = (F.pmod(m, F.lit(DAY_US)) / F.lit(1000)).cast("long")
    return F.when(
        m.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%03dZ",
            F.date_format(utc_day(c), "yyyy-MM-dd"),
            (ms_of_day / F.lit(3_600_000)).cast("int"),
            F.pmod((ms_of_day / F.lit(60_000)).cast("int"), F.lit(60)),
            F.pmod((ms_of_day / F.lit(1000)).cast("int"), F.lit(60)),
            F.pmod(ms_of_day, F.lit(1000)).cast("int"),
        ),
    )


def seconds_between(later, earlier) -> Column:
    """later - earlier in seconds, fractions kept."""
    return (micros(later) - micros(earlier)) / F.lit(float(SECOND_US))


def as_utc(value):
    """An aware UTC datetime from ISO text (UTC unless it names an offset), a date (UTC
    midnight) or a datetime. A naive datetime is local time, as PySpark returns them."""
    import datetime as dt
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def floor_datetime(value, step_us: int):
    import datetime as dt
    v = as_utc(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    us = (v - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=(us // step_us) * step_us)


def ceil_datetime(value, step_us: int):
    import datetime as dt
    v = as_utc(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    us = (v - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=-(-us // step_us) * step_us)
