"""Strict ISO-8601 parsing and UTC formatting of timestamps, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional dot with one to six fraction digits, then Z.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_SECOND = 1_000_000


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("bigint")


def parse_iso_utc(text: Column) -> Column:
    """The UTC instant of an exact ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z`` text, else null.

    Impossible dates and times (month 13, February 30, hour 24) are null; nothing raises. The
    instant is computed from the calendar day and the time of day in microseconds, so no session
    time zone takes part (a pattern parser would shift wall times inside the session zone's
    daylight-saving gap).
    """
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hour, minute, second = _digits(text, 12, 2), _digits(text, 15, 2), _digits(text, 18, 2)
    fraction = F.regexp_extract(text, r"\.(\d{1,6})Z$", 1)
    fraction_micros = F.when(fraction == "", F.lit(0)).otherwise(F.rpad(fraction, 6, "0").try_cast("bigint"))
    valid = text.rlike(ISO_UTC_PATTERN) & day.isNotNull() & (hour < 24) & (minute < 60) & (second < 60)
    micros = (
        F.unix_date(day).cast("bigint") * _MICROS_PER_DAY
        + hour * _MICROS_PER_HOUR
        + minute * _MICROS_PER_MINUTE
        + second * _MICROS_PER_SECOND
        + fraction_micros
    )
    return F.when(valid, F.timestamp_micros(micros))


def parse_iso_date(text: Column) -> Column:
    """The date of an exact ``yyyy-MM-dd`` text naming a real day, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _utc_day_and_micros(ts: Column) -> tuple[Column, Column]:
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    # Whole days divide evenly; rounding takes off what the division of large doubles adds.
    return F.round((micros - of_day) / F.lit(_MICROS_PER_DAY)).cast("bigint"), of_day


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days, _ = _utc_day_and_micros(ts)
    return F.date_from_unix_date(days.cast("int"))


def format_iso_utc_micros(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` in UTC, whatever the session time zone."""
    days, of_day = _utc_day_and_micros(ts)

    def two(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    hour = F.floor(of_day / F.lit(_MICROS_PER_HOUR))
    minute = F.floor((of_day % _MICROS_PER_HOUR) / F.lit(_MICROS_PER_MINUTE))
    second = F.floor((of_day % _MICROS_PER_MINUTE) / F.lit(_MICROS_PER_SECOND))
    fraction = F.lpad((of_day % _MICROS_PER_SECOND).cast("string"), 6, "0")
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"),
            F.lit("T"), two(hour), F.lit(":"), two(minute), F.lit(":"), two(second),
            F.lit("."), fraction, F.lit("Z"),
        ),
    )
