"""Calendar helpers. Times are UTC; jobs pin the session time zone to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display format of a post time, as the collector writes it.
DISPLAY_FORMAT = "EEE MMM dd HH:mm:ss '+0000' yyyy"
# Minute-precision format of the archive's date field.
ARCHIVE_FORMAT = "yyyy-MM-dd HH:mm"
# English month abbreviations in calendar order.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.pmod(F.unix_date(d) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def month_abbrev(d: Column) -> Column:
    m = F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS])
    return F.get(m, F.month(d) - 1)


def calendar_year(d: Column) -> Column:
    """Calendar (not week-based) year as four digits."""
    return F.lpad(F.year(d).cast("string"), 4, "0")


def display_date(ts: Column) -> Column:
    return F.date_format(ts, DISPLAY_FORMAT)


def archive_minute(ts: Column) -> Column:
    return F.date_format(ts, ARCHIVE_FORMAT)


def week_start(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.date_sub(d, iso_weekday(d) - 1)


def month_parts(d: Column) -> tuple[Column, Column, Column]:
    """(month abbreviation, four-digit calendar year, month number) of a date."""
    return month_abbrev(d), calendar_year(d), F.month(d)


def post_timestamps(epoch_seconds: Column) -> tuple[Column, Column]:
    """(timestamp, display date) of epoch seconds, in UTC."""
    ts = F.timestamp_seconds(epoch_seconds.try_cast("bigint"))
    return ts, display_date(ts)
