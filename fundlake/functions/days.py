"""Helpers for business dates (stored as yyyy-mm-dd strings) and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(date_str: Column) -> Column:
    """Parse a yyyy-mm-dd string as a date, returning null for any other input."""
    return F.when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_str.try_cast("date"),
    )


def compact_to_iso_date(compact_date: Column) -> Column:
    """Convert a yyyymmdd string to yyyy-mm-dd, returning null for invalid dates."""
    iso_date = F.concat_ws(
        "-",
        compact_date.substr(1, 4),
        compact_date.substr(5, 2),
        compact_date.substr(7, 2),
    )
    return F.when(F.length(compact_date) == 8, parse_iso_date(iso_date)).cast("string")


def iso_to_compact_date(iso_date: Column) -> Column:
    """Convert a yyyy-mm-dd string to yyyymmdd."""
    return F.translate(iso_date, "-", "")


def age_on(as_of_date: Column, birth_year: Column) -> Column:
    """Return the year of ``as_of_date`` minus ``birth_year``, or null if either is missing."""
    return F.try_subtract(F.year(parse_iso_date(as_of_date)), birth_year)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, or null if ``end`` is missing or before ``start``."""
    return F.when(end >= start, (F.unix_micros(end) - F.unix_micros(start)) / 1e6)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)
