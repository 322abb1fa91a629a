"""Time conversions used by the outputs (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
MS_PER_DAY = 86_400_000
# The years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def ts_from_millis(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP; NULL when out of range instead of failing."""
    in_range = ms.between(F.lit(FIRST_MS), F.lit(LAST_MS))
    return F.when(in_range, F.timestamp_millis(ms))


def iso_from_millis(ms: Column) -> Column:
    """Epoch milliseconds as ISO-8601 UTC text with millisecond precision."""
    return F.date_format(ts_from_millis(ms), ISO_MILLIS)


def iso_now() -> Column:
    """Wall-clock time of the query as ISO-8601 UTC text."""
    return F.date_format(F.current_timestamp(), ISO_MILLIS)


def utc_day_from_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, in any session zone; NULL when out of range."""
    in_range = ms.between(F.lit(FIRST_MS), F.lit(LAST_MS))
    return F.when(in_range, F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int")))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)
