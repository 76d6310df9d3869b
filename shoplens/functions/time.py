"""Day and hour columns from epoch milliseconds and from order time text.

Log days and hours are computed arithmetically from the epoch value, so they
are UTC whatever the session time zone, and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# The first and last millisecond of years 1 to 9999, the days yyyy-MM-dd can name.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_date(ts_ms: Column | str) -> Column:
    """Whether epoch milliseconds fall into years 1 to 9999; false for NULL."""
    return F.coalesce(_col(ts_ms).between(FIRST_MS, LAST_MS), F.lit(False))


def _dated(ts_ms: Column | str) -> Column:
    return F.when(has_date(ts_ms), _col(ts_ms))


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar day of epoch milliseconds as yyyy-MM-dd text, NULL outside years 1 to 9999."""
    ms = _dated(ts_ms)
    days = ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_hour(ts_ms: Column | str) -> Column:
    """UTC hour of epoch milliseconds as two digits, NULL outside years 1 to 9999."""
    ms = _dated(ts_ms)
    hour = (F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def event_time(ts_ms: Column | str) -> Column:
    """The instant `ts_ms` milliseconds after the epoch, NULL outside years 1 to 9999."""
    return F.timestamp_millis(_dated(ts_ms))


def epoch_ms(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(_col(ts))


def with_log_time(logs, ts_col: str = "ts"):
    """Add event_time, log_date and log_hour derived from `ts`, replacing any supplied ones."""
    return (logs.withColumn("event_time", event_time(ts_col))
                .withColumn("log_date", utc_date(ts_col))
                .withColumn("log_hour", utc_hour(ts_col)))


def order_date(create_time: Column | str) -> Column:
    """Characters 1 to 10 of the creation time text: the day, no zone conversion."""
    return F.substring(_col(create_time), 1, 10)


def order_hour(create_time: Column | str) -> Column:
    """Characters 12 and 13 of the creation time text: the hour."""
    return F.substring(_col(create_time), 12, 2)


def text_time_ms(text: Column | str) -> Column:
    """Epoch milliseconds of a yyyy-MM-dd HH:mm:ss text read as UTC, NULL for any other text."""
    c = _col(text)
    day = F.unix_date(F.substring(c, 1, 10).try_cast("date")).cast("long")
    hour, minute, second = (F.substring(c, start, 2).try_cast("long") for start in (12, 15, 18))
    return F.when(c.rlike(TEXT_TIME),
                  day * MS_PER_DAY + hour * MS_PER_HOUR + minute * 60_000 + second * 1_000)


def previous_day(date: str | Column) -> Column:
    """The calendar day before a yyyy-MM-dd day, as text."""
    day = F.lit(date) if isinstance(date, str) else date
    return F.date_sub(F.to_date(day), 1).cast("string")
