"""Instants, day buckets and the date formats of the statistics API.

All expressions here are independent of the session time zone: dates are
computed from epoch microseconds and parsed text always carries its own
offset, so a job gives the same buckets wherever it runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
LOOKBACK_DAYS = 30

# Run times in export records: yyyy-MM-dd HH:mm:ss, read as UTC.
RUN_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# HAR entry starts: ISO date-time, 0 to 3 fraction digits, then +HH:MM, -HH:MM or Z.
ENTRY_START_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$"
ENTRY_START_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
# Lookup bounds: yyyy-MM-dd HH:mm:ss followed by a four-digit offset such as +0600.
MIN_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{4}$"
MIN_DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ssZ"
# Message of a rejected lookup bound; %s is the text as given.
INVALID_MIN_DATETIME_MESSAGE = (
    "Invalid minTestresultDatetimeRun format. You provided '%s', "
    "use yyyy-MM-dd HH:mm:ssZ (e.g. 2016-01-02 03:04:05+0600)")
# A lookup without a lower bound starts at the epoch.
DEFAULT_MIN_DATETIME = "1970-01-01 00:00:00+0000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock text or an aware datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """DATE of an instant in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_bucket(ts: Column | str) -> Column:
    """yyyy-MM-dd of an instant in UTC: the statistics table's day bucket."""
    return utc_date(ts).cast("string")


def format_utc(ts: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss+0000 in UTC, fractions of a second dropped."""
    seconds = F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))
    of_day = F.pmod(seconds, F.lit(86_400))
    return F.when(
        _col(ts).isNotNull(),
        F.format_string("%s %02d:%02d:%02d+0000", day_bucket(ts),
                        (of_day / 3600).cast("int"), ((of_day % 3600) / 60).cast("int"),
                        (of_day % 60).cast("int")))


def parse_run_datetime(text: Column | str) -> Column:
    """An export record's run time, strict yyyy-MM-dd HH:mm:ss in UTC; null if invalid."""
    text = _col(text)
    return F.when(
        text.rlike(RUN_DATETIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(MIN_DATETIME_FORMAT)))


def parse_entry_start_millis(text: Column | str) -> Column:
    """Epoch milliseconds of a HAR entry start; null when absent or malformed."""
    text = _col(text)
    return F.when(
        text.rlike(ENTRY_START_PATTERN),
        F.unix_millis(F.try_to_timestamp(text, F.lit(ENTRY_START_FORMAT))))


def parse_min_datetime(text: Column | str) -> Column:
    """A lookup's lower bound; null means invalid (a null input means the epoch)."""
    text = F.coalesce(_col(text), F.lit(DEFAULT_MIN_DATETIME))
    return F.when(
        text.rlike(MIN_DATETIME_PATTERN),
        F.try_to_timestamp(text, F.lit(MIN_DATETIME_FORMAT)))


def min_datetime_error(text: Column | str) -> Column:
    """The error message for a lookup bound, or null when it is valid."""
    return F.when(parse_min_datetime(text).isNull(),
                  F.format_string(INVALID_MIN_DATETIME_MESSAGE, _col(text)))


def minus_days(ts: Column, days: int) -> Column:
    """An instant ``days`` whole days (of 86,400 s) earlier."""
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(days * MICROS_PER_DAY))


def clamp_lookback(since: Column, now: Column, days: int = LOOKBACK_DAYS) -> Column:
    """Raise ``since`` to ``now - days``; null stays null (an invalid bound)."""
    return F.when(since.isNotNull(), F.greatest(since, minus_days(now, days)))


def day_buckets_between(first_bucket: Column, last_bucket: Column) -> Column:
    """Every yyyy-MM-dd from first to last inclusive, newest first; empty if first > last."""
    first, last = F.to_date(first_bucket), F.to_date(last_bucket)
    return F.when(
        first <= last,
        F.transform(F.reverse(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))),
                    lambda d: d.cast("string"))
    ).otherwise(F.array().cast("array<string>"))
