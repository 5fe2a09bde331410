"""Date and time rules.  Nothing here depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# year/month/day hour:minute with one- or two-digit month, day, hour, minute
_BOOKMARK_TIME = r"\A[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"
# ISO UTC text such as 2024-11-29T13:05:07Z, optionally with a fraction
_ISO_UTC = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?Z\z"
_ISO_DATE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def _field(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i).try_cast("int")


def bookmark_time(text: Column) -> Column:
    """``2020/2/5 3:04`` -> zone-less timestamp with seconds 0; NULL when the
    text has another form or names an impossible time (``2024/02/30``)."""
    dashed = F.concat(F.translate(text, "/", "-"), F.lit(":00"))
    return F.when(text.rlike(_BOOKMARK_TIME), dashed.try_cast("timestamp_ntz"))


def iso_utc_instant(text: Column) -> Column:
    """ISO UTC text with a trailing ``Z`` to an instant, to the second (a
    fraction is dropped); NULL when it cannot be read."""
    p = _ISO_UTC
    return F.when(
        text.rlike(p),
        F.try_make_timestamp(_field(text, p, 1), _field(text, p, 2), _field(text, p, 3),
                             _field(text, p, 4), _field(text, p, 5), _field(text, p, 6),
                             F.lit("UTC")))


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text naming a real date -> date; else NULL."""
    p = _ISO_DATE
    return F.when(
        text.rlike(p),
        F.try_make_timestamp_ntz(_field(text, p, 1), _field(text, p, 2), _field(text, p, 3),
                                 F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def utc_instant_literal(value: str | dt.datetime) -> Column:
    """An instant given as ISO text (``2024-12-01T00:00:00Z``) or an aware
    datetime, as a timestamp literal independent of the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value
