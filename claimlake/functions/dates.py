"""Calendar values in the claim contract's strict ISO form, and UTC typing.

Strict parsing is built from an anchored pattern plus a cast to a date, so it neither depends on the session time zone nor
accepts the loose shapes Spark's casts allow (``2026-5-4``, trailing text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd and nothing else; no calendar has a year 0 here.
ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"

# yyyy-MM-dd, optionally 'T' or a space, HH:mm, optional :ss with an optional
# 1-6 digit fraction, then optionally 'Z' or a +HH:mm / -HH:mm offset. Hours, minutes and seconds are within their range.
ISO_DATETIME = (
    r"^(?!0000)\d{4}-\d{2}-\d{2}"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
)

_MICROS_PER_DAY = 86_400_000_000


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def make_date(y: Column, m: Column, d: Column) -> Column:
    """The calendar date with these parts, or null when there is none (2026-02-30).

    Range checks come first, so ``make_date`` only sees real dates and ANSI
    mode never raises.
    """
    real = (y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= _days_in_month(y, m))
    return F.when(real, F.make_date(y, m, d))


def strict_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text naming a real calendar date, else null."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def strict_datetime_parts(text: Column):
    """(valid, local_date, instant) for an event time in the contract's grammar.

    One anchored pattern proves the shape and the ranges of the time; the parts then sit at fixed
    positions (a zone, when present, is the last one or six characters), so
    they are read with substrings and plain arithmetic. ``local_date`` is the
    date written at the start, in the text's own offset. ``instant`` is the
    UTC instant; text without an offset is UTC and a bare date is its midnight.
    Every part is a short expression: long ones outgrow what the JVM compiles.
    """
    matched = text.rlike(ISO_DATETIME)
    written = F.substring(text, 1, 10).try_cast("date")
    n = F.length(text)
    has_offset = (n >= 22) & F.substring(text, -6, 1).isin("+", "-")
    clock = (
        F.when(n >= 16, _digits(text, 12, 2) * 3600 + _digits(text, 15, 2) * 60).otherwise(0)
        + F.when(F.substring(text, 17, 1) == ":", _digits(text, 18, 2)).otherwise(0)
    )
    digits = F.regexp_extract(text, r"\.(\d+)", 1)
    fraction = F.when(F.substring(text, 20, 1) == ".", F.rpad(digits, 6, "0").try_cast("int")).otherwise(0)
    offset = F.when(
        has_offset, F.concat(F.substring(text, -6, 1), F.lit("1")).try_cast("int") * (_digits(text, -5, 2) * 3600 + _digits(text, -2, 2) * 60)
    ).otherwise(0)
    seconds = F.unix_date(written).cast("long") * 86_400 + clock - offset
    instant = F.timestamp_micros(seconds * 1_000_000 + fraction)
    return F.coalesce(matched & written.isNotNull(), F.lit(False)), F.when(matched, written), F.when(matched, instant)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def date_key(d: Column) -> Column:
    """A date as its ``yyyyMMdd`` integer key."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key: Column) -> Column:
    """The date a ``yyyyMMdd`` integer key names; null when it names none."""
    return make_date((key / 10000).cast("int"), ((key / 100).cast("int") % 100).cast("int"), (key % 100).cast("int"))
