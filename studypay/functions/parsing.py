"""Parsing of raw text fields: decimals, empty text, ISO-8601 dates, UTC weeks.

All of these are built from Spark's own functions, so they stay inside
whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands for a missing number in the cost file.
MISSING_TOKENS = ("NA", "NaN", "n/a")

#: A plain decimal: optional sign, digits with an optional point (or a leading
#: point), optional exponent. Decimal commas, ``inf`` and type suffixes such
#: as ``1.5d`` are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

#: ISO-8601 calendar date, or date-time with seconds, an optional fraction
#: and an optional ``Z`` or ``+hh:mm`` offset.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(c: Column | str) -> Column:
    """Empty text becomes null; everything else, padding included, is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text read as a double; anything that is not a decimal is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def missing_token(c: Column | str) -> Column:
    """True when the trimmed text is one of the missing-number tokens."""
    return F.trim(_col(c)).isin(*MISSING_TOKENS)


def bad_number(c: Column | str) -> Column:
    """True for non-null text that is neither empty, a missing token nor a decimal."""
    c = _col(c)
    t = F.trim(c)
    return (
        c.isNotNull()
        & (t != F.lit(""))
        & ~t.isin(*MISSING_TOKENS)
        & ~t.rlike(DECIMAL_PATTERN)
    )


def is_iso_datetime_text(c: Column | str) -> Column:
    """True when the text is an ISO-8601 date or date-time naming a real day."""
    c = _col(c)
    return c.rlike(ISO_DATETIME_PATTERN) & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()


def iso_date(c: Column | str) -> Column:
    """Calendar date written in ISO-8601 text, in the text's own offset.

    ``2026-03-02T22:00:00-05:00`` gives 2026-03-02. Null or malformed text
    gives null.
    """
    c = _col(c)
    return F.when(is_iso_datetime_text(c), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` of a date as an integer (null stays null)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def week_monday(ts: Column | str) -> Column:
    """Monday (UTC) of the Monday-to-Sunday week holding a timestamp."""
    d = utc_date(ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday, so (dow + 5) % 7 days back is Monday.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
