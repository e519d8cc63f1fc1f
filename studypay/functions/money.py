"""Money arithmetic: exchange rates, truncated USD amounts, salary midpoints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_rate(rate: Column | str, default: float = 1.0) -> Column:
    """A parsed rate, with a missing (null or NaN) rate replaced by ``default``."""
    r = _col(rate)
    return F.coalesce(F.nanvl(r, F.lit(None).cast("double")), F.lit(default))


def to_usd(amount: Column | str, rate: Column | str) -> Column:
    """``amount / rate`` truncated toward zero as a long.

    A null amount, a zero rate or a result outside the long range gives 0.
    """
    return F.coalesce(F.try_divide(_col(amount), _col(rate)).try_cast("long"), F.lit(0).cast("long"))


def salary_midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Midpoint of two already truncated bounds, truncated toward zero.

    When exactly one bound is zero and the other positive, the positive one is
    the midpoint, because zero stands for an unknown bound.
    """
    lo, hi = _col(lo), _col(hi)
    return (
        F.when((lo > 0) & (hi == 0), lo)
        .when((hi > 0) & (lo == 0), hi)
        .otherwise(F.coalesce(F.try_add(lo, hi), F.lit(0).cast("long")).cast("long") / F.lit(2))
        .cast("long")
    )
