"""Relational building blocks: first-seen distinct, first row per key, lookups."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_seen(df: DataFrame, cols: Sequence[str], order: str, out: str = "first_ord") -> DataFrame:
    """Distinct tuples of ``cols`` with the lowest ``order`` of each.

    Null is a value of its own. The aggregation is partial on the map side, so
    a hot tuple is combined before the shuffle.
    """
    return df.groupBy(*cols).agg(F.min(order).alias(out))


def first_non_null_seen(df: DataFrame, col: str, order: str, out: str = "first_ord") -> DataFrame:
    """Distinct non-null values of one column with the lowest ``order`` of each."""
    return first_seen(df.where(F.col(col).isNotNull()), [col], order, out)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Each key's row with the lowest ``order``, even when its values are null.

    ``min_by`` keeps the value found at the minimum, null included, unlike
    ``first(ignorenulls=True)``; ``dropDuplicates`` would keep an arbitrary row.
    """
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("__first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("__first")[v].alias(v) for v in values])


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str = "left",
    keep_right: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join with ``<=>`` on each (left column, right column) pair.

    Spark plans ``<=>`` keys as ordinary hash keys, so this is still a
    broadcast or sort-merge join chosen at run time by AQE. Returns the left
    columns plus ``keep_right`` (default: right columns that are not keys).
    """
    right_keys = {rc for _, rc in pairs}
    extra = [c for c in right.columns if c not in right_keys] if keep_right is None else list(keep_right)
    # Right columns are renamed first, so joining a table with one derived
    # from it is never ambiguous.
    needed = list(dict.fromkeys([rc for _, rc in pairs] + extra))
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in needed])
    cond = functools.reduce(lambda a, b: a & b, [F.col(lc).eqNullSafe(F.col(f"__r_{rc}")) for lc, rc in pairs])
    cols = left.columns
    return left.join(r, on=cond, how=how).select(*cols, *[F.col(f"__r_{c}").alias(c) for c in extra])


def ensure_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add each missing column as a constant; existing columns, nulls included, stay."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def shuffle_order(seed: int, cols: Sequence[str]) -> Column:
    """A seeded pseudo-random sort key over ``cols``, repeatable under any partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.coalesce(F.col(c), F.lit("\u0000null")) for c in cols])
