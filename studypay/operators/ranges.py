"""Running values over large groups: earlier ranges of a group are summed up, not gathered.

:func:`range_buckets` cuts every large group into ranges of its order column, so a
window over a range fits a task. What the ranges before it add is one row per
range, joined back to the rows of large groups only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studypay.operators.ranking import BUCKET, HOT, range_buckets
from studypay.operators.relational import null_safe_join
from studypay.session import materialize


def with_earlier_ranges(
    data: DataFrame, by: Sequence[str], values: Mapping[str, tuple[Column, Callable[[str], Column]]]
) -> DataFrame:
    """Add, per row, aggregates over all earlier ranges of its group (null in the first range).

    ``data`` comes from :func:`range_buckets`. ``values`` maps a new column to the
    aggregate of one range and the function that combines it over ranges.
    """
    part = [*by, BUCKET]
    hot = data.where(F.col(HOT))
    if hot.isEmpty():
        return data.withColumns({name: F.lit(None) for name in values})
    totals = hot.groupBy(*part).agg(*[own.alias(name) for name, (own, _) in values.items()])
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*part, *[combine(name).over(before).alias(name) for name, (_, combine) in values.items()])
    return null_safe_join(data, carried, [(c, c) for c in part], keep_right=list(values))


def best_trade_offs(
    df: DataFrame, by: Sequence[str], low: str, high: str, rows_per_bucket: int = 200_000
) -> DataFrame:
    """Rows that no other row of their group beats on both columns.

    A row is beaten by one with no more ``low`` and no less ``high`` that is better
    in at least one. Rows equal in both all stay. Only the best ``high`` of each
    ``low`` can stay, and only if it exceeds everything at a smaller ``low``: a
    running maximum over the distinct values, which a large group computes in ranges.
    """
    tops = df.groupBy(*by, low).agg(F.max(high).alias("_top"))
    data = materialize(range_buckets(tops, low, by=by, rows_per_bucket=rows_per_bucket))
    smaller = Window.partitionBy(*by, BUCKET).orderBy(low).rowsBetween(Window.unboundedPreceding, -1)
    data = with_earlier_ranges(data.withColumn("_local", F.max("_top").over(smaller)), by, {"_carried": (F.max("_top"), F.max)})
    before = F.greatest("_local", F.col("_carried").cast(df.schema[high].dataType))
    kept = data.where(before.isNull() | (F.col("_top") > before)).withColumn("_best", F.lit(True))
    pairs = [*[(c, c) for c in by], (low, low), (high, "_top")]
    return null_safe_join(df, kept, pairs, how="inner", keep_right=["_best"]).drop("_best")


def chain_by_gap(
    df: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    gap: Column,
    label: str,
    tiebreak: Sequence[str] = (),
    rows_per_bucket: int = 200_000,
) -> DataFrame:
    """Chain the intervals of a group: one starting within ``gap`` of the latest end so far continues the chain.

    Intervals are taken by ``start``, then ``tiebreak``. The latest end is that of
    all earlier intervals, so a long one keeps its chain open. Adds ``chain_first``
    (the ``label`` of the interval that opened the chain) and ``chain_position``
    (from 1).
    """
    data = materialize(range_buckets(df, start, by=by, rows_per_bucket=rows_per_bucket))
    order = Window.partitionBy(*by, BUCKET).orderBy(start, *tiebreak)
    earlier, so_far = (order.rowsBetween(Window.unboundedPreceding, last) for last in (-1, Window.currentRow))
    data = data.withColumns({"_end": F.max(end).over(earlier), "_row": F.row_number().over(order)})
    data = with_earlier_ranges(data, by, {"_ended": (F.max(end), F.max), "_rows": (F.count(F.lit(1)), F.sum)})
    latest = F.greatest("_end", F.col("_ended").cast(df.schema[end].dataType))
    opens = latest.isNull() | (F.col(start) > latest + gap)
    place = F.col("_row") + F.coalesce(F.col("_rows").cast("long"), F.lit(0))
    data = data.withColumn("_place", place).withColumn("_opener", F.when(opens, F.struct("_place", F.col(label).alias("label"))))
    data = with_earlier_ranges(data, by, {"_before": (F.max("_opener"), F.max)})
    opener = F.coalesce(F.max("_opener").over(so_far), F.col("_before").cast(data.schema["_opener"].dataType))
    chained = data.withColumn("_chain", opener)
    return chained.select(
        *df.columns, F.col("_chain.label").alias("chain_first"), (F.col("_place") - F.col("_chain._place") + 1).alias("chain_position")
    )
