"""Dense numbering and running counts that never put a whole group in one task.

A plain ``row_number()`` over an unpartitioned window moves every row to one
partition, and a window partitioned by a hot key moves that key's rows to one
task. Here the ordered values are cut into ranges of about equal row counts: rows are numbered inside their bucket (a window over
``group + bucket``), bucket totals are summed in order (a window over at most
a few thousand bucket rows per group), and the two are added. The result is
exactly what the single ordered window would give.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studypay.session import materialize

_O = "__rank_o"
_B = "__rank_b"
_ENDS = "__rank_ends"
_NB = "__rank_nb"
_W = "__rank_w"
_LOCAL = "__rank_local"
_TOT = "__rank_tot"
_OFF = "__rank_off"
_K = "__rank_k"
_MID = "__rank_mid"


def _numeric_order(df: DataFrame, order: str) -> Column:
    dtype = df.schema[order].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(order)).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(order)).cast("double")
    if isinstance(dtype, (T.NumericType,)):
        return F.col(order).cast("double")
    raise TypeError(f"order column {order} must be numeric, a date or a timestamp, not {dtype}")


#: Parts of equal size into which the quantiles of a hot group cut it.
_PARTS = 1024


def _bucket_expr(ends: Column, nb: Column) -> Column:
    """Range of a value in a group whose quantiles are ``ends``: its estimated rank, cut into ``nb`` equal shares.

    Between two quantiles ranks are taken to grow evenly, so ranges stay even also
    where a group needs more of them than it has quantiles.
    """
    o = F.col(_O)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(_PARTS.bit_length()))])
    # Binary search: the number of ends up to the value.
    passed = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(ends, at + step - 1) <= o, step).otherwise(0))
    part = F.greatest(passed - 1, F.lit(0))
    low, high = F.get(ends, part), F.get(ends, part + 1)
    inside = F.when(high > low, F.greatest((o - low) / (high - low), F.lit(0.0))).otherwise(0.0)
    b = F.least(F.floor((part + inside) / _PARTS * nb), nb - 1)
    # Nulls sort first, so they get their own leading bucket; NaN sorts last.
    return F.when(o.isNull(), F.lit(-1)).when(F.isnan(o), nb).otherwise(b).cast("long")


def _pairs_on(cols: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


#: Bytes of long texts in one range.
_RANGE_BYTES = 64 << 20

HOT = "__rank_hot"
BUCKET = _B


def range_buckets(
    df: DataFrame,
    order: str,
    *,
    by: Sequence[str] = (),
    buckets: int | None = None,
    rows_per_bucket: int = 200_000,
    wide: str | None = None,
) -> DataFrame:
    """Add a range bucket of ``order`` (``BUCKET``) and a hot-group flag (``HOT``).

    Groups of ``by`` (the whole table without ``by``, keyed by a constant
    column) with more than ``rows_per_bucket`` rows are hot: they are cut into
    ``ceil(rows / rows_per_bucket)`` ranges of ``order``, at most ``buckets``
    where that is given. Range ends are quantiles, of the whole table or of each hot
    group (from mergeable sketches), found once and then fixed, so clustered orders
    still give even ranges. Other groups get bucket 0. Null orders sort first (their own leading bucket), NaN last.
    Also adds the numeric order column used for sorting inside a bucket.

    ``wide`` names a column of long texts in a table without ``by``. Its ranges then hold
    about 64 MB of these texts at most, and there are as many partitions as ranges.
    """
    by = list(by)
    single = not by
    extra = [_numeric_order(df, order).alias(_O)]
    if single:
        extra.append(F.lit(0).alias(_K))
        by = [_K]
    data = df.select("*", *extra)
    data_cols = data.columns
    if single:
        held = F.sum(F.octet_length(wide)) if wide else F.lit(0)
        rows, held = data.agg(F.count(F.lit(1)), held).first()
        ranges = min(max(-(-rows // rows_per_bucket), -(-(held or 0) // _RANGE_BYTES)), buckets or sys.maxsize)
        if ranges <= 1:
            return data.select(*data_cols, F.lit(0).cast("long").alias(_B), F.lit(False).alias(HOT))
        shares = [i / ranges for i in range(1, ranges)]
        ends = sorted({e for e in data.approxQuantile(_O, shares, 0.1 / ranges) if math.isfinite(e)})
        splits = [-math.inf, *ends, math.inf]
        cut = Bucketizer(splits=splits, inputCol=_O, outputCol=_B, handleInvalid="keep").transform(data)
        # Nulls sort first, so they get their own leading bucket; NaN sorts last and has the last one.
        bucket = F.when(F.col(_O).isNull(), F.lit(-1)).otherwise(F.col(_B)).cast("long")
        cut = cut.select(*data_cols, bucket.alias(_B), F.lit(True).alias(HOT))
        return cut.repartition(ranges, _B) if wide else cut
    n = F.count(F.lit(1))
    nb_expr = F.greatest(F.lit(1), F.ceil(n / F.lit(rows_per_bucket)))
    if buckets:
        nb_expr = F.least(F.lit(buckets), nb_expr)
    stats = data.groupBy(*by).agg(nb_expr.alias(_NB)).where(F.col(_NB) > 1)
    hot = materialize(stats.select(*[F.col(c).alias(f"__s_{c}") for c in by], _NB))
    if hot.isEmpty():
        return data.select(*data_cols, F.lit(0).cast("long").alias(_B), F.lit(False).alias(HOT))
    shares = [i / _PARTS for i in range(_PARTS + 1)]
    ends = F.percentile_approx(F.when(~F.isnan(F.col(_O)), F.col(_O)), shares, 20 * _PARTS).alias(_ENDS)
    # Stored, because sketches merged in another order could give other ends.
    cuts = materialize(data.join(hot, _pairs_on(by, "__s_")).groupBy(*[f"__s_{c}" for c in by], _NB).agg(ends))
    bucket = F.when(F.col(_NB).isNotNull(), _bucket_expr(F.col(_ENDS), F.col(_NB))).otherwise(F.lit(0).cast("long")).alias(_B)
    return data.join(cuts, on=_pairs_on(by, "__s_"), how="left").select(
        *data_cols, bucket, F.col(_NB).isNotNull().alias(HOT)
    )


def running_count(
    df: DataFrame,
    order: str,
    *,
    by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    weight: Column | None = None,
    out: str = "rn",
    buckets: int | None = None,
    rows_per_bucket: int = 200_000,
    wide: str | None = None,
) -> DataFrame:
    """Add ``out``: running sum of ``weight`` (default 1) in ``order`` within ``by``.

    With the default weight this is ``row_number()`` over
    ``partitionBy(by).orderBy(order, *tiebreak)``. Rows are ordered by
    ``order`` ascending with nulls first, then by ``tiebreak``; the ordering
    must be total for the numbering to be deterministic.

    Groups of at most ``rows_per_bucket`` rows are numbered by one ordinary
    window, so they cost a single shuffle. A larger (hot) group - or the
    whole table when there is no ``by`` - is cut into
    ranges of ``order`` (see :func:`range_buckets`); each range is numbered by
    its own task and the ranges' running totals are added. Only per-group
    statistics and per-range totals are joined back, never rows, and every part
    of the plan uses the same range ends, also when it is computed again. Where rows
    hold long texts, ``wide`` names their column and keeps the ranges small in bytes.
    """
    by = list(by)
    cols = df.columns
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    single = not by
    data = range_buckets(df.select("*", w.alias(_W)), order, by=by, buckets=buckets, rows_per_bucket=rows_per_bucket, wide=wide)
    if single:
        by = [_K]

    part = [*by, _B]
    ordering = [F.col(_O).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    win = Window.partitionBy(*part).orderBy(*ordering)
    if weight is None:
        local_rank = F.row_number().over(win).cast("long")
    else:
        local_rank = F.sum(_W).over(win.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = data.select(*cols, *part, local_rank.alias(_LOCAL))

    # Running totals of the ranges of hot groups only.
    before = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = data.where(F.col(HOT)).groupBy(*part).agg(F.sum(_W).alias(_TOT)).select(
        *[F.col(c).alias(f"__o_{c}") for c in part],
        F.coalesce(F.sum(_TOT).over(before), F.lit(0).cast("long")).alias(_OFF),
    )
    if single:
        # One row per ``rows_per_bucket`` rows of the table at most.
        offsets = F.broadcast(offsets)

    joined = local.join(offsets, on=_pairs_on(part, "__o_"), how="left")
    return joined.select(*cols, (F.coalesce(F.col(_OFF), F.lit(0).cast("long")) + F.col(_LOCAL)).alias(out))


def assign_keys(
    df: DataFrame,
    name: str,
    order: str,
    *,
    tiebreak: Sequence[str] = (),
    buckets: int | None = None,
    rows_per_bucket: int = 200_000,
    wide: str | None = None,
) -> DataFrame:
    """Dense surrogate keys 1..n in ``order`` (then ``tiebreak``) as column ``name``; ``wide`` names a column of long texts."""
    return running_count(df, order, tiebreak=tiebreak, out=name, buckets=buckets, rows_per_bucket=rows_per_bucket, wide=wide)


def dense_rank_within(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    out: str = "dense_rank",
    *,
    buckets: int | None = None,
    rows_per_bucket: int = 200_000,
) -> DataFrame:
    """``dense_rank()`` of ``value`` ascending within ``by``, for non-null values.

    Only distinct (group, value) pairs are ranked, so repeated values cost
    nothing; the ranks are joined back on (group, value). Rows with a null
    value get a null rank.
    """
    by = list(by)
    distinct_vals = df.where(F.col(value).isNotNull()).select(*by, value).distinct()
    ranked = running_count(
        distinct_vals, value, by=by, out=out, buckets=buckets, rows_per_bucket=rows_per_bucket
    ).withColumn(out, F.col(out).cast("int"))
    ranked = ranked.select(*[F.col(c).alias(f"__d_{c}") for c in [*by, value]], out)
    cols = df.columns
    cond = _pairs_on(by, "__d_") & (F.col(value) == F.col(f"__d_{value}"))
    return df.join(ranked, on=cond, how="left").select(*cols, out)


def medians_within(df: DataFrame, by: Sequence[str], value: str, out: str = "median", *, rows_per_bucket: int = 200_000) -> DataFrame:
    """The exact median of the non-null values of each group, as ``by`` and ``out``.

    Values are numbered in order, a large group in ranges, and only the middle one or
    two are kept, so no task holds a group's values. Groups without any are left out.
    """
    by = list(by)
    known = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias(_MID))
    ranked = running_count(known, _MID, by=by, out=_LOCAL, rows_per_bucket=rows_per_bucket)
    sizes = known.groupBy(*by).agg(F.count(F.lit(1)).alias(_TOT)).select(*[F.col(c).alias(f"__m_{c}") for c in by], _TOT)
    rank, size = F.col(_LOCAL), F.col(_TOT)
    middle = ranked.join(sizes, _pairs_on(by, "__m_")).where((2 * rank >= size) & (2 * rank <= size + 2))
    return middle.groupBy(*by).agg(F.avg(_MID).alias(out))
