"""Posting histories and incremental loads: dedupe, current state, type-2
history, company-dimension upserts, weekly fact appends, new and gone ids."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypay.functions import week_monday
from studypay.operators import BUCKET, HOT, assign_keys, first_non_null_seen, first_per_key, range_buckets
from studypay.plans.warehouse import WarehouseParts, dim_companies, fact_job_postings, job_fact_dimensions
from studypay.sources.landing import table_exists
from studypay.sources.store import Part, TableStore
from studypay.sources.tables import Tables
from studypay.session import materialize

POSTING_COLUMNS = (
    "src_ord", "job_id", "country_name", "city_name", "title", "company", "salary_min", "salary_max",
    "salary_currency", "latitude", "longitude", "contract_time", "category", "created_at", "url", "fetched_at",
)


def _week_bounds(week: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(week.year, week.month, week.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=7)


def in_week(ts: str, week: dt.date) -> Column:
    """Rows whose timestamp lies in the Monday-to-Sunday UTC week starting ``week``.

    A plain range on the timestamp, so the filter reaches the Parquet scan.
    """
    start, end = _week_bounds(week)
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))


def fetch_weeks(postings: DataFrame) -> list[dt.date]:
    """The Mondays of all fetch weeks present, in order (one small aggregate)."""
    rows = postings.select(week_monday("fetched_at").alias("w")).distinct().orderBy("w").collect()
    return [r["w"] for r in rows]


# --------------------------------------------------------------------- dedupe


def dedupe_postings(postings: DataFrame) -> DataFrame:
    """Keep each posting id's first sighting (lowest src_ord); null ids all stay.

    The first row is picked by a map-side combined ``min_by`` per id, so no
    join back to the postings is needed.
    """
    cols = [c for c in postings.columns]
    ided = postings.where(F.col("job_id").isNotNull())
    firsts = first_per_key(ided, ["job_id"], "src_ord", [c for c in cols if c != "job_id"]).select(*cols)
    return firsts.unionByName(postings.where(F.col("job_id").isNull()))


def dedupe_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: keep each posting id's first sighting (lowest src_ord); null ids all stay."""
    return dedupe_postings(Tables(spark, root).postings)


# ------------------------------------------------------ current posting state

STATE_COLUMNS = (
    "job_id", "src_ord", "country_name", "city_name", "title", "company", "salary_min", "salary_max",
    "fetched_at", "first_seen", "n_sightings",
)
_STATE_VALUES = ("src_ord", "country_name", "city_name", "title", "company", "salary_min", "salary_max", "fetched_at")


def _week_state(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*_STATE_VALUES), F.struct("fetched_at", "src_ord")).alias("_l")
    agg = rows.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        latest, F.min("fetched_at").alias("first_seen"), F.count(F.lit(1)).alias("n_sightings")
    )
    return agg.select("job_id", *[F.col(f"_l.{c}").alias(c) for c in _STATE_VALUES], "first_seen", "n_sightings").select(
        *STATE_COLUMNS
    )


def _bucket(job_id: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(job_id), F.lit(buckets)).cast("int").alias("bucket")


def _summed_state(parts: list[DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    """One row per id from states and weekly summaries: its newest sighting, first time seen and summed count."""
    latest = F.max_by(F.struct(*_STATE_VALUES), F.struct("fetched_at", "src_ord")).alias("_l")
    summed = reduce(DataFrame.union, parts).groupBy(*by, "job_id").agg(
        latest, F.min("first_seen").alias("first_seen"), F.sum("n_sightings").alias("n_sightings")
    )
    return summed.select("job_id", *[F.col(f"_l.{c}").alias(c) for c in _STATE_VALUES], "first_seen", "n_sightings", *by)


#: The two tables of a current-postings store: the state, and what each week told.
STATE, WEEKS = "state", "weeks"


def _bucket_of(part: Part) -> int:
    return int(part.part.rpartition("=")[2])


def _not_in_state(parts: list[Part]) -> list[Part]:
    """The weekly summaries that the state does not hold yet; a part of the state is listed once for each week in it."""
    held = {(_bucket_of(p), p.week) for p in parts if p.table_name == STATE}
    return [p for p in parts if p.table_name == WEEKS and (_bucket_of(p), p.week) not in held]


def _merge_due(store: TableStore, parts: list[Part], week: dt.date, buckets: int) -> list[Part]:
    """Merge waiting weeks into the buckets of the state that hold no more weeks than wait for them."""
    waiting, held = _not_in_state(parts), [p for p in parts if p.table_name == STATE]
    n_waiting, n_held = Counter(map(_bucket_of, waiting)), Counter(map(_bucket_of, held))
    waiting, held = ([p for p in ps if n_waiting[_bucket_of(p)] >= max(1, n_held[_bucket_of(p)])] for ps in (waiting, held))
    if not waiting:
        return parts
    rows = [store.read(t, ps).select(*STATE_COLUMNS, _bucket("job_id", buckets)) for t, ps in ((STATE, held), (WEEKS, waiting)) if ps]
    # Every source has one row per id, so ids are summed where their bucket is written.
    state = _summed_state([reduce(DataFrame.union, rows).repartition("bucket")], by=("bucket",))
    new = {_bucket_of(p): p for p in store.write_buckets(STATE, week, state, "bucket")}
    merged = [replace(new[_bucket_of(p)], week=p.week, checksum=str(buckets)) for p in held + waiting]
    return [p for p in parts if p not in held] + merged


def merge_week_into(postings: DataFrame, target: str, week: dt.date, buckets: int | None = None) -> bool:
    """Merge one fetch week into the current-postings table in ``target``; returns whether it changed.

    The table is cut into ``buckets`` by a hash of the id. Their number is fixed by the
    first merge, by default as many as there are shuffle partitions. Each week's
    sightings are kept as one row per id. They count from then on, but a bucket of the
    state is only rewritten once as many weeks wait for it as it holds; until then
    readers add the waiting weeks. So the rows written grow with the sightings, not
    with their number times that of the weeks.

    A week merged before is compared with what it told then: without a change nothing
    is written, and where late rows changed something, those buckets are rebuilt from
    all weeks.
    """
    spark = postings.sparkSession
    store = TableStore(spark, target)
    if store.parts:
        buckets = int(store.parts[0].checksum)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = _bucket("job_id", buckets)
    fresh = _week_state(postings.where(in_week("fetched_at", week))).select("*", bucket)
    told, touched = store.of(WEEKS, week), None
    if told:
        fresh = materialize(fresh)
        before = store.read(WEEKS, told).select(*STATE_COLUMNS, bucket)
        news = fresh.exceptAll(before).union(before.exceptAll(fresh))
        touched = {r["bucket"] for r in news.select("bucket").distinct().collect()}
        if not touched:
            return False
        fresh = fresh.where(F.col("bucket").isin(touched))
    own = [replace(p, checksum=str(buckets)) for p in store.write_buckets(WEEKS, week, fresh, "bucket")]
    if not own and not told:
        return False
    # What the week told before goes, and so does every bucket of the state that holds it.
    stale = {_bucket_of(p) for p in store.of(STATE, week)} & (touched or set())
    kept = [
        p for p in store.parts
        if not (_bucket_of(p) in stale if p.table_name == STATE else p.week == week and _bucket_of(p) in touched)
    ]
    store.commit(_merge_due(store, kept + own, week, buckets))
    return True


def current_state(spark: SparkSession, target: str) -> DataFrame:
    """The current-postings table in ``target``."""
    store = TableStore(spark, target)
    waiting = _not_in_state(store.parts)
    state = store.read(STATE).select(*STATE_COLUMNS)
    return _summed_state([state, store.read(WEEKS, waiting).select(*STATE_COLUMNS)]) if waiting else state


def latest_posting_state_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every fetch week in order and return the final current state."""
    from studypay.session import fresh_dir

    postings = Tables(spark, root).postings
    target = target or fresh_dir(spark, "posting_state")
    for week in fetch_weeks(postings):
        merge_week_into(postings, target, week)
    return current_state(spark, target)


# -------------------------------------------------------------- type-2 history

HISTORY_ATTRS = ("title", "company", "salary_min", "salary_max", "country_name", "city_name")


def posting_history(postings: DataFrame, rows_per_bucket: int = 200_000, buckets: int | None = None) -> DataFrame:
    """Type-2 versions per posting id: a new version whenever an attribute changes.

    Sightings of an id are ordered by (fetched_at, src_ord). One window pass
    over (job_id, range bucket) compares each sighting with its predecessor
    and counts the changes so far; ids with more than ``rows_per_bucket``
    sightings are cut into ranges of fetched_at, and only the last sighting
    and the change count of each range are carried to the next range. The
    versions are then one grouped aggregate. So the postings are shuffled
    once for the window and once, partially aggregated, for the grouping.
    """
    attrs = F.struct(*HISTORY_ATTRS)
    p = postings.where(F.col("job_id").isNotNull()).select("job_id", "src_ord", "fetched_at", *HISTORY_ATTRS)
    data = range_buckets(p, "fetched_at", by=["job_id"], buckets=buckets, rows_per_bucket=rows_per_bucket)
    part = ["job_id", BUCKET]
    ordered = Window.partitionBy(*part).orderBy("fetched_at", "src_ord")
    x = data.select("job_id", "src_ord", "fetched_at", *HISTORY_ATTRS, BUCKET, HOT, F.lag(attrs).over(ordered).alias("_prev"))

    # The first sighting of a later range of a hot id takes its predecessor
    # from the last sighting of the nearest earlier non-empty range.
    last = data.where(F.col(HOT)).groupBy(*part).agg(F.max_by(attrs, F.struct("fetched_at", "src_ord")).alias("_last"))
    carry = last.select(
        F.col("job_id").alias("_c_job"),
        F.col(BUCKET).alias("_c_bucket"),
        F.lag("_last").over(Window.partitionBy("job_id").orderBy(BUCKET)).alias("_carried"),
    )
    x = x.join(carry, (F.col("job_id") == F.col("_c_job")) & (F.col(BUCKET) == F.col("_c_bucket")), "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    changed = prev.isNull()
    for a in HISTORY_ATTRS:
        changed = changed | ~F.col(a).eqNullSafe(prev[a])
    x = x.select("job_id", "src_ord", "fetched_at", *HISTORY_ATTRS, BUCKET, HOT, changed.cast("long").alias("_chg"))

    running = F.sum("_chg").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("_local", running)
    totals = x.where(F.col(HOT)).groupBy(*part).agg(F.sum("_chg").alias("_tot"))
    offsets = totals.select(
        F.col("job_id").alias("_o_job"),
        F.col(BUCKET).alias("_o_bucket"),
        F.coalesce(
            F.sum("_tot").over(Window.partitionBy("job_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_off"),
    )
    x = x.join(offsets, (F.col("job_id") == F.col("_o_job")) & (F.col(BUCKET) == F.col("_o_bucket")), "left")
    versioned = x.withColumn("version", F.coalesce(F.col("_off"), F.lit(0).cast("long")) + F.col("_local"))

    first = F.min_by(attrs, F.struct("fetched_at", "src_ord")).alias("_f")
    versions = versioned.groupBy("job_id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("n_rows"), first
    )
    nxt = versions.select(F.col("job_id").alias("n_job_id"), (F.col("version") - 1).alias("n_prev"), F.col("valid_from").alias("valid_to"))
    out = versions.join(nxt, (versions["job_id"] == nxt["n_job_id"]) & (versions["version"] == nxt["n_prev"]), "left")
    return out.select(
        "job_id", F.col("version").cast("int"), "valid_from", "valid_to", "n_rows", *[F.col(f"_f.{a}").alias(a) for a in HISTORY_ATTRS]
    )


def posting_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: type-2 versions per posting id: a new version whenever an attribute changes."""
    return posting_history(Tables(spark, root).postings)


# ------------------------------------------------------- company dimension upsert

DEFAULT_CUTOFF = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)


def new_companies(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """Names in ``rows`` not yet in ``existing``, keyed after its largest id."""
    top = existing.agg(F.max("CompaniesID")).first()[0] or 0
    firsts = first_non_null_seen(rows, "company", "src_ord")
    fresh = firsts.join(existing, firsts["company"] == existing["CompanyName"], "left_anti")
    keyed = assign_keys(materialize(fresh), "_n", "first_ord")
    return keyed.select(F.col("company").alias("CompanyName"), (F.col("_n") + F.lit(int(top))).alias("CompaniesID"))


def upsert_companies(rows: DataFrame, target: str) -> DataFrame:
    """Append names of ``rows`` that the stored dimension lacks; keys never change."""
    spark = rows.sparkSession
    existing = materialize(spark.read.parquet(target))
    added = materialize(new_companies(existing, rows))
    added.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def upsert_dim_companies_job(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, target: str | None = None
) -> DataFrame:
    """Store the dimension of rows before ``cutoff``, then merge the later rows."""
    from studypay.session import fresh_dir

    postings = Tables(spark, root).postings
    target = target or fresh_dir(spark, "dim_companies")
    if not table_exists(spark, target):
        dim_companies(postings.where(F.col("fetched_at") < F.lit(cutoff))).write.parquet(target)
    return upsert_companies(postings.where(F.col("fetched_at") >= F.lit(cutoff)), target)


# ------------------------------------------------------------ weekly job facts


def append_weekly_job_facts(parts: WarehouseParts, dims: dict[str, DataFrame], week: dt.date, target: str) -> None:
    """Append the job-fact rows of postings fetched in one week to ``target``."""
    weekly = parts.salaried.where(in_week("fetched_at", week))
    fact = fact_job_postings(weekly, dims["DimTerritory"], dims["DimCompanies"], dims["DimAtributes"])
    fact.write.mode("append").parquet(target)


def append_weekly_job_facts_job(
    spark: SparkSession, root: str, week: dt.date | None = None, target: str | None = None
) -> DataFrame:
    """Append one week's job facts (every week of the span when ``week`` is None).

    Dimensions are built once over all tables and checkpointed; each week
    then only filters postings by its fetch range.
    """
    from studypay.session import fresh_dir

    t = Tables(spark, root)
    parts = WarehouseParts(t.cost_rows, t.postings)
    territory, companies, attributes = job_fact_dimensions(parts)
    dims = {"DimTerritory": territory, "DimCompanies": companies, "DimAtributes": attributes}
    target = target or fresh_dir(spark, "fact_job_postings")
    weeks = [week] if week is not None else fetch_weeks(t.postings)
    for w in weeks:
        append_weekly_job_facts(parts, dims, w, target)
    return spark.read.parquet(target)


# -------------------------------------------------------------- new and gone


def weekly_new_and_gone(postings: DataFrame) -> DataFrame:
    """Per location and week: ids seen, ids new since the week before, ids gone.

    Every sighting counts for its own week and, as one of the week before, for
    the next. Grouping by (location, week, id) first spreads a hot location over
    many tasks, so postings are read once (and once more for the last week).
    """
    loc = ["country_name", "city_name"]
    week = week_monday("fetched_at")
    last_week = postings.agg(F.max(week)).scalar()
    own = F.struct(week.alias("week"), F.lit(1).alias("now"), F.lit(0).alias("before"))
    following = F.struct(F.date_add(week, 7).alias("week"), F.lit(0).alias("now"), F.lit(1).alias("before"))
    seen = postings.where(F.col("job_id").isNotNull()).select(*loc, "job_id", F.inline(F.array(own, following)))
    ids = seen.groupBy(*loc, "week", "job_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    counts = ids.groupBy(*loc, "week").agg(
        F.sum("now").alias("n_seen"),
        F.sum(F.greatest(F.col("now") - F.col("before"), F.lit(0))).alias("n_new"),
        F.sum(F.greatest(F.col("before") - F.col("now"), F.lit(0))).alias("n_gone"),
    )
    return counts.where((F.col("week") <= last_week) & ((F.col("n_seen") > 0) | (F.col("n_gone") > 0)))


def weekly_new_and_gone_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: per location and week: ids seen, ids new since the week before, ids gone."""
    return weekly_new_and_gone(Tables(spark, root).postings)


#: DuckDB statements stating what the posting jobs return.
DEDUPE_POSTINGS_SQL = """SELECT * FROM postings
WHERE job_id IS NULL OR src_ord = (SELECT min(p2.src_ord) FROM postings p2 WHERE p2.job_id = postings.job_id)"""

LATEST_POSTING_STATE_SQL = """SELECT job_id,
  first(src_ord ORDER BY fetched_at DESC, src_ord DESC) AS src_ord,
  first(country_name ORDER BY fetched_at DESC, src_ord DESC) AS country_name,
  first(city_name ORDER BY fetched_at DESC, src_ord DESC) AS city_name,
  first(title ORDER BY fetched_at DESC, src_ord DESC) AS title,
  first(company ORDER BY fetched_at DESC, src_ord DESC) AS company,
  first(salary_min ORDER BY fetched_at DESC, src_ord DESC) AS salary_min,
  first(salary_max ORDER BY fetched_at DESC, src_ord DESC) AS salary_max,
  max(fetched_at) AS fetched_at, min(fetched_at) AS first_seen, count(*) AS n_sightings
FROM postings WHERE job_id IS NOT NULL GROUP BY job_id"""

POSTING_HISTORY_SQL = """WITH p AS (
  SELECT *, lag((title, company, salary_min, salary_max, country_name, city_name))
              OVER (PARTITION BY job_id ORDER BY fetched_at, src_ord) AS prev
  FROM postings WHERE job_id IS NOT NULL),
f AS (
  SELECT *, CASE WHEN prev IS NULL
                   OR (title, company, salary_min, salary_max, country_name, city_name) IS DISTINCT FROM prev
                 THEN 1 ELSE 0 END AS chg FROM p),
v AS (SELECT *, sum(chg) OVER (PARTITION BY job_id ORDER BY fetched_at, src_ord) AS version FROM f),
g AS (
  SELECT job_id, version, min(fetched_at) AS valid_from, count(*) AS n_rows,
         first(title ORDER BY fetched_at, src_ord) AS title, first(company ORDER BY fetched_at, src_ord) AS company,
         first(salary_min ORDER BY fetched_at, src_ord) AS salary_min,
         first(salary_max ORDER BY fetched_at, src_ord) AS salary_max,
         first(country_name ORDER BY fetched_at, src_ord) AS country_name,
         first(city_name ORDER BY fetched_at, src_ord) AS city_name
  FROM v GROUP BY job_id, version)
SELECT job_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) AS valid_to, n_rows,
       title, company, salary_min, salary_max, country_name, city_name
FROM g"""

WEEKLY_NEW_AND_GONE_SQL = """WITH s AS (
  SELECT DISTINCT country_name, city_name, CAST(date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS DATE) AS week, job_id
  FROM postings WHERE job_id IS NOT NULL),
span AS (SELECT max(CAST(date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS DATE)) AS last_week FROM postings),
keys AS (
  SELECT DISTINCT country_name, city_name, week FROM s
  UNION SELECT DISTINCT country_name, city_name, CAST(week + INTERVAL 7 DAY AS DATE) FROM s),
counts AS (
  SELECT k.country_name, k.city_name, k.week,
         (SELECT count(*) FROM s WHERE s.country_name IS NOT DISTINCT FROM k.country_name
            AND s.city_name IS NOT DISTINCT FROM k.city_name AND s.week = k.week) AS n_seen,
         (SELECT count(*) FROM s WHERE s.country_name IS NOT DISTINCT FROM k.country_name
            AND s.city_name IS NOT DISTINCT FROM k.city_name AND s.week = k.week
            AND NOT EXISTS (SELECT 1 FROM s p WHERE p.country_name IS NOT DISTINCT FROM s.country_name
                              AND p.city_name IS NOT DISTINCT FROM s.city_name
                              AND p.week = CAST(s.week - INTERVAL 7 DAY AS DATE) AND p.job_id = s.job_id)) AS n_new,
         (SELECT count(*) FROM s p WHERE p.country_name IS NOT DISTINCT FROM k.country_name
            AND p.city_name IS NOT DISTINCT FROM k.city_name AND p.week = CAST(k.week - INTERVAL 7 DAY AS DATE)
            AND NOT EXISTS (SELECT 1 FROM s c WHERE c.country_name IS NOT DISTINCT FROM p.country_name
                              AND c.city_name IS NOT DISTINCT FROM p.city_name AND c.week = k.week
                              AND c.job_id = p.job_id)) AS n_gone
  FROM keys k, span WHERE k.week <= span.last_week)
SELECT * FROM counts WHERE n_seen > 0 OR n_gone > 0"""
