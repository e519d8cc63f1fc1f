"""Keep the job fact's active flag true: switch off postings that later searches no longer find."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypay.functions import week_monday
from studypay.plans.pages import postings_from_pages, search_results
from studypay.plans.refresh import load_tables
from studypay.plans.warehouse import build_warehouse
from studypay.session import fresh_dir, materialize
from studypay.sources.store import TableStore
from studypay.sources.tables import Tables

PLACE = ["country_code", "city"]


def complete_runs(pages: DataFrame) -> DataFrame:
    """Each location's latest week whose search went on to its true end: ``complete_week``.

    ``pages`` holds the location, week, page, page_id, status and n_results (null
    without a results array). A run is complete when its first page that yields no
    postings is a successful, empty one and no page before it is missing.
    """
    run = [*PLACE, "week"]
    copies = Window.partitionBy(*run, "page").orderBy("page_id")
    counted = pages.withColumn("copy", F.row_number().over(copies)).where("copy = 1 and page >= 1")
    stops = (F.col("status") != 200) | F.coalesce(F.col("n_results"), F.lit(0)).eqNullSafe(0)
    ends = F.when(stops, F.struct("page", ((F.col("status") == 200) & F.col("n_results").eqNullSafe(0)).alias("empty")))
    in_order = Window.partitionBy(*run).orderBy("page")
    placed = counted.select(*run, "page", ends.alias("end"), F.row_number().over(in_order).alias("place"))
    # The first stopping page is the ``page``-th of its run exactly when no page before it is missing.
    first = placed.where("end is not null").groupBy(*run).agg(F.min(F.struct("page", "end", "place")).alias("first"))
    return first.where("first.end.empty and first.place = first.page").groupBy(*PLACE).agg(F.max("week").alias("complete_week"))


def posting_activity(search_pages: DataFrame) -> DataFrame:
    """Per posting id: the last week any location listed it (``last_week``) and ``is_active``.

    An id is gone (0) when every location that ever listed it has a complete run in
    a week after its own last listing. A failed or unfinished run proves nothing.
    Bodies are parsed once; only ids and counts are kept.
    """
    results = search_results(F.col("body"))
    ids = F.transform(results, lambda e: F.try_variant_get(e, "$.id", "string"))
    pages = materialize(search_pages.select(
        *PLACE, week_monday("fetched_at").alias("week"), "page", "page_id", "status",
        F.when(results.isNotNull(), F.size(results)).alias("n_results"), ids.alias("ids"),
    ))
    listed = pages.where("status = 200").select(*PLACE, "week", F.explode("ids").alias("job_id")).where("job_id is not null")
    last = listed.groupBy(*PLACE, "job_id").agg(F.max("week").alias("last_listed"))
    met = last.join(complete_runs(pages), PLACE, "left")
    gone = F.coalesce(F.col("complete_week") > F.col("last_listed"), F.lit(False))
    return met.groupBy("job_id").agg(
        F.max("last_listed").alias("last_week"), F.when(F.every(gone), 0).otherwise(1).alias("is_active")
    )


def set_active_flags(store: TableStore, activity: DataFrame) -> DataFrame:
    """Set ``is_active`` in the stored job fact; returns the state of every posting id in it.

    Only parts of the fact in which a flag changes are rewritten, and all of them
    take effect with one commit. Other columns, rows without an id and ids that
    ``activity`` does not know stay as they are.
    """
    known = activity.select("job_id", F.col("is_active").alias("_now"))
    parts, changed = [], False
    for part in store.parts:
        if part.table_name == "fact_job_postings":
            held = store.read(part.table_name, [part])
            met = held.join(known, "job_id", "left")
            if not met.where("_now <> is_active").isEmpty():
                fresh = met.withColumn("is_active", F.coalesce("_now", "is_active")).select(*held.columns)
                part, changed = store.write(part.table_name, part.week, fresh, part.checksum), True
        parts.append(part)
    if changed:
        store.commit(parts)
    ids = store.read("fact_job_postings").where("job_id is not null").select("job_id").distinct()
    return activity.join(ids, "job_id").select("job_id", "last_week", "is_active")


def refresh_active_flags_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the warehouse from the stored pages into ``target``, then set the job fact's active flags."""
    t = Tables(spark, root)
    store = TableStore(spark, target or fresh_dir(spark, "active_postings"))
    if not store.parts:
        postings = materialize(postings_from_pages(t.search_pages, t.country_map))
        load_tables(store, build_warehouse(t.cost_rows, postings), t.search_pages.agg(F.max(week_monday("fetched_at"))).first()[0])
    return set_active_flags(store, materialize(posting_activity(t.search_pages)))
