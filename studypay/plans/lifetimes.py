"""How long jobs stay advertised, and which postings advertise the same job again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypay.functions import week_monday
from studypay.operators.ranges import chain_by_gap
from studypay.sources.tables import Tables

#: A job advertised again within this many days of its last sighting is the same job.
REPOST_DAYS = 28


def reposted_jobs(postings: DataFrame, days: int = REPOST_DAYS, rows_per_bucket: int = 200_000) -> DataFrame:
    """Chain posting ids that advertise one job: same title, employer and place, within ``days`` of each other.

    Each id counts with its earliest sighting's texts, compared in lower case
    without outer spaces; ids without a title or employer are left out. An id
    continues the job while it starts at most ``days`` after the latest sighting of
    all alike ids before it. A job posted under very many ids is chained in ranges.
    Columns: job_id, first_job_id (the id that opened the job), posting_no,
    first_seen, last_seen.
    """
    fields = ["title", "company", "country_name", "city_name"]
    ids = postings.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min_by(F.struct("src_ord", *fields), F.struct("fetched_at", "src_ord")).alias("first"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    )
    plain = {f: F.lower(F.trim(F.col(f"first.{f}"))).alias(f) for f in fields}
    ids = ids.select("job_id", "first_seen", "last_seen", F.col("first.src_ord").alias("src_ord"), *plain.values())
    ids = ids.where(~F.col("title").isin("", "unknown") & ~F.col("company").isin("", "unknown"))
    gap = F.make_dt_interval(F.lit(days))
    chained = chain_by_gap(ids, fields, "first_seen", "last_seen", gap, "job_id", ["src_ord", "job_id"], rows_per_bucket)
    return chained.select(
        "job_id", F.col("chain_first").alias("first_job_id"), F.col("chain_position").cast("long").alias("posting_no"),
        "first_seen", "last_seen",
    )


def reposted_jobs_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: posting ids linked to the job that they advertise again."""
    return reposted_jobs(Tables(spark, root).postings)


def posting_survival(postings: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per category, of the share of postings still online after each week.

    An id lives from its first to its last sighted week. Ids still sighted in the
    table's last week are open: they count as at risk but never as gone. Ids are
    reduced to counts per (category, life) before anything is accumulated, so a
    category of any size is a few rows. Columns: category, week_no, n_at_risk,
    n_gone, share_online.
    """
    week = week_monday("fetched_at")
    last_week = postings.agg(F.max(week)).scalar()
    ids = postings.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min_by(F.struct("category"), F.struct("fetched_at", "src_ord")).alias("first"),
        F.min(week).alias("born"), F.max(week).alias("seen"),
    )
    life = (F.datediff("seen", "born") / 7 + 1).cast("int")
    lives = ids.groupBy(F.col("first.category").alias("category"), life.alias("life")).agg(
        F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("seen") < last_week).alias("n_gone")
    )
    # Weeks in which no life ends get a row of their own, up to the next longer life.
    ordered = Window.partitionBy("category").orderBy("life")
    steps = F.sequence(F.coalesce(F.lag("life").over(ordered), F.lit(0)) + 1, F.col("life"))
    longer = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weeks = lives.select("category", "life", "n_gone", F.sum("n_ids").over(longer).alias("n_at_risk"), steps.alias("steps"))
    weeks = weeks.select("category", "life", "n_at_risk", "n_gone", F.explode("steps").alias("week_no"))
    weeks = weeks.withColumn("n_gone", F.when(F.col("week_no") == F.col("life"), F.col("n_gone")).otherwise(0))
    so_far = Window.partitionBy("category").orderBy("week_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("n_gone") / F.col("n_at_risk")).over(so_far)
    return weeks.select("category", "week_no", "n_at_risk", "n_gone", share.alias("share_online"))


def posting_survival_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: per category, the estimated share of postings online after each week."""
    return posting_survival(Tables(spark, root).postings)


#: DuckDB statements stating what the jobs above return.
REPOSTED_JOBS_SQL = """WITH ids AS (
  SELECT job_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
         first(src_ord ORDER BY fetched_at, src_ord) AS ord,
         first(lower(trim(title, ' ')) ORDER BY fetched_at, src_ord) AS t,
         first(lower(trim(company, ' ')) ORDER BY fetched_at, src_ord) AS c,
         first(lower(trim(country_name, ' ')) ORDER BY fetched_at, src_ord) AS n,
         first(lower(trim(city_name, ' ')) ORDER BY fetched_at, src_ord) AS l
  FROM postings WHERE job_id IS NOT NULL GROUP BY job_id),
named AS (SELECT * FROM ids WHERE t NOT IN ('', 'unknown') AND c NOT IN ('', 'unknown')),
ends AS (
  SELECT *, max(last_seen) OVER (PARTITION BY t, c, n, l ORDER BY first_seen, ord, job_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended FROM named),
jobs AS (
  SELECT *, sum(CASE WHEN ended IS NULL OR first_seen > ended + INTERVAL 28 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY t, c, n, l ORDER BY first_seen, ord, job_id) AS job FROM ends)
SELECT job_id, first(job_id) OVER w AS first_job_id, row_number() OVER w AS posting_no, first_seen, last_seen
FROM jobs WINDOW w AS (PARTITION BY t, c, n, l, job ORDER BY first_seen, ord, job_id)"""

_WEEK = "CAST(date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS DATE)"
POSTING_SURVIVAL_SQL = f"""WITH ids AS (
  SELECT job_id, first(category ORDER BY fetched_at, src_ord) AS category,
         (max({_WEEK}) - min({_WEEK})) // 7 + 1 AS life,
         max({_WEEK}) = (SELECT max({_WEEK}) FROM postings) AS open
  FROM postings WHERE job_id IS NOT NULL GROUP BY job_id),
spans AS (SELECT category, unnest(range(1, max(life) + 1)) AS week_no FROM ids GROUP BY category),
counts AS (
  SELECT s.category, s.week_no, count(*) FILTER (i.life >= s.week_no) AS n_at_risk,
         count(*) FILTER (i.life = s.week_no AND NOT i.open) AS n_gone
  FROM spans s JOIN ids i ON i.category IS NOT DISTINCT FROM s.category GROUP BY s.category, s.week_no)
SELECT c.category, CAST(c.week_no AS INTEGER) AS week_no, c.n_at_risk, c.n_gone,
       (SELECT product(1 - e.n_gone / e.n_at_risk) FROM counts e
        WHERE e.category IS NOT DISTINCT FROM c.category AND e.week_no <= c.week_no) AS share_online
FROM counts c"""
