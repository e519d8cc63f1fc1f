"""Reports over postings, costs and the warehouse tables.

All of them are aggregations with map-side partial aggregation, so a hot
country or city is combined before the shuffle. Exact medians use Spark's
``percentile``, whose partial state is a value -> count map (bounded by the
distinct salaries of a group, not its rows); approximate quantiles use the
mergeable ``percentile_approx`` sketch; approximate distinct counts use
HLL sketches, which are exact while a group holds few distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypay.functions import iso_date, utc_date, week_monday
from studypay.functions.parsing import parse_decimal
from studypay.operators import dense_rank_within, medians_within, null_safe_join
from studypay.plans.costs import typed_costs
from studypay.plans.costs import country_rates
from studypay.plans.warehouse import (
    currency_keys,
    dim_major,
    fact_education_cost,
    territory_keys,
    with_place,
    with_usd_salaries,
)
from studypay.plans.warehouse import (
    SQL_DECIMAL,
    SQL_ISO_DATE,
    _SQL_ATTRIBUTES,
    _SQL_COMPANIES,
    _SQL_JOB_FACT,
    _SQL_MAJOR,
    _SQL_SALARIED,
    _SQL_TERRITORY,
    _SQL_CURRENCY,
)
from studypay.session import materialize, run_concurrently
from studypay.sources.tables import Tables

#: HLL sketch size (log2 of buckets): relative standard error about 0.4%,
#: and exact counting while a group holds few distinct values.
HLL_LG_K = 16


def _salaried(t: Tables) -> DataFrame:
    return with_usd_salaries(t.postings, country_rates(t.cost_rows))


# --------------------------------------------------------------- costs vs pay


def city_cost_vs_salary(territory: DataFrame, edu_fact: DataFrame, job_fact: DataFrame) -> DataFrame:
    """Per territory: postings, mean known USD pay, mean tuition and rent, and their ratio."""
    pay = job_fact.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.avg(F.when(F.col("salary_mean") > 0, F.col("salary_mean"))).alias("avg_salary"),
    )
    cost = edu_fact.groupBy("location").agg(
        F.avg("Tuition_USD").alias("avg_tuition"), F.avg("Rent_USD").alias("avg_rent")
    )
    t = territory.select("TeritoryID", "Country", "City")
    out = t.join(pay, t["TeritoryID"] == pay["location"], "left").drop("location")
    out = out.join(cost, out["TeritoryID"] == cost["location"], "left").drop("location")
    return out.select(
        "TeritoryID",
        "Country",
        "City",
        F.coalesce(F.col("n_postings"), F.lit(0)).cast("long").alias("n_postings"),
        "avg_salary",
        "avg_tuition",
        "avg_rent",
        (F.col("avg_tuition") / F.col("avg_salary")).alias("tuition_to_salary"),
    )


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def study_payback_years(major: DataFrame, edu_fact: DataFrame, job_fact: DataFrame) -> DataFrame:
    """Years of the location's median known pay needed to repay each study offer."""
    d = major.select(F.col("UniversitiesID").alias("m_id"), F.col("Duration_Years").alias("d"))
    e = edu_fact.join(d, edu_fact["University"] == d["m_id"], "left")
    z = _zero_if_null
    total = F.col("d") * (z("Tuition_USD") + F.lit(12.0) * z("Rent_USD") + z("Insurance_USD")) + z("Visa_Fee_USD")
    medians = (
        job_fact.where(F.col("salary_mean") > 0)
        .groupBy(F.col("location").alias("j_loc"))
        .agg(F.percentile(F.col("salary_mean"), 0.5).alias("median_salary"))
    )
    out = e.join(medians, e["location"] == medians["j_loc"], "left")
    return out.select(
        "EducationID",
        "location",
        total.alias("total_cost"),
        "median_salary",
        (total / F.col("median_salary")).alias("payback_years"),
    )


def study_roi_by_country(territory: DataFrame, paybacks: DataFrame) -> DataFrame:
    """Per country: study offers, median total cost, median payback years and
    the share of offers whose location has known pay.

    ``paybacks`` is the result of :func:`study_payback_years`. Medians are exact
    and skip nulls, and a country of any size is spread over tasks; a country whose
    offers all lack pay gets a null median payback.
    """
    t = territory.select(F.col("TeritoryID").alias("_loc"), "Country")
    offers = materialize(paybacks.join(t, paybacks["location"] == t["_loc"], "left"))
    out = offers.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n_offers"), (F.count("median_salary") / F.count(F.lit(1))).alias("share_with_pay")
    )
    for value, name in (("total_cost", "median_total_cost"), ("payback_years", "median_payback_years")):
        out = null_safe_join(out, medians_within(offers, ["Country"], value, name), [("Country", "Country")], keep_right=[name])
    return out.select("Country", "n_offers", "median_total_cost", "median_payback_years", "share_with_pay")


def study_roi_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: per country, what studying costs and how long local pay takes to repay it."""
    w = offers_and_pay(spark, root)
    paybacks = study_payback_years(w["DimMajor"], w["fact_education_cost"], w["fact_job_postings"])
    return study_roi_by_country(w["DimTerritory"], paybacks)


def offers_and_pay(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """What comparing study costs with pay needs of the warehouse.

    Territories (without coordinates), programmes and both facts, of which the job
    fact holds only location and salary_mean. Companies are not numbered: a posting
    without one is dropped, as in the full fact.
    """
    t = Tables(spark, root)
    costs = typed_costs(t.cost_rows)
    territory, major, currency = run_concurrently([
        lambda: materialize(territory_keys(costs)), lambda: materialize(dim_major(costs)), lambda: materialize(currency_keys(costs)),
    ])
    placed = with_place(_salaried(t).where("company is not null"))
    jobs = null_safe_join(placed, territory, [("_country", "Country"), ("_city", "City")], how="inner", keep_right=["TeritoryID"])
    return {
        "DimTerritory": territory, "DimMajor": major, "fact_education_cost": fact_education_cost(costs, territory, major, currency),
        "fact_job_postings": jobs.select(F.col("TeritoryID").alias("location"), F.col("salary_mean_usd").alias("salary_mean")),
    }


def city_cost_vs_salary_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: per territory: postings, mean known USD pay, mean tuition and rent, and their ratio."""
    w = offers_and_pay(spark, root)
    return city_cost_vs_salary(w["DimTerritory"], w["fact_education_cost"], w["fact_job_postings"])


def study_payback_years_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: years of the location's median known pay needed to repay each study offer."""
    w = offers_and_pay(spark, root)
    return study_payback_years(w["DimMajor"], w["fact_education_cost"], w["fact_job_postings"])


# ------------------------------------------------------------------ pay stats


def salary_by_category_country(salaried: DataFrame) -> DataFrame:
    """USD pay statistics per (country_name, category); only known pay is averaged."""
    s = F.when(F.col("salary_mean_usd") > 0, F.col("salary_mean_usd"))
    return salaried.groupBy("country_name", "category").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count(s).alias("n_salaried"),
        F.avg(s).alias("avg_salary"),
        F.min(s).alias("min_salary"),
        F.max(s).alias("max_salary"),
    )


def salary_by_category_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: uSD pay statistics per (country_name, category); only known pay is averaged."""
    return salary_by_category_country(_salaried(Tables(spark, root)))


def salary_quantiles_by_city(salaried: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of known USD pay per location.

    ``percentile_approx`` returns values of the group whose rank is within
    ``n / accuracy`` of the exact rank, far inside a one-percent budget.
    """
    s = salaried.where(F.col("salary_mean_usd") > 0)
    q = F.percentile_approx("salary_mean_usd", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = s.groupBy("country_name", "city_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "country_name", "city_name", "n",
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def salary_quantiles_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: approximate quartiles and 90th percentile of known USD pay per location."""
    return salary_quantiles_by_city(_salaried(Tables(spark, root)))


def salary_trend_weekly(salaried: DataFrame) -> DataFrame:
    """Weekly median known USD pay per category and its change from the previous week with data."""
    s = salaried.where(F.col("salary_mean_usd") > 0).select(
        "category", week_monday("fetched_at").alias("week"), "salary_mean_usd"
    )
    agg = s.groupBy("category", "week").agg(
        F.count(F.lit(1)).alias("n_salaried"),
        F.percentile(F.col("salary_mean_usd"), 0.5).alias("median_salary"),
    )
    # One row per category and week: the window holds weeks, not postings.
    w = Window.partitionBy("category").orderBy("week")
    return agg.withColumn("change", F.col("median_salary") - F.lag("median_salary").over(w))


def salary_trend_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: weekly median known USD pay per category and its change from the previous week with data."""
    return salary_trend_weekly(_salaried(Tables(spark, root)))


# ------------------------------------------------------------------- volumes


def weekly_postings_by_country(postings: DataFrame) -> DataFrame:
    """Sightings, distinct posting ids and salaried sightings per country and fetch week."""
    p = postings.select(
        "country_name", week_monday("fetched_at").alias("week"), "job_id",
        (F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()).alias("has_salary"),
    )
    return p.groupBy("country_name", "week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("job_id").alias("n_jobs"),
        F.count_if("has_salary").alias("n_salaried"),
    )


def weekly_postings_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: sightings, distinct posting ids and salaried sightings per country and fetch week."""
    return weekly_postings_by_country(Tables(spark, root).postings)


def distinct_companies_by_country(postings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows and approximate distinct employer names per country.

    The sketch skips empty text, so every name gets a leading character.
    """
    return postings.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "company"), lg_k)).alias("approx_companies"),
    )


def distinct_companies_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: rows and approximate distinct employer names per country."""
    return distinct_companies_by_country(Tables(spark, root).postings)


def distinct_jobs_weekly_approx(postings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows and approximate distinct posting ids per country and fetch week."""
    p = postings.select("country_name", week_monday("fetched_at").alias("week"), "job_id")
    return p.groupBy("country_name", "week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "job_id"), lg_k)).alias("approx_jobs"),
    )


def distinct_jobs_weekly_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: rows and approximate distinct posting ids per country and fetch week."""
    return distinct_jobs_weekly_approx(Tables(spark, root).postings)


def top_companies_by_city(postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` employers with most postings per location; ties by name.

    Counts are combined map-side first; the rank filter lets Spark keep only
    the top ``k`` per location inside each partition before the shuffle.
    """
    counts = (
        postings.where(F.col("company").isNotNull())
        .groupBy("country_name", "city_name", "company")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )
    w = Window.partitionBy("country_name", "city_name").orderBy(F.desc("n_postings"), F.asc("company"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country_name", "city_name", F.col("rank").cast("int"), "company", "n_postings")


def top_companies_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: the ``k`` employers with most postings per location; ties by name."""
    return top_companies_by_city(Tables(spark, root).postings)


def contract_mix_by_country(postings: DataFrame) -> DataFrame:
    """Postings per contract time value and country, as a pivot."""
    kind = (
        F.when(F.col("contract_time").isNull(), F.lit("no_value"))
        .when(F.col("contract_time").isin("full_time", "part_time", "unknown"), F.col("contract_time"))
        .otherwise(F.lit("other"))
    )
    values = ["full_time", "part_time", "unknown", "no_value", "other"]
    pivoted = postings.select("country_name", kind.alias("kind")).groupBy("country_name").pivot("kind", values).count()
    return pivoted.select("country_name", *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values])


def contract_mix_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: postings per contract time value and country, as a pivot."""
    return contract_mix_by_country(Tables(spark, root).postings)


def posting_age_by_city(postings: DataFrame) -> DataFrame:
    """Days from a posting's creation date to its UTC fetch date, per location."""
    age = F.datediff(utc_date("fetched_at"), iso_date("created_at"))
    p = postings.select("country_name", "city_name", age.alias("age")).where(F.col("age").isNotNull())
    return p.groupBy("country_name", "city_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("age").alias("avg_age"),
        F.max("age").cast("int").alias("max_age"),
        F.count_if(F.col("age") > 30).alias("n_over_30"),
    )


def posting_age_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: days from a posting's creation date to its UTC fetch date, per location."""
    return posting_age_by_city(Tables(spark, root).postings)


# ---------------------------------------------------------------------- costs


def education_cost_rollup(cost_rows: DataFrame) -> DataFrame:
    """Cost totals per city, per country and overall, in one grouping-sets pass."""
    c = typed_costs(cost_rows)
    agg = c.rollup("Country", "City").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("Tuition_USD").alias("avg_tuition"),
        F.avg("Rent_USD").alias("avg_rent"),
        F.max("Tuition_USD").alias("max_tuition"),
    )
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "country").otherwise("all")
    return agg.select(level.alias("level"), "Country", "City", "n_rows", "avg_tuition", "avg_rent", "max_tuition")


def education_cost_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: cost totals per city, per country and overall, in one grouping-sets pass."""
    return education_cost_rollup(Tables(spark, root).cost_rows)


def program_tuition_rank(cost_rows: DataFrame) -> DataFrame:
    """Dense rank of tuition within each country and its share of the country's maximum.

    Only distinct (country, tuition) pairs are ranked, spread over range
    buckets, so a country holding most rows is still ranked by many tasks.
    """
    c = cost_rows.select("line_no", "Country", parse_decimal("Tuition_USD").alias("Tuition_USD"))
    c = c.where(F.col("Tuition_USD").isNotNull() & F.col("Country").isNotNull())
    ranked = dense_rank_within(c, ["Country"], "Tuition_USD", "rank_in_country")
    top = c.groupBy(F.col("Country").alias("_c")).agg(F.max("Tuition_USD").alias("_max"))
    out = ranked.join(top, ranked["Country"] == top["_c"], "left")
    share = F.when(F.col("_max") != 0, F.col("Tuition_USD") / F.col("_max"))
    return out.select("line_no", "Country", "Tuition_USD", "rank_in_country", share.alias("share_of_max"))


def program_tuition_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: dense rank of tuition within each country and its share of the country's maximum."""
    return program_tuition_rank(Tables(spark, root).cost_rows)


# ------------------------------------------------------------ sampling, tops


def sample_postings_by_country(postings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``, seeded.

    The draw is a 53-bit hash of (seed, src_ord) mapped to [0, 1), so the same seed
    keeps the same rows under any partitioning, and every country is sampled
    at the same rate.
    """
    scale = float(2**53)
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("src_ord")), F.lit(2**53)) / F.lit(scale)
    return postings.where(u < F.lit(float(fraction)))


def sample_postings_by_country_job(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Over the tables in ``root``: each row kept independently with probability ``fraction``, seeded."""
    return sample_postings_by_country(Tables(spark, root).postings, fraction, seed)


def frequent_titles(postings: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles making up at least ``share`` of all sightings, with their counts.

    Counts are combined map-side, so only one partial count per title and
    partition crosses the network; the total is a single extra aggregate.
    The counts reported are exact, which is within any approximation budget.
    """
    total = postings.agg(F.count(F.lit(1))).scalar()
    counts = postings.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(share) * total)


def frequent_titles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: titles making up at least ``share`` of all sightings, with their counts."""
    return frequent_titles(Tables(spark, root).postings)



# ------------------------------------------------------------ results as SQL
# DuckDB statements over the stored tables that state what the reports return.


_SQL_WEEK = "CAST(date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS DATE)"

SALARY_BY_CATEGORY_COUNTRY_SQL = f"""WITH {_SQL_SALARIED}
SELECT country_name, category, count(*) AS n_postings, count(*) FILTER (WHERE salary_mean_usd > 0) AS n_salaried,
       avg(salary_mean_usd) FILTER (WHERE salary_mean_usd > 0) AS avg_salary,
       min(salary_mean_usd) FILTER (WHERE salary_mean_usd > 0) AS min_salary,
       max(salary_mean_usd) FILTER (WHERE salary_mean_usd > 0) AS max_salary
FROM usd GROUP BY country_name, category"""

WEEKLY_POSTINGS_BY_COUNTRY_SQL = f"""SELECT country_name, {_SQL_WEEK} AS week, count(*) AS n_rows,
       count(DISTINCT job_id) AS n_jobs,
       count(*) FILTER (WHERE salary_min IS NOT NULL OR salary_max IS NOT NULL) AS n_salaried
FROM postings GROUP BY ALL"""

SALARY_TREND_WEEKLY_SQL = f"""WITH {_SQL_SALARIED},
w AS (SELECT category, {_SQL_WEEK} AS week, count(*) AS n_salaried, median(salary_mean_usd) AS median_salary
      FROM usd WHERE salary_mean_usd > 0 GROUP BY ALL)
SELECT *, median_salary - lag(median_salary) OVER (PARTITION BY category ORDER BY week) AS change FROM w"""

CONTRACT_MIX_BY_COUNTRY_SQL = """SELECT country_name,
       count(*) FILTER (WHERE contract_time = 'full_time') AS full_time,
       count(*) FILTER (WHERE contract_time = 'part_time') AS part_time,
       count(*) FILTER (WHERE contract_time = 'unknown') AS unknown,
       count(*) FILTER (WHERE contract_time IS NULL) AS no_value,
       count(*) FILTER (WHERE contract_time NOT IN ('full_time', 'part_time', 'unknown')) AS other
FROM postings GROUP BY country_name"""

TOP_COMPANIES_BY_CITY_SQL = """SELECT * FROM (
  SELECT country_name, city_name,
         CAST(row_number() OVER (PARTITION BY country_name, city_name ORDER BY count(*) DESC, company) AS INTEGER) AS rank,
         company, count(*) AS n_postings
  FROM postings WHERE company IS NOT NULL GROUP BY country_name, city_name, company)
WHERE rank <= 10"""

POSTING_AGE_BY_CITY_SQL = f"""SELECT country_name, city_name, count(*) AS n, avg(age) AS avg_age,
       CAST(max(age) AS INTEGER) AS max_age, count(*) FILTER (WHERE age > 30) AS n_over_30
FROM (SELECT country_name, city_name,
             date_diff('day', {SQL_ISO_DATE.format(c='created_at')}, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS age
      FROM postings) WHERE age IS NOT NULL GROUP BY ALL"""

EDUCATION_COST_ROLLUP_SQL = f"""WITH c AS (
  SELECT NULLIF(Country, '') AS Country, NULLIF(City, '') AS City,
         {SQL_DECIMAL.format(c='Tuition_USD')} AS t, {SQL_DECIMAL.format(c='Rent_USD')} AS r FROM cost_rows)
SELECT CASE grouping(Country, City) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       Country, City, count(*) AS n_rows, avg(t) AS avg_tuition, avg(r) AS avg_rent, max(t) AS max_tuition
FROM c GROUP BY ROLLUP (Country, City)"""

PROGRAM_TUITION_RANK_SQL = f"""WITH c AS (SELECT line_no, Country, {SQL_DECIMAL.format(c='Tuition_USD')} AS Tuition_USD
                                       FROM cost_rows)
SELECT line_no, Country, Tuition_USD,
       CAST(dense_rank() OVER (PARTITION BY Country ORDER BY Tuition_USD) AS INTEGER) AS rank_in_country,
       Tuition_USD / NULLIF(max(Tuition_USD) OVER (PARTITION BY Country), 0) AS share_of_max
FROM c WHERE Tuition_USD IS NOT NULL AND Country IS NOT NULL"""

CITY_COST_VS_SALARY_SQL = f"""WITH {_SQL_TERRITORY}, {_SQL_MAJOR}, {_SQL_SALARIED}, {_SQL_COMPANIES}, {_SQL_ATTRIBUTES},
{_SQL_CURRENCY},
jobs AS ({_SQL_JOB_FACT}),
edu AS (
  SELECT t.TeritoryID AS location, c.Tuition_USD, c.Rent_USD FROM costs c
  JOIN dim_territory t ON c.Country IS NOT DISTINCT FROM t.Country AND c.City IS NOT DISTINCT FROM t.City),
pay AS (SELECT location, count(*) AS n, avg(salary_mean) FILTER (WHERE salary_mean > 0) AS s FROM jobs GROUP BY location),
cost AS (SELECT location, avg(Tuition_USD) AS tu, avg(Rent_USD) AS re FROM edu GROUP BY location)
SELECT t.TeritoryID, t.Country, t.City, coalesce(p.n, 0) AS n_postings, p.s AS avg_salary, c.tu AS avg_tuition,
       c.re AS avg_rent, c.tu / p.s AS tuition_to_salary
FROM dim_territory t LEFT JOIN pay p ON t.TeritoryID = p.location LEFT JOIN cost c ON t.TeritoryID = c.location"""

STUDY_ROI_BY_COUNTRY_SQL = f"""WITH {_SQL_TERRITORY}, {_SQL_MAJOR}, {_SQL_SALARIED}, {_SQL_COMPANIES}, {_SQL_ATTRIBUTES},
jobs AS ({_SQL_JOB_FACT}),
edu AS (
  SELECT c.*, t.TeritoryID AS location, m.Duration_Years AS d FROM costs c
  JOIN dim_territory t ON c.Country IS NOT DISTINCT FROM t.Country AND c.City IS NOT DISTINCT FROM t.City
  LEFT JOIN dim_major m ON c.University IS NOT DISTINCT FROM m.UniversityName AND c.Program IS NOT DISTINCT FROM m.Program
       AND c.Level IS NOT DISTINCT FROM m.Degree AND c.Duration_Years IS NOT DISTINCT FROM m.Duration_Years),
med AS (SELECT location, quantile_cont(salary_mean, 0.5) AS median_salary FROM jobs WHERE salary_mean > 0 GROUP BY location),
pay AS (
  SELECT e.location,
         e.d * (coalesce(e.Tuition_USD, 0) + 12 * coalesce(e.Rent_USD, 0) + coalesce(e.Insurance_USD, 0))
           + coalesce(e.Visa_Fee_USD, 0) AS total_cost,
         m.median_salary
  FROM edu e LEFT JOIN med m ON e.location = m.location)
SELECT t.Country, count(*) AS n_offers, quantile_cont(p.total_cost, 0.5) AS median_total_cost,
       quantile_cont(p.total_cost / p.median_salary, 0.5) AS median_payback_years,
       count(p.median_salary) / count(*) AS share_with_pay
FROM pay p LEFT JOIN dim_territory t ON p.location = t.TeritoryID GROUP BY t.Country"""

STUDY_PAYBACK_YEARS_SQL = f"""WITH {_SQL_TERRITORY}, {_SQL_MAJOR}, {_SQL_SALARIED}, {_SQL_COMPANIES}, {_SQL_ATTRIBUTES},
{_SQL_CURRENCY},
jobs AS ({_SQL_JOB_FACT}),
edu AS (
  SELECT row_number() OVER (ORDER BY c.line_no, t.TeritoryID) AS EducationID, t.TeritoryID AS location,
         m.Duration_Years AS d, c.Tuition_USD, c.Rent_USD, c.Insurance_USD, c.Visa_Fee_USD
  FROM costs c
  LEFT JOIN dim_territory t ON c.Country IS NOT DISTINCT FROM t.Country AND c.City IS NOT DISTINCT FROM t.City
  LEFT JOIN dim_major m ON c.University IS NOT DISTINCT FROM m.UniversityName AND c.Program IS NOT DISTINCT FROM m.Program
       AND c.Level IS NOT DISTINCT FROM m.Degree AND c.Duration_Years IS NOT DISTINCT FROM m.Duration_Years),
med AS (SELECT location, quantile_cont(salary_mean, 0.5) AS median_salary FROM jobs WHERE salary_mean > 0 GROUP BY location)
SELECT e.EducationID, e.location,
       e.d * (coalesce(e.Tuition_USD, 0) + 12 * coalesce(e.Rent_USD, 0) + coalesce(e.Insurance_USD, 0))
         + coalesce(e.Visa_Fee_USD, 0) AS total_cost,
       m.median_salary,
       (e.d * (coalesce(e.Tuition_USD, 0) + 12 * coalesce(e.Rent_USD, 0) + coalesce(e.Insurance_USD, 0))
         + coalesce(e.Visa_Fee_USD, 0)) / m.median_salary AS payback_years
FROM edu e LEFT JOIN med m ON e.location = m.location"""
