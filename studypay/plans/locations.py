"""Search locations, ingestion targets and the requests sent for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.functions import null_if_empty, raw_file_name, search_url
from studypay.lookups import country_currency
from studypay.operators import assign_keys, first_seen, shuffle_order
from studypay.sources.tables import Tables

#: Service root used when a job is not given one.
DEFAULT_SEARCH_BASE = "https://jobs.example.org/api/jobs"


def search_locations(cost_rows: DataFrame, country_map: DataFrame) -> DataFrame:
    """Distinct (Country, City) of supported countries in first-seen order.

    Countries match ``country_map.country_name`` exactly. A null or empty
    city is kept as one null location (no request is sent for it later).
    Columns: search_order, Country, City, country_code.
    """
    cm = country_map.select(F.col("country_name").alias("_name"), "country_code")
    rows = cost_rows.select("line_no", "Country", null_if_empty("City").alias("City"))
    supported = rows.join(cm, rows["Country"] == cm["_name"], "inner")
    firsts = first_seen(supported, ["Country", "City", "country_code"], "line_no")
    keyed = assign_keys(firsts, "search_order", "first_ord")
    return keyed.select("search_order", "Country", "City", "country_code")


def search_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: distinct (Country, City) of supported countries in first-seen order."""
    t = Tables(spark, root)
    return search_locations(t.cost_rows, t.country_map)


def shuffle_locations(locations: DataFrame, seed: int) -> DataFrame:
    """Search locations in a seeded random order, numbered 1..n as ``shuffle_rank``.

    The order is a hash of (seed, Country, City), tie-broken by the text, so
    it does not depend on partitioning or the number of workers.
    """
    keyed = locations.select("Country", "City", "country_code", shuffle_order(seed, ["Country", "City"]).alias("_h"))
    ranked = assign_keys(keyed, "shuffle_rank", "_h", tiebreak=["Country", "City"])
    return ranked.select("shuffle_rank", "Country", "City", "country_code")


def shuffle_locations_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Over the tables in ``root``: search locations in a seeded random order, numbered 1..n as ``shuffle_rank``."""
    return shuffle_locations(search_locations_job(spark, root), seed)


def ingestion_targets(cost_rows: DataFrame, country_map: DataFrame) -> DataFrame:
    """Distinct (City, CountryCode) for known cities of supported countries; the city is kept as written."""
    cm = country_map.select(F.col("country_name").alias("_name"), F.col("country_code").alias("CountryCode"))
    rows = cost_rows.select("Country", "City").where(F.col("City").isNotNull() & (F.col("City") != ""))
    return rows.join(cm, rows["Country"] == cm["_name"], "inner").select("City", "CountryCode").distinct()


def ingestion_targets_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: distinct (City, CountryCode) for known cities of supported countries."""
    t = Tables(spark, root)
    return ingestion_targets(t.cost_rows, t.country_map)


def search_requests(targets: DataFrame, base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """First-page request address and landing file name per ingestion target."""
    return targets.select(
        "CountryCode",
        "City",
        search_url(base, "CountryCode", "City", 1).alias("url"),
        raw_file_name("CountryCode", "City").alias("file_name"),
    )


def search_requests_job(spark: SparkSession, root: str, base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """Over the tables in ``root``: first-page request address and landing file name per ingestion target."""
    return search_requests(ingestion_targets_job(spark, root), base)


def country_currency_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: the country lookup with USD where no currency is known."""
    return country_currency(Tables(spark, root).country_map)


#: DuckDB statements stating what the location builders return.
SEARCH_LOCATIONS_SQL = """SELECT row_number() OVER (ORDER BY min(c.line_no)) AS search_order, c.Country,
       NULLIF(c.City, '') AS City, m.country_code
FROM cost_rows c JOIN country_map m ON c.Country = m.country_name
GROUP BY c.Country, NULLIF(c.City, ''), m.country_code"""

INGESTION_TARGETS_SQL = """SELECT DISTINCT c.City, m.country_code AS CountryCode
FROM cost_rows c JOIN country_map m ON c.Country = m.country_name
WHERE c.City IS NOT NULL AND c.City <> ''"""

COUNTRY_CURRENCY_SQL = """SELECT country_code, country_name, coalesce(currency, 'USD') AS currency,
       currency IS NOT NULL AS has_own_currency FROM country_map"""
