"""Fetch jobs: up to five pages per search location, and the weekly first-page fan-out."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studypay.functions import raw_file_name
from studypay.plans.locations import DEFAULT_SEARCH_BASE, ingestion_targets, search_locations
from studypay.sources.fetch import Transport, fetch_and_store, fetch_pages

#: Headers sent with the weekly first-page requests.
FIRST_PAGE_HEADERS = {"Accept": "application/json", "Content-Type": "application/json"}


def fetch_search_pages(
    cost_rows: DataFrame,
    country_map: DataFrame,
    transport: Transport,
    target: str,
    base: str = DEFAULT_SEARCH_BASE,
    throttle_s: float = 1.0,
    parallelism: int = 8,
) -> DataFrame:
    """Fetch up to five pages per search location, stop rule on, and store them."""
    locations = search_locations(cost_rows, country_map).withColumnRenamed("Country", "country_name")
    pages = fetch_pages(locations, transport, base, max_pages=5, throttle_s=throttle_s, parallelism=parallelism)
    return fetch_and_store(pages, target)


def fetch_first_pages(
    cost_rows: DataFrame,
    country_map: DataFrame,
    transport: Transport,
    target: str,
    base: str = DEFAULT_SEARCH_BASE,
    headers: Mapping[str, str] = FIRST_PAGE_HEADERS,
    parallelism: int = 8,
) -> DataFrame:
    """One first-page request per ingestion target, keeping every response whole.

    No stop rule, no retry and no pause: one request per target. Adds the
    landing ``file_name`` of each response.
    """
    targets = ingestion_targets(cost_rows, country_map)
    names = country_map.select(F.col("country_code").alias("_code"), F.col("country_name"))
    located = targets.join(names, targets["CountryCode"] == names["_code"], "left").select(
        F.col("CountryCode").alias("country_code"), "country_name", "City"
    )
    pages = fetch_pages(
        located, transport, base, max_pages=1, headers=headers, throttle_s=0.0, parallelism=parallelism, stop_rule=False
    )
    stored = fetch_and_store(pages, target)
    return stored.withColumn("file_name", raw_file_name("country_code", "city"))
