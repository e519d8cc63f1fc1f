"""Distributed page fetcher for the job-search service.

Locations are spread over a bounded number of tasks; each task walks its
locations' pages in order with an injected transport, so credentials stay in
the transport and never enter a column, and tests replay stored responses
without a network. A task hands on every page as it arrives and never holds more
than one. Fetching has side effects, so callers persist the pages (see
:func:`fetch_and_store`) before using them.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studypay.functions import search_url
from studypay.session import materialize

#: ``transport(url, headers, timeout_s) -> (status, body, error)``.
Transport = Callable[[str, Mapping[str, str], float], "tuple[int, str | None, str | None]"]

PAGE_COLUMNS = ("country_code", "country_name", "city", "page", "status", "body", "error", "fetched_at")

PAGES_SCHEMA = (
    "country_code string, country_name string, city string, page int, status int, body string, error string, "
    "fetched_at timestamp"
)

ARROW_TYPES = (
    pa.string(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.timestamp("us", tz="UTC"),
)

_PAGE = "__page__"


def has_results(body: str | None) -> bool:
    """True when a body is JSON with a non-empty ``results`` array."""
    if body is None:
        return False
    try:
        results = json.loads(body).get("results")
    except (ValueError, AttributeError):
        return False
    return isinstance(results, list) and len(results) > 0


def _fetch_partition(
    transport: Transport, headers: Mapping[str, str], max_pages: int, timeout_s: float, throttle_s: float, stop_rule: bool
):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rec in (row for batch in batches for row in batch.to_pylist()):
            for page in range(1, max_pages + 1):
                url = rec["url_template"].replace(_PAGE, str(page))
                try:
                    status, body, error = transport(url, headers, timeout_s)
                except Exception as exc:
                    status, body, error = 0, None, type(exc).__name__
                place = [rec["country_code"], rec["country_name"], rec["city"]]
                # Every page leaves the task as soon as it is there.
                row = [*place, page, int(status), body, error, dt.datetime.now(dt.timezone.utc)]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, ARROW_TYPES)], names=PAGE_COLUMNS)
                full = status == 200 and has_results(body)
                if full and throttle_s > 0:
                    time.sleep(throttle_s)
                if stop_rule and not full:
                    break

    return run


def fetch_pages(
    locations: DataFrame,
    transport: Transport,
    base: str,
    *,
    max_pages: int = 5,
    page_size: int = 50,
    what: str = "data",
    headers: Mapping[str, str] | None = None,
    timeout_s: float = 30.0,
    throttle_s: float = 1.0,
    parallelism: int = 8,
    stop_rule: bool = True,
) -> DataFrame:
    """Fetch pages 1..``max_pages`` for each location with a known city.

    ``locations`` has country_code, country_name and City (or city). A
    location stops at its first failed or empty page when ``stop_rule`` is
    on; earlier pages are kept and errors are recorded, never raised. Each
    task pauses ``throttle_s`` after a non-empty page, so the overall request
    rate is at most ``parallelism / throttle_s`` per second.
    """
    city = "City" if "City" in locations.columns else "city"
    todo = locations.where(F.col(city).isNotNull()).select(
        "country_code",
        "country_name",
        F.col(city).alias("city"),
        search_url(base, "country_code", city, F.lit(_PAGE), what=what, page_size=page_size).alias("url_template"),
    )
    run = _fetch_partition(transport, dict(headers or {}), max_pages, timeout_s, throttle_s, stop_rule)
    return todo.repartition(parallelism).mapInArrow(run, PAGES_SCHEMA)


def fetch_and_store(pages: DataFrame, target: str) -> DataFrame:
    """Run a fetch once and append its pages to the stored-pages table ``target``.

    Each page gets a ``page_id`` in arrival order (fetch time, then location
    and page number) continuing after the largest id already stored, so the
    table has the same shape as the stored search pages and feeds the stop
    rule, flattening and landing directly. Returns this fetch's pages.
    """
    from studypay.operators import assign_keys
    from studypay.sources.landing import table_exists

    spark = pages.sparkSession
    fetched = materialize(pages)
    offset = 0
    if table_exists(spark, target):
        offset = int(spark.read.parquet(target).agg(F.max("page_id")).first()[0] or 0)
    keyed = assign_keys(fetched, "_n", "fetched_at", tiebreak=["country_code", "city", "page"], wide="body")
    stored = materialize(keyed.select((F.col("_n") + F.lit(offset)).alias("page_id"), *PAGE_COLUMNS))
    stored.write.mode("append").parquet(target)
    return stored
