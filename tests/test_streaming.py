"""Streams restarted part-way give the same result as one batch pass."""

import pytest
from pyspark.sql import functions as F

from studypay.plans.reports import weekly_postings_by_country
from studypay.plans.warehouse import normalize_salaries
from studypay.session import fresh_dir
from studypay.sources.tables import Tables
from studypay.streaming import jobs as S


def land_in_parts(spark, df, n_parts, key):
    """Split a table into ``n_parts`` files (by a hash of ``key``) in a new landing folder."""
    folder = fresh_dir(spark, "test_landing")
    parts = [df.where(F.pmod(F.xxhash64(key), F.lit(n_parts)) == i) for i in range(n_parts)]
    return folder, parts


def write_part(part, folder, i):
    part.coalesce(1).write.parquet(f"{folder}/part{i}")


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Tables(spark, odd_dir)


def _set(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_counts_survive_restarts(spark, odd):
    folder, parts = land_in_parts(spark, odd.postings, 3, "src_ord")
    paths = S.StreamPaths.fresh(spark, "test_city_week")
    for i, part in enumerate(parts):
        # Each call is a restart from the checkpoint after a new file landed.
        write_part(part, folder, i)
        result = S.stream_postings_per_city_week(spark, folder, paths, pattern="*.parquet")
    # A rerun with nothing new changes nothing.
    result = S.stream_postings_per_city_week(spark, folder, paths, pattern="*.parquet")
    p = odd.postings
    want = p.groupBy("country_name", "city_name", S.week_monday("fetched_at").alias("week")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()).alias("n_salaried"),
    )
    cols = ["country_name", "city_name", "week", "n_rows", "n_salaried"]
    assert _set(result, cols) == _set(want, cols)


def test_recursive_folder_pattern_reads_nested_parts(spark, odd):
    folder, parts = land_in_parts(spark, odd.postings, 2, "src_ord")
    for i, part in enumerate(parts):
        write_part(part, folder, i)
    paths = S.StreamPaths.fresh(spark, "test_usd")
    got = S.stream_usd_salaries(spark, folder, odd.cost_rows, paths, pattern="*.parquet")
    want = normalize_salaries(odd.postings, odd.cost_rows)
    cols = ["src_ord", "rate", "salary_min_usd", "salary_max_usd", "salary_mean_usd"]
    assert _set(got, cols) == _set(want, cols)


def test_new_companies_emitted_once(spark, odd):
    folder, parts = land_in_parts(spark, odd.postings, 3, "src_ord")
    paths = S.StreamPaths.fresh(spark, "test_companies")
    for i, part in enumerate(parts):
        write_part(part, folder, i)
        got = S.stream_new_companies(spark, folder, paths, pattern="*.parquet")
    names = [r["company"] for r in got.collect()]
    assert len(names) == len(set(names))
    assert set(names) == {r[0] for r in odd.postings.where(F.col("company").isNotNull()).select("company").distinct().collect()}


def test_ingest_ids_are_one_to_n_across_restarts(spark, odd):
    folder, parts = land_in_parts(spark, odd.search_pages, 3, "page_id")
    paths = S.StreamPaths.fresh(spark, "test_ingest")
    for i, part in enumerate(parts):
        write_part(part, folder, i)
        staged = S.ingest_new_pages(spark, folder, paths, pattern="*.parquet")
    staged = S.ingest_new_pages(spark, folder, paths, pattern="*.parquet")
    rows = staged.collect()
    ids = sorted(r["StagingId"] for r in rows)
    ok_pages = sorted(r[0] for r in odd.search_pages.where("status = 200").select("page_id").collect())
    assert ids == list(range(1, len(ok_pages) + 1))
    assert sorted(r["page_id"] for r in rows) == ok_pages


def test_page_status_daily(spark, odd):
    folder, parts = land_in_parts(spark, odd.search_pages, 2, "page_id")
    paths = S.StreamPaths.fresh(spark, "test_status")
    for i, part in enumerate(parts):
        write_part(part, folder, i)
        got = S.stream_page_status_daily(spark, folder, paths, pattern="*.parquet")
    want = odd.search_pages.groupBy("country_code", "status", S.utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_distinct("city").alias("n_locations")
    )
    cols = ["country_code", "status", "day", "n_pages", "n_locations"]
    assert _set(got, cols) == _set(want, cols)


def test_weekly_counts_helper_is_consistent(odd):
    assert weekly_postings_by_country(odd.postings).count() > 0
