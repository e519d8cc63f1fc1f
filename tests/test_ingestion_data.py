"""Landing, raw staging and request addresses on the stored tables, checked by brute force."""

import os
import urllib.parse


from studypay.plans import locations, staging
from studypay.session import fresh_dir
from studypay.sources.tables import Tables


def test_landed_files_hold_the_latest_first_page(spark, sf001):
    pages = Tables(spark, sf001).search_pages
    landing = fresh_dir(spark, "test_land_data")
    rows = staging.land_raw_pages(pages, landing).collect()
    pdf = pages.toPandas()
    ok = pdf[(pdf.page == 1) & (pdf.status == 200)].sort_values(["fetched_at", "page_id"])
    latest = ok.groupby(["country_code", "city"]).tail(1)
    assert len(rows) == len(latest) == len(os.listdir(landing))
    for r in latest.itertuples(index=False):
        name = f"{r.country_code}_{r.city}_raw.json"
        with open(os.path.join(landing, name), "rb") as fh:
            assert fh.read() == r.body.encode("utf-8")


def test_raw_staging_numbers_pages_in_order(spark, sf001):
    pages = Tables(spark, sf001).search_pages
    staged = staging.stage_raw_documents(staging.raw_documents(pages), fresh_dir(spark, "test_raw_data")).toPandas()
    pdf = pages.toPandas()
    want = pdf[pdf.status == 200].sort_values("page_id").page_id.tolist()
    assert staged.sort_values("StagingId").page_id.tolist() == want
    assert staged.StagingId.sort_values().tolist() == list(range(1, len(want) + 1))


def test_request_addresses_decode_to_the_city(spark, sf001):
    got = locations.search_requests_job(spark, sf001, base="https://svc.example/api").toPandas()
    assert len(got) > 0
    for r in got.itertuples(index=False):
        parts = urllib.parse.urlsplit(r.url)
        query = urllib.parse.parse_qs(parts.query, keep_blank_values=True)
        assert parts.path == f"/api/{r.CountryCode.strip()}/search/1"
        assert query["where"] == [r.City.strip(" ")] and query["results_per_page"] == ["50"] and query["what"] == ["data"]
        assert " " not in r.url and r.file_name == f"{r.CountryCode}_{r.City}_raw.json"
