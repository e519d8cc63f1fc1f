"""CSV types, landed file names, fetched responses and parsed pages, on made-up rows."""

import datetime as dt
import json

from studypay.plans.fetching import FIRST_PAGE_HEADERS, fetch_first_pages
from studypay.plans.staging import land_raw_pages
from studypay.session import fresh_dir
from studypay.sources.csv_files import read_csv_inferred
from studypay.sources.landing import read_landed
from studypay.streaming.jobs import StreamPaths, ingest_landed_files

T = dt.datetime(2026, 6, 8, 1, 30, tzinfo=dt.timezone.utc)
PAGES = (
    "page_id long, country_code string, country_name string, city string, page int, status int, body string, error string, "
    "fetched_at timestamp"
)
COUNTRIES = "country_code string, country_name string, currency string"


def test_inferred_types_and_known_ones(spark, tmp_path):
    path = tmp_path / "costs.csv"
    path.write_text(
        "Country,City,Program,Rent_USD,Exchange_Rate,Beds,Code\n"
        'X,"Ulm, old",101,5, 2.5 ,1,7\nX,,202,NA,"1,5",n/a,x\nX,é,303,1e2,NaN,2.5,\n'
    )
    got = read_csv_inferred(spark, str(path))
    types = dict(got.dtypes)
    assert types["Program"] == "string" and types["Beds"] == "double" and types["Code"] == "string"
    rows = got.select("src_ord", "City", "Program", "Rent_USD", "Exchange_Rate", "Beds", "Code", "Visa_Fee_USD").collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, "Ulm, old", "101", 5.0, 2.5, 1.0, "7", 0.0), (2, None, "202", None, None, None, "x", 0.0),
        (3, "é", "303", 100.0, None, 2.5, None, 0.0),
    ]


def test_landed_names_may_hold_slashes(spark):
    names = ["A/B", "a b+c%41", "Üx", " p "]
    rows = [(i, "gb", "UK", c, 1, 200, f"body {c}", None, T) for i, c in enumerate(names)]
    pages, landing = spark.createDataFrame(rows, PAGES), fresh_dir(spark, "test slashes")
    want = {f"gb_{c}_raw.json": f"body {c}" for c in names}
    assert {r["file_name"]: r["body"] for r in land_raw_pages(pages, landing).collect()} == want
    assert {r["file_name"]: r["body"] for r in read_landed(spark, landing).collect()} == want
    dated = fresh_dir(spark, "test_dated")
    land_raw_pages(pages, dated, subfolder="2026-06-08")
    assert {r["file_name"]: r["body"] for r in read_landed(spark, dated).collect()} == want
    staged = ingest_landed_files(spark, dated, StreamPaths.fresh(spark, "test_slashes")).collect()
    assert {r["SourceFileName"]: r["RawJsonData"] for r in staged} == want


class Recorder:
    """A made-up service that answers with what it was sent."""

    def __call__(self, url, headers, timeout_s):
        if "Bad" in url:
            raise TimeoutError("slow")
        return 200, json.dumps({"url": url, "headers": dict(headers), "padding": "x" * 100_000, "results": []}), None


def test_first_pages_send_headers_and_keep_whole_responses(spark):
    costs = spark.createDataFrame([(1, "UK", "Bath"), (2, "UK", "Bad Town"), (3, "UK", None), (4, "Mars", "Base")],
                                  "line_no long, Country string, City string")
    countries = spark.createDataFrame([("gb", "UK", "GBP")], COUNTRIES)
    target = fresh_dir(spark, "test_first_pages")
    got = {r["city"]: r for r in fetch_first_pages(costs, countries, Recorder(), target).collect()}
    assert got.keys() == {"Bath", "Bad Town"}
    answer = json.loads(got["Bath"]["body"])
    assert answer["headers"] == FIRST_PAGE_HEADERS and len(answer["padding"]) == 100_000 and "Bath" in answer["url"]
    assert (got["Bath"]["page"], got["Bath"]["status"], got["Bath"]["file_name"]) == (1, 200, "gb_Bath_raw.json")
    assert (got["Bad Town"]["status"], got["Bad Town"]["body"], got["Bad Town"]["error"]) == (0, None, "TimeoutError")
    assert spark.read.parquet(target).count() == 2
