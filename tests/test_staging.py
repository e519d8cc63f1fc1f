"""Staging, landing, CSV dialects and the fetcher on rows the tests build."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from studypay.plans.staging import latest_first_pages, land_raw_pages, raw_documents, stage_costs, stage_raw_documents
from studypay.schemas import COST_COLUMNS
from studypay.session import fresh_dir
from studypay.streaming.jobs import StreamPaths, ingest_new_pages
from studypay.sources.csv_files import read_csv_declared, read_csv_inferred
from studypay.sources.fetch import fetch_pages

COSTS = [
    (1, "UK", " London ", "U" * 300, "Prog", "L" * 60, "2", "1000", "80", "NA", "", " 5 ", "0.5"),
    (2, "UK", "", 'Say "hi", ok', "Prog", "Master", "2.0", "n/a", "80", "1", "2", "3", "0,5"),
    (3, None, "Line\nbreak", "Uni\\slash", None, "PhD", "NaN", "1", "2", "3", "4", "5", None),
]
SCHEMA = "line_no bigint, " + ", ".join(f"{c} string" for c in COST_COLUMNS)


def test_stage_costs_cuts_types_and_rejects(spark):
    staged, rejects = stage_costs(spark.createDataFrame(COSTS, SCHEMA))
    s = {r["line_no"]: r for r in staged.collect()}
    assert set(s) == {1, 3}
    assert len(s[1]["University"]) == 255 and len(s[1]["Level"]) == 50 and s[1]["City"] == " London "
    assert s[1]["Rent_USD"] is None and s[1]["Visa_Fee_USD"] is None and s[1]["Insurance_USD"] == 5.0
    assert s[3]["Duration_Years"] is None and s[3]["Exchange_Rate"] is None
    assert [(r["line_no"], list(r["columns"])) for r in rejects.collect()] == [(2, ["Exchange_Rate"])]


def test_inferred_csv_round_trip(spark):
    folder = fresh_dir(spark, "test_csv_inferred")
    df = spark.createDataFrame(COSTS, SCHEMA).drop("Insurance_USD")
    (df.orderBy("line_no").drop("line_no").coalesce(1).write.option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    got = read_csv_inferred(spark, folder)
    rows = got.orderBy("src_ord").collect()
    assert [r["src_ord"] for r in rows] == [1, 2, 3]
    types = dict(got.dtypes)
    assert types["Visa_Fee_USD"] == "double" and types["Exchange_Rate"] == "double" and types["Rent_USD"] == "double"
    assert rows[1]["Exchange_Rate"] is None and rows[0]["Exchange_Rate"] == 0.5
    assert types["Insurance_USD"] == "double" and all(r["Insurance_USD"] == 0.0 for r in rows)
    assert rows[1]["University"] == 'Say "hi", ok' and rows[2]["City"] == "Line\nbreak"
    assert rows[0]["Rent_USD"] is None and rows[0]["City"] == " London "


def test_declared_csv_reads_nested_files(spark):
    folder = fresh_dir(spark, "test_csv_declared")
    df = spark.createDataFrame(COSTS, SCHEMA)
    (df.withColumn("k", F.col("line_no") % 2).drop("line_no").write.partitionBy("k").option("header", True)
       .option("escape", "\\").option("charToEscapeQuoteEscaping", "\\").option("quoteAll", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    key = str
    got = sorted((tuple(r) for r in read_csv_declared(spark, folder).collect()), key=key)
    want = sorted((tuple(None if v == "" else v for v in row[1:]) for row in COSTS), key=key)
    assert got == want


PAGE_SCHEMA = ("page_id bigint, country_code string, country_name string, city string, page int, status int, "
               "body string, error string, fetched_at timestamp")
T = dt.datetime(2026, 6, 8, 2, tzinfo=dt.timezone.utc)


def test_landing_overwrites_and_reruns(spark):
    pages = spark.createDataFrame([
        (1, "gb", "UK", " London ", 1, 200, '{"results": [1]}', None, T),
        (2, "gb", "UK", " London ", 1, 200, '{"results": [', None, T + dt.timedelta(days=7)),
        (3, "gb", "UK", "Leeds", 1, 500, None, "HTTP 500", T),
    ], PAGE_SCHEMA)
    landing = fresh_dir(spark, "test_landing")
    for _ in range(2):
        rows = land_raw_pages(pages, landing).collect()
    assert [r["file_name"] for r in rows] == ["gb_ London _raw.json"]
    assert sorted(os.listdir(landing)) == ["gb_ London _raw.json"]
    with open(os.path.join(landing, "gb_ London _raw.json"), "rb") as fh:
        assert fh.read() == b'{"results": ['
    assert latest_first_pages(pages).count() == 1


def test_raw_staging_continues_ids(spark):
    pages = spark.createDataFrame(
        [(i, "gb", "UK", "X", 1, 200 if i != 3 else 404, "{}", None, T) for i in range(1, 6)], PAGE_SCHEMA
    )
    target = fresh_dir(spark, "test_raw_staging")
    first = stage_raw_documents(raw_documents(pages.where("page_id <= 2")), target)
    second = stage_raw_documents(raw_documents(pages.where("page_id > 2")), target)
    assert sorted((r["page_id"], r["StagingId"]) for r in first.collect()) == [(1, 1), (2, 2)]
    assert sorted((r["page_id"], r["StagingId"]) for r in second.collect()) == [(4, 3), (5, 4)]


def bytes_by_file(staged):
    """Bytes of documents in each file of a staging table, after a check of its ids."""
    ids = [r["StagingId"] for r in staged.select("StagingId").orderBy("page_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    held = staged.groupBy(F.input_file_name()).agg(F.sum(F.octet_length("RawJsonData")).alias("held"))
    return [r["held"] for r in held.collect()]


def test_no_task_holds_all_documents(spark, tmp_path):
    # 150 MB of documents made up for the test.
    texts = {c: F.lit("x") for c in ("country_code", "country_name", "city")}
    pages = spark.range(1, 1501).select(F.col("id").alias("page_id")).withColumns(texts | {
        "page": F.lit(1), "status": F.lit(200), "body": F.repeat(F.lit("{}"), 50_000), "fetched_at": F.lit(T),
    })
    held = bytes_by_file(stage_raw_documents(raw_documents(pages), str(tmp_path / "staged")))
    assert sum(held) == 150_000_000 and max(held) < 120_000_000
    pages.coalesce(2).write.parquet(str(tmp_path / "pages"))
    held = bytes_by_file(ingest_new_pages(spark, str(tmp_path / "pages"), StreamPaths.fresh(spark, "large_pages"), "*.parquet"))
    assert sum(held) == 150_000_000 and max(held) < 120_000_000


class FakeService:
    """Made-up responses: page 2 of gb/A fails and page 3 has data; gb/B has six full pages."""

    def __call__(self, url, headers, timeout_s):
        full = json.dumps({"results": [{"id": "x"}]})
        if "where=A" in url:
            return (200, full, None) if "/search/1?" in url else ((500, None, "HTTP 500") if "/search/2?" in url else (200, full, None))
        return 200, full, None


def test_fetch_stop_rule(spark):
    locations = spark.createDataFrame(
        [("gb", "UK", "A"), ("gb", "UK", "B"), ("gb", "UK", None)], "country_code string, country_name string, City string"
    )
    pages = fetch_pages(locations, FakeService(), "https://svc.example/api", throttle_s=0.0, parallelism=2).collect()
    got = sorted((r["city"], r["page"], r["status"]) for r in pages)
    assert got == [("A", 1, 200), ("A", 2, 500)] + [("B", p, 200) for p in range(1, 6)]
    assert [r["error"] for r in pages if r["status"] == 500] == ["HTTP 500"]


def test_landed_files_stage_whole_with_their_names(spark):
    from studypay.plans.staging import stage_landed_files
    from studypay.streaming.jobs import StreamPaths, ingest_landed_files

    pages = spark.createDataFrame([
        (1, "gb", "UK", " São Paulo ", 1, 200, '{"results": [1, 2]}', None, T),
        (2, "gb", "UK", "A+B", 1, 200, '{"results": [', None, T),
    ], PAGE_SCHEMA)
    landing = fresh_dir(spark, "test_landed")
    land_raw_pages(pages, landing, subfolder="2026-06-08")
    target = fresh_dir(spark, "test_landed_staging")
    rows = stage_landed_files(spark, landing, target).collect()
    assert sorted((r["SourceFileName"], r["RawJsonData"]) for r in rows) == [
        ("gb_ São Paulo _raw.json", '{"results": [1, 2]}'), ("gb_A+B_raw.json", '{"results": [')]
    assert sorted(r["StagingId"] for r in rows) == [1, 2]

    paths = StreamPaths.fresh(spark, "test_landed_stream")
    first = ingest_landed_files(spark, landing, paths).collect()
    later = pages.where("page_id = 1").withColumn("fetched_at", F.lit(T + dt.timedelta(days=7)))
    land_raw_pages(later, landing, subfolder="2026-06-15")
    both = ingest_landed_files(spark, landing, paths).collect()
    again = ingest_landed_files(spark, landing, paths).collect()
    assert len(first) == 2 and len(both) == 3 and len(again) == 3
    assert sorted(r["StagingId"] for r in both) == [1, 2, 3]
