"""Cases that a cap, a cut or a restart could get wrong. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from studypay.functions import iso_date
from studypay.operators.components import connected_components
from studypay.plans import locations, postings, reports
from studypay.plans.graph import location_overlap_groups
from studypay.session import fresh_dir
from studypay.sources.landing import land_documents, read_landed, table_exists
from studypay.streaming.jobs import StreamPaths, ingest_new_pages, stream_new_companies

MONDAY = dt.datetime(2026, 1, 5, 2, tzinfo=dt.timezone.utc)
PAGES = ("page_id bigint, country_code string, country_name string, city string, page int, status int, body string, "
         "error string, fetched_at timestamp")


def test_long_chains_are_one_group(spark):
    rows = [(f"job{i}", "C", f"city{j:04d}") for i in range(150) for j in (i, i + 1)]
    rows += [("alone", None, "x"), (None, "C", "city0000")]
    got = location_overlap_groups(spark.createDataFrame(rows, "job_id string, country_name string, city_name string")).collect()
    sizes = {(r["group_country"], r["group_city"], r["group_size"]) for r in got}
    assert sizes == {("C", "city0000", 151), (None, "x", 1)} and len(got) == 152


def test_components_of_chains_rings_and_repeats(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1002), (1002, 1000), (1000, 1001), (7, 7), (5000, 5000)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000, 1002: 1000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def posting_rows(spark, rows):
    columns = "job_id string, src_ord bigint, title string, fetched_at timestamp"
    df = spark.createDataFrame(rows, columns)
    text = {c: F.lit("x") for c in ("country_name", "city_name", "company")}
    return df.withColumns(text | {c: F.lit(1.0) for c in ("salary_min", "salary_max")})


def test_rows_that_arrive_late_reach_the_current_state(spark):
    first = [("a", 1, "old", MONDAY), ("b", 2, "old", MONDAY)]
    second = [("a", 3, "new", MONDAY + dt.timedelta(days=7))]
    late = [("b", 4, "late", MONDAY + dt.timedelta(hours=1)), ("c", 5, "late", MONDAY)]
    target, weeks = fresh_dir(spark, "late"), [MONDAY.date(), MONDAY.date() + dt.timedelta(days=7)]
    for week in weeks:
        assert postings.merge_week_into(posting_rows(spark, first + second), target, week)
    every = posting_rows(spark, first + second + late)
    assert postings.merge_week_into(every, target, weeks[0])
    assert not postings.merge_week_into(every, target, weeks[0])
    got = {r["job_id"]: (r["title"], r["n_sightings"]) for r in postings.current_state(spark, target).collect()}
    assert got == {"a": ("new", 2), "b": ("late", 2), "c": ("late", 1)}


def test_the_state_is_not_rewritten_every_week(spark, tmp_path):
    weeks = [MONDAY + dt.timedelta(days=7 * i) for i in range(6)]
    rows = posting_rows(spark, [("a", i, f"title {i}", w) for i, w in enumerate(weeks)] + [(f"b{i}", 10 + i, "x", w) for i, w in enumerate(weeks)])
    for i, week in enumerate(weeks):
        assert postings.merge_week_into(rows, str(tmp_path), week.date(), buckets=1)
        if i in (2, 5):
            got = {r["job_id"]: (r["title"], r["n_sightings"]) for r in postings.current_state(spark, str(tmp_path)).collect()}
            assert got == {"a": (f"title {i}", i + 1)} | {f"b{j}": ("x", 1) for j in range(i + 1)}
    # After the first, second and fourth week.
    assert len(list((tmp_path / postings.STATE).iterdir())) == 3


def test_long_names_stay_apart_and_whole(spark):
    long = "n" * 120
    rows = [(1, "USA", long + "a", "10", "1"), (2, "USA", long + "b", "20", "1"), (3, "", "c", "30", "1")]
    costs = spark.createDataFrame(rows, "line_no bigint, Country string, City string, Tuition_USD string, Rent_USD string")
    extra = ["University", "Program", "Level", "Duration_Years", "Living_Cost_Index", "Visa_Fee_USD", "Insurance_USD", "Exchange_Rate"]
    costs = costs.withColumns({c: F.lit(None).cast("string") for c in extra})
    cities = {r["City"] for r in reports.education_cost_rollup(costs).where("level = 'city'").collect()}
    assert cities == {long + "a", long + "b", "c"}
    countries = spark.createDataFrame([("us", "USA", "USD")], "country_code string, country_name string, currency string")
    assert {r["City"] for r in locations.ingestion_targets(costs, countries).collect()} == {long + "a", long + "b"}
    ranks = {r["line_no"]: (r["Country"], r["rank_in_country"]) for r in reports.program_tuition_rank(costs).collect()}
    assert ranks == {1: ("USA", 1), 2: ("USA", 2), 3: ("", 1)}


def test_a_trailing_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2026-03-02",), ("2026-03-02\n",)], "t string")
    assert [r[0] for r in rows.select(iso_date("t")).collect()] == [dt.date(2026, 3, 2), None]


def test_empty_names_are_counted(spark):
    rows = spark.createDataFrame([("C", ""), ("C", "a"), ("C", None)], "country_name string, company string")
    assert reports.distinct_companies_by_country(rows).first()["approx_companies"] == 2


def test_tables_stored_as_folders_are_streamed(spark, tmp_path):
    rows = posting_rows(spark, [(str(i), i, "t", MONDAY) for i in range(20)])
    rows.withColumn("company", F.col("job_id")).repartition(4).write.parquet(str(tmp_path / "postings.parquet"))
    got = stream_new_companies(spark, str(tmp_path), StreamPaths.fresh(spark, "folder"), "postings.parquet")
    assert got.count() == 20


def test_ingest_starts_after_a_first_write_that_was_cut_short(spark, tmp_path):
    page = lambda i, status: (i, "us", "USA", "X", 1, status, "{}" if status == 200 else None, None, MONDAY)
    spark.createDataFrame([page(1, 500)], PAGES).write.parquet(str(tmp_path / "search_pages.parquet"))
    paths = StreamPaths.fresh(spark, "cut")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{paths.sink}_offsets/_temporary/0")
    assert not table_exists(spark, f"{paths.sink}_offsets")
    assert ingest_new_pages(spark, str(tmp_path), paths).collect() == []
    spark.createDataFrame([page(2, 200)], PAGES).write.mode("append").parquet(str(tmp_path / "search_pages.parquet"))
    assert [r["StagingId"] for r in ingest_new_pages(spark, str(tmp_path), paths).collect()] == [1]


def test_landing_takes_file_paths_and_null_bodies(spark, tmp_path):
    docs = spark.createDataFrame([("a.json", "us", "A", MONDAY, "é"), ("b.json", "us", "B", MONDAY, None)],
                                 "file_name string, country_code string, city string, fetched_at timestamp, body string")
    for root in (str(tmp_path / "plain"), f"file:{tmp_path}/scheme"):
        land_documents(docs, root)
        assert {r["file_name"]: r["body"] for r in read_landed(spark, root).collect()}["a.json"] == "é"
    assert (tmp_path / "scheme" / "b.json").read_bytes() == b""
