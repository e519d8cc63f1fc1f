import datetime as dt

from pyspark.sql import functions as F

from studypay.functions import (
    bad_number, date_key, encode_uri_component, iso_date, parse_decimal, raw_file_name, salary_midpoint, search_url,
    to_usd, utc_date, week_monday,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_decimal_and_bad_number(spark):
    values = ["2", " 2.0 ", "0.21", "-1.5", "1e3", ".5", "NA", "NaN", "n/a", "", "0,2166", "1.5d", "inf", None, "abc"]
    rows = one_col(spark, values).select("v", parse_decimal("v").alias("d"), bad_number("v").alias("bad")).collect()
    got = {r["v"]: (r["d"], r["bad"]) for r in rows}
    assert got["2"] == (2.0, False) and got[" 2.0 "] == (2.0, False)
    assert got["1e3"] == (1000.0, False) and got[".5"] == (0.5, False) and got["-1.5"] == (-1.5, False)
    for token in ["NA", "NaN", "n/a", ""]:
        assert got[token] == (None, False)
    for junk in ["0,2166", "1.5d", "inf", "abc"]:
        assert got[junk] == (None, True)
    assert got[None] == (None, False)


def test_iso_date_uses_the_texts_own_offset(spark):
    values = ["2026-03-02T22:00:00-05:00", "2026-03-02", "2026-03-02T10:00:00.123Z", "2026-02-30",
              "not-a-date", " 2026-03-02", "2026-03-02T25:00:00Z", "2026-03-02T10:00", None]
    rows = one_col(spark, values).select("v", iso_date("v").alias("d"), date_key(iso_date("v")).alias("k")).collect()
    got = {r["v"]: (r["d"], r["k"]) for r in rows}
    assert got["2026-03-02T22:00:00-05:00"] == (dt.date(2026, 3, 2), 20260302)
    assert got["2026-03-02"] == (dt.date(2026, 3, 2), 20260302)
    assert got["2026-03-02T10:00:00.123Z"][0] == dt.date(2026, 3, 2)
    for bad in ["2026-02-30", "not-a-date", " 2026-03-02", "2026-03-02T25:00:00Z", "2026-03-02T10:00", None]:
        assert got[bad] == (None, None)


def test_usd_and_midpoint(spark):
    df = spark.createDataFrame(
        [(40000.0, 60001.0, 0.5), (None, 100.0, 1.0), (0.9, 100.0, 1.0), (500.0, 10.0, 0.0), (-7.0, 2.0, 1.0)],
        "lo double, hi double, rate double",
    )
    out = df.select(to_usd("lo", "rate").alias("a"), to_usd("hi", "rate").alias("b"))
    out = out.select("a", "b", salary_midpoint("a", "b").alias("m")).collect()
    assert [tuple(r) for r in out] == [(80000, 120002, 100001), (0, 100, 100), (0, 100, 100), (0, 0, 0), (-7, 2, -2)]


def test_weeks_and_dates_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 9, 1, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        r = df.select(utc_date("ts").alias("d"), week_monday("ts").alias("w")).first()
        assert r["d"] == dt.date(2026, 3, 9) and r["w"] == dt.date(2026, 3, 9)
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 23, 59, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(week_monday("ts")).first()[0] == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_urls(spark):
    df = spark.createDataFrame([(" gb ", " São Paulo ")], "code string, city string")
    r = df.select(
        search_url("https://svc.example/api", "code", "city").alias("u"),
        raw_file_name("code", "city").alias("f"),
        encode_uri_component(F.lit("a+b*~!'()/é")).alias("e"),
    ).first()
    assert r["u"] == "https://svc.example/api/gb/search/1?results_per_page=50&where=S%C3%A3o%20Paulo&what=data"
    assert r["f"] == " gb _ São Paulo _raw.json"
    assert r["e"] == "a%2Bb*~!'()%2F%C3%A9"
