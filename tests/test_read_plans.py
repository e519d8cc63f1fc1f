"""Numbering ranges, reordered CSV headers and what the cost fact reads."""

import os

from pyspark.sql import functions as F

from studypay.operators import BUCKET, assign_keys, range_buckets
from studypay.plans import warehouse
from studypay.session import fresh_dir
from studypay.sources.csv_files import read_csv_declared


def test_ranges_stay_even_where_orders_cluster(spark):
    rows = spark.range(10_000).select("id", F.when(F.col("id") < 9_000, F.col("id")).otherwise(F.col("id") * 1000).alias("o"))
    sizes = [r["count"] for r in range_buckets(rows, "o", rows_per_bucket=500).groupBy(BUCKET).count().collect()]
    assert len(sizes) == 20 and max(sizes) <= 1_000
    keyed = assign_keys(rows, "k", "o", rows_per_bucket=500)
    assert keyed.count() == 10_000 and keyed.where(F.col("k") != F.col("id") + 1).isEmpty()


def test_csv_columns_are_bound_by_name_in_any_order(spark, tmp_path):
    # Made up for the test: two files with the same columns in another order, and an empty one.
    (tmp_path / "part=a b").mkdir()
    (tmp_path / "part=a b" / "one.csv").write_text('City,Rent\n"Ulm, old",5\n"two\nlines",\n')
    (tmp_path / "two.csv").write_text("Rent,City\n7,Bonn\n")
    (tmp_path / "none.csv").write_text("")
    got = {tuple(r) for r in read_csv_declared(spark, str(tmp_path), ["City", "Rent"]).collect()}
    assert got == {("Ulm, old", "5"), ("two\nlines", None), ("Bonn", "7")}


def test_education_cost_fact_needs_no_postings(spark, sf001):
    root = fresh_dir(spark, "cost_rows_only")
    spark.read.parquet(os.path.join(sf001, "cost_rows.parquet")).write.parquet(f"{root}/cost_rows.parquet")
    alone = warehouse.fact_education_cost_job(spark, root)
    assert alone.count() > 0 and alone.where("location is null or University is null").isEmpty()
