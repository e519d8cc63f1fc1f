"""Warehouse loads: nothing is written without postings, and loads append."""

import os
from studypay.plans.warehouse import build_and_load
from studypay.schemas import WAREHOUSE_TABLES
from studypay.session import fresh_dir
from studypay.sources.tables import Tables


def test_no_postings_writes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    target = fresh_dir(spark, "test_empty_load")
    summary = build_and_load(t.cost_rows, t.postings.limit(0), target)
    assert summary.count() == 0
    assert not os.path.exists(target)


def test_second_load_appends(spark, odd_dir):
    t = Tables(spark, odd_dir)
    target = fresh_dir(spark, "test_twice")
    first = dict(build_and_load(t.cost_rows, t.postings, target).collect())
    second = dict(build_and_load(t.cost_rows, t.postings, target).collect())
    assert list(first) == list(WAREHOUSE_TABLES) and first == second
    for name, n in first.items():
        stored = spark.read.parquet(os.path.join(target, name))
        assert stored.count() == 2 * n
    keys = spark.read.parquet(os.path.join(target, "DimCompanies")).groupBy("CompaniesID").count()
    assert keys.where("count <> 2").count() == 0
