"""Keys are dense and unique, and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from studypay.plans import locations, postings, warehouse

KEYED = [
    (warehouse.dim_territory_job, "TeritoryID"),
    (warehouse.dim_major_job, "UniversitiesID"),
    (warehouse.dim_companies_job, "CompaniesID"),
    (warehouse.dim_attributes_job, "ContractTypeID"),
    (warehouse.dim_currency_job, "CurrencyID"),
    (warehouse.fact_education_cost_job, "EducationID"),
    (locations.search_locations_job, "search_order"),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("job,key", KEYED, ids=[k for _, k in KEYED])
def test_keys_dense_and_stable(spark, odd_dir, job, key):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = job(spark, odd_dir)
        got_a = rows(a)
        n = a.count()
        assert sorted(r[0] for r in a.select(key).collect()) == list(range(1, n + 1))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert rows(job(spark, odd_dir)) == got_a
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_history_stable_under_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        a = rows(postings.posting_history_job(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "9")
        assert rows(postings.posting_history_job(spark, odd_dir)) == a
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_job_fact_keys_resolve(spark, odd_dir):
    tables = warehouse.warehouse_tables_job(spark, odd_dir)
    fact = tables["fact_job_postings"]
    for col, dim, key in (("location", "DimTerritory", "TeritoryID"), ("company", "DimCompanies", "CompaniesID"),
                          ("contract_attributes", "DimAtributes", "ContractTypeID")):
        missing = fact.join(tables[dim], fact[col] == tables[dim][key], "left_anti").count()
        assert missing == 0
    dates = tables["DimDate"].select("DateID")
    assert fact.where(F.col("created_at") != 0).join(dates, fact["created_at"] == dates["DateID"], "left_anti").count() == 0
