import pytest

from studypay.plans import warehouse as W
from tests.oracle import assert_same

CASES = [
    ("normalize_salaries_job", W.NORMALIZE_SALARIES_SQL),
    ("city_coordinates_job", W.CITY_COORDINATES_SQL),
    ("dim_territory_job", W.DIM_TERRITORY_SQL),
    ("dim_territory_country_coords_job", W.DIM_TERRITORY_COUNTRY_COORDS_SQL),
    ("dim_major_job", W.DIM_MAJOR_SQL),
    ("dim_companies_job", W.DIM_COMPANIES_SQL),
    ("dim_attributes_job", W.DIM_ATTRIBUTES_SQL),
    ("dim_date_job", W.DIM_DATE_SQL),
    ("dim_currency_job", W.DIM_CURRENCY_SQL),
    ("fact_education_cost_job", W.FACT_EDUCATION_COST_SQL),
    ("fact_job_postings_job", W.FACT_JOB_POSTINGS_SQL),
    ("fact_job_postings_one_territory_job", W.FACT_JOB_POSTINGS_ONE_TERRITORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(getattr(W, job)(spark, root), root, sql)


def test_built_warehouse_has_no_dangling_keys(spark, odd_dir):
    from studypay.plans.quality import warehouse_key_check_job

    for r in warehouse_key_check_job(spark, odd_dir).collect():
        assert r["n_missing"] == 0 and r["dup_keys"] == 0, r


BUILD_SQL = {
    "DimTerritory": W.DIM_TERRITORY_SQL,
    "DimMajor": W.DIM_MAJOR_SQL,
    "DimCompanies": W.DIM_COMPANIES_SQL,
    "DimAtributes": W.DIM_ATTRIBUTES_SQL,
    "DimDate": W.DIM_DATE_SQL,
    "DimCurrency": W.DIM_CURRENCY_SQL,
    "fact_education_cost": W.FACT_EDUCATION_COST_SQL,
    "fact_job_postings": W.FACT_JOB_POSTINGS_SQL,
}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_full_build_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    tables = W.warehouse_tables_job(spark, root)
    for name, sql in BUILD_SQL.items():
        assert_same(tables[name], root, sql)
