"""Weekly refresh of a stored warehouse: restarts, repeats and late postings."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from studypay.plans import refresh
from studypay.plans.warehouse import build_warehouse
from studypay.schemas import WAREHOUSE_TABLES
from studypay.session import fresh_dir
from studypay.sources.tables import Tables

KEYS = {
    "fact_education_cost": {"University": "DimMajor", "location": "DimTerritory", "Exchange_Rate": "DimCurrency"},
    "fact_job_postings": {"location": "DimTerritory", "contract_attributes": "DimAtributes", "company": "DimCompanies"},
}
KEY_COLUMNS = {
    "DimTerritory": "TeritoryID", "DimMajor": "UniversitiesID", "DimCompanies": "CompaniesID",
    "DimAtributes": "ContractTypeID", "DimCurrency": "CurrencyID",
}


def spelled_out(tables):
    """Every table as a multiset of rows, each key replaced by the dimension row that it names."""
    def plain(row, without=()):
        # Means may differ in their last digits; times pi, none lies on the edge between two rounded values.
        values = row.asDict().items()
        return tuple((c, round(v * math.pi, 8) if isinstance(v, float) else v) for c, v in values if c not in without)

    rows = {name: df.collect() for name, df in tables.items()}
    named = {d: {r[k]: plain(r, [k]) for r in rows[d]} for d, k in KEY_COLUMNS.items()}
    out = {}
    for name, held in rows.items():
        links = KEYS.get(name, {})
        own = {KEY_COLUMNS.get(name), "EducationID", *links}
        out[name] = Counter((plain(r, own), *(named[d][r[c]] for c, d in links.items())) for r in held)
    return out


@pytest.fixture(scope="module")
def three_weeks(spark, sf001):
    t = Tables(spark, sf001)
    postings = t.postings.where(F.col("fetched_at") < F.lit(dt.datetime(2026, 1, 26, tzinfo=dt.timezone.utc)))
    return t.cost_rows.where("line_no < 200"), postings


@pytest.fixture(scope="module")
def built_at_once(three_weeks):
    return spelled_out(build_warehouse(*three_weeks))


def added(summary):
    return {(r["week"], r["table_name"]): r["rows_added"] for r in summary.collect()}


def test_stopped_load_is_completed_and_repeats_add_nothing(spark, three_weeks, built_at_once, monkeypatch):
    costs, postings = three_weeks
    target = fresh_dir(spark, "test_refresh")
    real, calls = refresh.fact_job_postings, []

    def stop_in_second_week(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped between dimensions and facts")
        return real(*args)

    monkeypatch.setattr(refresh, "fact_job_postings", stop_in_second_week)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_warehouse(costs, postings, target)
    first_week = {n: df.count() for n, df in refresh.stored_warehouse(spark, target).items()}
    keys = {tuple(r) for r in refresh.stored_warehouse(spark, target)["DimCompanies"].collect()}

    rest = added(refresh.refresh_warehouse(costs, postings, target))
    weeks = sorted({w for w, _ in rest})
    assert len(rest) == 3 * len(WAREHOUSE_TABLES) and not any(rest[weeks[0], n] for n in WAREHOUSE_TABLES)
    stored = refresh.stored_warehouse(spark, target)
    assert spelled_out(stored) == built_at_once
    assert {n: df.count() for n, df in stored.items()} == {
        n: first_week[n] + rest[weeks[1], n] + rest[weeks[2], n] for n in WAREHOUSE_TABLES
    }
    companies = [tuple(r) for r in stored["DimCompanies"].collect()]
    assert keys < set(companies) and sorted(k for _, k in companies) == list(range(1, len(companies) + 1))

    assert not any(added(refresh.refresh_warehouse(costs, postings, target)).values())
    assert spelled_out(refresh.stored_warehouse(spark, target)) == built_at_once


def test_late_postings_complete_their_week(spark, three_weeks, built_at_once):
    costs, postings = three_weeks
    target = fresh_dir(spark, "test_refresh_late")
    # One posting in five of every week arrives after the first load.
    early = added(refresh.refresh_warehouse(costs, postings.where("src_ord % 5 <> 0"), target))
    late = added(refresh.refresh_warehouse(costs, postings, target))
    facts = sum(n for (_, name), n in late.items() if name == "fact_job_postings")
    assert 0 < facts < sum(n for (_, name), n in early.items() if name == "fact_job_postings")
    assert spelled_out(refresh.stored_warehouse(spark, target)) == built_at_once


def test_no_postings(spark, three_weeks):
    costs, postings = three_weeks
    target = fresh_dir(spark, "test_refresh_none")
    assert refresh.refresh_warehouse(costs, postings.limit(0), target).count() == 0
    assert refresh.stored_warehouse(spark, target) == {}
