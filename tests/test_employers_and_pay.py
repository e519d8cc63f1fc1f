"""Merged employer names, city pay factors and active flags against plain Python."""

import datetime as dt
import json

import numpy as np
import pytest

from studypay.plans import activity, employers, premium
from studypay.plans.refresh import load_tables
from studypay.plans.warehouse import with_usd_salaries
from studypay.plans.costs import country_rates
from studypay.session import fresh_dir
from studypay.sources.store import TableStore
from studypay.sources.tables import Tables


def test_plain_names():
    assert employers.plain_name(" Société  Générale, S.A. ") == "SOCIETEGENERALESA"
    assert employers.plain_name("Straße-Ost") == employers.plain_name("STRASSE OST")
    assert employers.plain_name("…") == "" and employers.plain_name("A&B+") == "AB+"


def test_names_are_linked_by_spelling_and_by_posting(spark):
    rows = [
        ("1", "Acme"), ("1", "Acme Holding"), ("2", "ACME."), ("2", "ACME."), ("3", "acme holding"), ("3", "Zeta"), ("4", "Zeta"),
        ("5", "Unknown"), ("5", "Solo"), ("6", "unknown"), ("6", "--"), ("7", "--"), (None, "Solo"), (None, "Other"), ("8", None),
    ]
    got = {r["company"]: tuple(r)[1:] for r in employers.merge_company_names(spark.createDataFrame(rows, "job_id string, company string")).collect()}
    linked = {n: ("ACME.", 5, c) for n, c in {"Acme": 1, "ACME.": 2, "Acme Holding": 1, "acme holding": 1, "Zeta": 2}.items()}
    alone = {n: (n, 1, c) for n, c in {"Unknown": 1, "unknown": 1, "--": 2, "Solo": 2, "Other": 1}.items()}
    assert got == linked | alone


@pytest.mark.parametrize("solver", ["auto", "l-bfgs"])
def test_pay_factors_equal_the_closed_form(spark, odd_dir, solver):
    t = Tables(spark, odd_dir)
    salaried = with_usd_salaries(t.postings, country_rates(t.cost_rows))
    got = premium.city_pay_premium(salaried, solver=solver).collect()
    rows = salaried.where("salary_mean_usd > 0").collect()
    pay = np.log([r["salary_mean_usd"] for r in rows])
    columns, penalty, places = [np.ones((len(rows), 1))], [0.0], {}
    for key in (lambda r: (r["country_name"], r["city_name"]), lambda r: r["category"], lambda r: r["contract_time"]):
        number = {}
        mine = [number.setdefault(key(r), len(number)) for r in rows]
        columns.append(np.eye(len(number))[mine])
        penalty += [10.0] * len(number)
        places = places or number
    x = np.hstack(columns)
    best = np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ pay)[1:]
    assert {(r["country_name"], r["city_name"]) for r in got} == places.keys()
    for r in got:
        assert r["pay_factor"] == pytest.approx(np.exp(best[places[r["country_name"], r["city_name"]]]), rel=1e-3)
    assert sum(r["n_salaried"] for r in got) == len(rows)


def test_equal_pay_and_no_pay(spark):
    schema = "country_name string, city_name string, category string, contract_time string, salary_mean_usd long"
    same = spark.createDataFrame([("X", c, None, None, 500) for c in ("a", "a", "b")], schema)
    assert {tuple(r) for r in premium.city_pay_premium(same).collect()} == {("X", "a", 2, 1.0), ("X", "b", 1, 1.0)}
    assert premium.city_pay_premium(same.where("salary_mean_usd > 500")).collect() == []


WEEK = dt.datetime(2026, 1, 5, 1, 30, tzinfo=dt.timezone.utc)


def body(*ids):
    return json.dumps({"count": len(ids), "results": [{"id": i, "title": "Cook"} for i in ids]})


#: Made-up pages per (location, week): (page, status, body), in order of arrival.
RUNS = {
    ("a", 0): [(1, 200, body("found", "gone", "both", "unsure")), (2, 200, body())],
    ("b", 0): [(1, 200, body("both", "stays")), (2, 500, None)],
    # Complete: the later copy of page 2 does not count.
    ("a", 1): [(1, 200, body("found")), (2, 200, body()), (2, 200, body("copy"))],
    # Page 2 is missing, so the empty page 3 proves nothing.
    ("b", 1): [(1, 200, body("other")), (3, 200, body())],
    # A failed page ends the run before the empty one.
    ("b", 2): [(1, 200, body("other")), (2, 200, "{cut off"), (3, 200, body())],
    ("c", 0): [(1, 200, body("late"))],
    ("c", 1): [(1, 200, body())],
}


@pytest.fixture
def pages(spark):
    rows = []
    for (city, week), held in RUNS.items():
        rows += [(len(rows) + i, "x", city, p, s, b, WEEK + dt.timedelta(days=7 * week)) for i, (p, s, b) in enumerate(held)]
    return spark.createDataFrame(rows, "page_id long, country_code string, city string, page int, status int, body string, fetched_at timestamp")


def test_only_complete_later_searches_switch_postings_off(pages):
    got = {r["job_id"]: (r["last_week"].isoformat(), r["is_active"]) for r in activity.posting_activity(pages).collect()}
    first, second, third = ((WEEK + dt.timedelta(days=7 * w)).date().isoformat() for w in range(3))
    assert got == {
        "found": (second, 1), "gone": (first, 0), "unsure": (first, 0), "both": (first, 1), "stays": (first, 1),
        "copy": (second, 1), "other": (third, 1), "late": (first, 0),
    }


def test_flags_change_in_place(spark, pages):
    store = TableStore(spark, fresh_dir(spark, "test_flags"))
    columns = "job_id string, title string, location long, contract_attributes long, salary_min long, salary_mean long, salary_max long, " \
              "url string, company long, created_at int, is_active int"
    facts = [[(j, "t", n, 1, 2, 3, 4, None, 5, 0, 1) for n, j in enumerate(ids)] for ids in (["found", "gone", "gone", None], ["stays"])]
    for n, rows in enumerate(facts):
        load_tables(store, {"fact_job_postings": spark.createDataFrame(rows, columns)}, (WEEK + dt.timedelta(days=7 * n)).date())
    before = store.of("fact_job_postings")
    got = {r["job_id"]: r["is_active"] for r in activity.set_active_flags(store, activity.posting_activity(pages)).collect()}
    assert got == {"found": 1, "gone": 0, "stays": 1}
    stored = {tuple(r) for r in TableStore(spark, store.target).read("fact_job_postings").collect()}
    assert stored == {(*r[:-1], 0 if r[0] == "gone" else 1) for rows in facts for r in rows}
    after = store.of("fact_job_postings")
    assert before[1] in after and before[0] not in after, "only the part with a changed flag is rewritten"
    activity.set_active_flags(store, activity.posting_activity(pages))
    assert store.of("fact_job_postings") == after
