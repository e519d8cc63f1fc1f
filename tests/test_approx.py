"""Approximate and randomised queries against exact versions and their error bounds."""

import math

import pandas as pd
from pyspark.sql import functions as F

from studypay.plans import graph, geo, locations, reports
from studypay.plans.costs import country_rates
from studypay.plans.warehouse import with_usd_salaries
from studypay.sources.tables import Tables


def test_distinct_companies_within_bounds(spark, sf001):
    p = Tables(spark, sf001).postings
    got = {r["country_name"]: r for r in reports.distinct_companies_by_country(p).collect()}
    exact = p.groupBy("country_name").agg(F.count_distinct("company").alias("d"), F.count(F.lit(1)).alias("n"))
    for r in exact.collect():
        g = got[r["country_name"]]
        assert g["n_rows"] == r["n"]
        if r["d"] <= 100:
            assert g["approx_companies"] == r["d"]
        else:
            assert abs(g["approx_companies"] - r["d"]) <= 0.05 * r["d"]


def test_distinct_jobs_weekly_within_bounds(spark, odd_dir):
    p = Tables(spark, odd_dir).postings
    got = reports.distinct_jobs_weekly_approx(p)
    exact = p.groupBy("country_name", reports.week_monday("fetched_at").alias("week")).agg(
        F.count_distinct("job_id").alias("d")
    )
    j = got.join(exact, ["country_name", "week"]).collect()
    assert len(j) == exact.count() == got.count()
    for r in j:
        assert r["approx_jobs"] == r["d"] if r["d"] <= 100 else abs(r["approx_jobs"] - r["d"]) <= 0.05 * r["d"]


def test_quantiles_within_rank_bounds(spark, sf001):
    t = Tables(spark, sf001)
    s = with_usd_salaries(t.postings, country_rates(t.cost_rows)).where("salary_mean_usd > 0")
    got = reports.salary_quantiles_by_city(s).toPandas()
    pdf = s.select("country_name", "city_name", "salary_mean_usd").toPandas()
    for r in got.itertuples(index=False):
        city = pdf.city_name.isna() if r.city_name is None else pdf.city_name == r.city_name
        vals = sorted(pdf[(pdf.country_name == r.country_name) & city].salary_mean_usd)
        n = len(vals)
        assert n == r.n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_sample_is_fair_and_repeatable(spark, sf001):
    p = Tables(spark, sf001).postings
    f = 0.1
    a = reports.sample_postings_by_country(p, f, seed=7)
    b = reports.sample_postings_by_country(p.repartition(5, "city_name"), f, seed=7)
    assert sorted(r[0] for r in a.select("src_ord").collect()) == sorted(r[0] for r in b.select("src_ord").collect())
    counts = p.groupBy("country_name").count().join(a.groupBy("country_name").agg(F.count(F.lit(1)).alias("k")),
                                                     "country_name", "left")
    for r in counts.collect():
        n, k = r["count"], r["k"] or 0
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    other = reports.sample_postings_by_country(p, f, seed=8)
    assert a.select("src_ord").subtract(other.select("src_ord")).count() > 0


def test_frequent_titles_bounds(spark, data_dir):
    p = Tables(spark, f"{data_dir}/sf0.1").postings
    n = p.count()
    got = {r["title"]: r["approx_count"] for r in reports.frequent_titles(p).collect()}
    exact = {r["title"]: r["count"] for r in p.where("title IS NOT NULL").groupBy("title").count().collect()}
    assert all(t in got for t, c in exact.items() if c >= 0.01 * n)
    assert all(exact[t] >= 0.005 * n and abs(c - exact[t]) <= 0.001 * n for t, c in got.items())


def test_shuffle_is_a_repeatable_permutation(spark, sf001):
    locs = locations.search_locations_job(spark, sf001)
    a = locations.shuffle_locations(locs, 3)
    b = locations.shuffle_locations(locs.repartition(7), 3)
    key = ["Country", "City", "shuffle_rank"]
    assert sorted(map(tuple, a.select(*key).collect()), key=str) == sorted(map(tuple, b.select(*key).collect()), key=str)
    ranks = sorted(r[0] for r in a.select("shuffle_rank").collect())
    assert ranks == list(range(1, locs.count() + 1))
    c = locations.shuffle_locations(locs, 4)
    assert a.select(*key).subtract(c.select(*key)).count() > 0


def test_overlap_groups_match_union_find(spark, odd_dir):
    p = Tables(spark, odd_dir).postings
    got = graph.location_overlap_groups(p).toPandas()
    pdf = p.select("job_id", "country_name", "city_name").toPandas()
    pdf = pdf[pdf.job_id.notna()]
    loc = list(zip(pdf.country_name, pdf.city_name.where(pdf.city_name.notna(), None)))
    parent = {x: x for x in set(loc)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in pd.DataFrame({"j": pdf.job_id.values, "l": loc}).groupby("j"):
        ls = list(g.l)
        for other in ls[1:]:
            parent[find(other)] = find(ls[0])
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    want = {}
    for members in comps.values():
        smallest = min(members, key=lambda t: (t[0].encode(), t[1] is not None, (t[1] or "").encode()))
        for m in members:
            want[m] = (smallest, len(members))
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        m = (r.country_name, None if pd.isna(r.city_name) else r.city_name)
        gc = None if pd.isna(r.group_city) else r.group_city
        assert want[m] == ((r.group_country, gc), r.group_size)


def test_geo_clusters_cover_every_located_posting(spark, sf001):
    p = Tables(spark, sf001).postings
    got = geo.posting_geo_clusters(p)
    located = p.where("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    assert got.agg(F.sum("n_postings")).first()[0] == located
    zero = p.where("latitude = 0 AND longitude = 0").count()
    assert got.where("kind = 'misplaced'").agg(F.sum("n_postings")).first()[0] >= zero
