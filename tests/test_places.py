"""Where postings belong: nearest centres anywhere on the globe, empty city names, offers per place."""

import math
import random

from pyspark.sql import functions as F

from studypay.plans import geo, offers
from studypay.plans.quality import unresolved_job_facts
from studypay.plans.warehouse import WarehouseParts
from studypay.sources.tables import Tables


def km(a, b, x, y):
    a, b, x, y = map(math.radians, (a, b, x, y))
    h = math.sin((x - a) / 2) ** 2 + math.cos(a) * math.cos(x) * math.sin((y - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_centre_near_poles_and_date_line(spark):
    rng = random.Random(9)
    spots = [(89.9, 10.0), (-89.8, -170.0), (0.3, 179.9), (0.1, -179.95), (52.0, 13.0), (52.1, 13.2), (52.1, 13.2)]
    centres = [("X" if i % 2 else "Y", f"c{i}", *s) for i, s in enumerate(spots)]
    rows = []
    for i in range(400):
        lat, lon = rng.choice(spots)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.6, 0.6)))
        lon = (lon + rng.uniform(-1, 1) * (180 if abs(lat) > 85 else 0.6) + 180) % 360 - 180
        rows.append((i, f"j{i}", *rng.choice([c[:2] for c in centres] + [("X", None), ("X", "")]), lat, lon))
    rows += [rows[0], (900, "zero", "X", None, 0.0, 0.0), (901, "far", "X", None, 91.0, 0.0), (902, "none", "X", None, None, 1.0)]
    postings = spark.createDataFrame(rows, "src_ord long, job_id string, country_name string, city_name string, latitude double, longitude double")
    table = spark.createDataFrame(centres, "country_name string, city_name string, lat double, lon double")
    own, want = {c[:2]: c[2:] for c in centres}, []
    for i, _, country, city, lat, lon in rows[:401]:
        away = km(lat, lon, *own[country, city]) if (country, city) in own else None
        near = min((round(km(lat, lon, a, b), 6), c, n) for c, n, a, b in centres)
        if (away is None or away > 50) and near[0] <= 50:
            want.append((i, *near[1:], near[0], away and round(away, 6)))
    got = geo.relocate_misplaced_postings(postings, table).collect()
    found = [(r["src_ord"], r["near_country"], r["near_city"], round(r["near_km"], 6), r["own_km"] and round(r["own_km"], 6)) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str) and len(want) > 100


def test_clusters_are_numbered_from_the_fullest(spark, sf001):
    got = geo.posting_geo_clusters(Tables(spark, sf001).postings).toPandas()
    for _, cells in got.groupby(["country_name", "city_name"], dropna=False):
        cells = cells.sort_values("cluster")
        assert cells.cluster.tolist() == list(range(1, len(cells) + 1))
        placed = cells[cells.kind != "misplaced"]
        assert placed.n_postings.is_monotonic_decreasing and placed.cluster.tolist() == list(range(1, len(placed) + 1))


def test_empty_city_names_match_cities_without_a_name(spark, sf001):
    t = Tables(spark, sf001)
    cost = t.cost_rows.limit(1).withColumns({"Country": F.lit("Atlantis"), "City": F.lit(""), "line_no": F.lit(1).cast("long")})
    one = t.postings.where("company is not null").limit(1).withColumn("country_name", F.lit("Atlantis"))
    rows = [one.withColumns({"city_name": F.lit(c).cast("string"), "job_id": F.lit(str(c))}) for c in ("", None, " ")]
    parts = WarehouseParts(cost, rows[0].union(rows[1]).union(rows[2]))
    dims = parts.dimensions()
    assert {r["job_id"] for r in parts.facts(dims)["fact_job_postings"].collect()} == {"", "None"}
    lost = unresolved_job_facts(parts, dims).collect()
    assert [(r["job_id"], r["reason"]) for r in lost] == [(" ", "no_territory")]


def test_best_value_offers_equal_brute_force(spark):
    rng = random.Random(10)
    major = [(i, f"u{i}", rng.choice(["law", None]), "MA", 2.0) for i in range(1, 6)]
    facts = [(i, rng.randint(1, 5), rng.randint(1, 4), float(rng.randint(1, 9)), 0.0, 0.0, rng.choice([1.0, 2.0, None]), 1) for i in range(1, 120)]
    territory = [(i, "X", f"c{i}", 0.0, 0.0, 1.0) for i in range(1, 5)]
    jobs = [(place, pay) for place, pay in ((1, 10), (2, 20), (2, 40), (3, 30))]
    got = offers.best_value_offers(
        spark.createDataFrame(territory, "TeritoryID long, Country string, City string, Longitude double, Latitude double, LivingCostIndex double"),
        spark.createDataFrame(major, "UniversitiesID long, UniversityName string, Program string, Degree string, Duration_Years double"),
        spark.createDataFrame(facts, "EducationID long, University long, location long, Tuition_USD double, Visa_Fee_USD double, "
                                     "Insurance_USD double, Rent_USD double, Exchange_Rate long"),
        spark.createDataFrame(jobs, "location long, salary_mean long"),
        rows_per_bucket=3,
    )
    pay, group = {1: 10.0, 2: 30.0, 3: 30.0}, {m[0]: m[2] for m in major}
    known = [(f[0], group[f[1]], 2 * (f[3] + 12 * f[6]), pay[f[2]]) for f in facts if f[6] is not None and f[2] in pay]
    want = {i for i, g, c, p in known if not any(g2 == g and c2 <= c and p2 >= p and (c2, p2) != (c, p) for _, g2, c2, p2 in known)}
    assert {r["EducationID"] for r in got.collect()} == want
