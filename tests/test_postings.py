"""Histories and incremental loads against brute-force pandas versions."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from studypay.plans import postings as P
from studypay.sources.tables import Tables


def _pd(df):
    return df.toPandas()


def _week(ts):
    ts = ts.dt.tz_convert("UTC").dt.tz_localize(None) if ts.dt.tz is not None else ts
    d = ts.dt.normalize()
    return (d - pd.to_timedelta(d.dt.weekday, unit="D")).dt.date


@pytest.fixture(scope="module")
def odd_postings(spark, odd_dir):
    return Tables(spark, odd_dir).postings


def test_dedupe_keeps_first_sighting(odd_postings):
    got = _pd(P.dedupe_postings(odd_postings))
    p = _pd(odd_postings)
    want = pd.concat([p[p.job_id.notna()].sort_values("src_ord").drop_duplicates("job_id"), p[p.job_id.isna()]])
    assert sorted(got.src_ord) == sorted(want.src_ord)


@pytest.mark.parametrize("per_bucket", [200_000, 2])
def test_history_matches_brute_force(odd_postings, per_bucket):
    got = _pd(P.posting_history(odd_postings, rows_per_bucket=per_bucket, buckets=3))
    p = _pd(odd_postings)
    p = p[p.job_id.notna()].sort_values(["job_id", "fetched_at", "src_ord"])
    attrs = list(P.HISTORY_ATTRS)
    want = []
    for job, rows in p.groupby("job_id"):
        versions, prev = [], None
        for r in rows.itertuples(index=False):
            cur = tuple(None if pd.isna(getattr(r, a)) else getattr(r, a) for a in attrs)
            if prev is None or cur != prev:
                versions.append([r.fetched_at, 0, cur])
            versions[-1][1] += 1
            prev = cur
        for i, (start, n, cur) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append((job, i + 1, start, end, n))
    got_rows = sorted(
        (r.job_id, int(r.version), r.valid_from, None if pd.isna(r.valid_to) else r.valid_to, int(r.n_rows))
        for r in got.itertuples(index=False)
    )
    assert got_rows == sorted(want)


def test_new_and_gone_matches_brute_force(odd_postings):
    got = _pd(P.weekly_new_and_gone(odd_postings))
    p = _pd(odd_postings)
    p["week"] = _week(p.fetched_at)
    weeks = sorted(p.week.unique())
    ids = p[p.job_id.notna()]
    sets = {}
    for (c, city, w), g in ids.groupby(["country_name", "city_name", "week"], dropna=False):
        sets[(c, None if pd.isna(city) else city, w)] = set(g.job_id)
    locs = {(c, city) for c, city, _ in sets}
    want = set()
    for c, city in locs:
        for w in weeks:
            s = sets.get((c, city, w), set())
            prev = sets.get((c, city, w - dt.timedelta(days=7)), set())
            if s or prev:
                want.add((c, city, w, len(s), len(s - prev), len(prev - s)))
    got_set = {(r.country_name, None if pd.isna(r.city_name) else r.city_name, r.week, r.n_seen, r.n_new, r.n_gone)
               for r in got.itertuples(index=False)}
    assert got_set == want


def test_weekly_merge_is_idempotent(spark, odd_postings):
    from studypay.session import fresh_dir

    target = fresh_dir(spark, "test_state")
    weeks = P.fetch_weeks(odd_postings)
    for w in weeks[:3]:
        assert P.merge_week_into(odd_postings, target, w)
    assert not P.merge_week_into(odd_postings, target, weeks[1])
    for w in weeks[3:]:
        P.merge_week_into(odd_postings, target, w)
    got = _pd(P.current_state(spark, target)).set_index("job_id")
    p = _pd(odd_postings)
    p = p[p.job_id.notna()].sort_values(["fetched_at", "src_ord"])
    last = p.groupby("job_id").tail(1).set_index("job_id")
    assert len(got) == len(last)
    assert (got.loc[last.index, "src_ord"] == last.src_ord).all()
    assert (got.loc[last.index, "n_sightings"] == p.groupby("job_id").size().loc[last.index]).all()


def test_merge_rewrites_only_buckets_with_news(spark, odd_postings):
    from studypay.session import fresh_dir
    from studypay.sources.store import TableStore

    target, weeks = fresh_dir(spark, "test_buckets"), P.fetch_weeks(odd_postings)
    P.merge_week_into(odd_postings, target, weeks[0], buckets=16)
    before = {p.part for p in TableStore(spark, target).of(P.STATE)}
    few = odd_postings.where(P.in_week("fetched_at", weeks[1]) & F.col("job_id").isNotNull()).limit(2)
    assert P.merge_week_into(few, target, weeks[1])
    after = {p.part for p in TableStore(spark, target).of(P.STATE)}
    assert len(before) == 16 == len(after) and len(before - after) <= 2
    # The rest of that week arrives late.
    assert P.merge_week_into(odd_postings, target, weeks[1])
    rows = odd_postings.where(P.in_week("fetched_at", weeks[0]) | P.in_week("fetched_at", weeks[1]))
    want = P._week_state(rows)
    got = P.current_state(spark, target)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_company_upsert_never_renumbers(spark, odd_postings):
    from studypay.plans.warehouse import dim_companies
    from studypay.session import fresh_dir

    cutoff = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    target = fresh_dir(spark, "test_companies")
    merged = _pd(P.upsert_dim_companies_job(spark, odd_postings_root(odd_postings), cutoff, target))
    before = _pd(dim_companies(odd_postings.where(odd_postings.fetched_at < cutoff)))
    m = merged.set_index("CompanyName")
    assert (m.loc[before.CompanyName, "CompaniesID"].values == before.CompaniesID.values).all()
    assert sorted(merged.CompaniesID) == list(range(1, len(merged) + 1))
    again = _pd(P.upsert_companies(odd_postings.where(odd_postings.fetched_at >= cutoff), target))
    assert len(again) == len(merged)


def odd_postings_root(df):
    path = df.inputFiles()[0]
    return path.rsplit("/", 1)[0].replace("file://", "")


def test_weekly_appends_equal_the_fact(spark, sf001):
    from studypay.plans.warehouse import fact_job_postings_job

    appended = P.append_weekly_job_facts_job(spark, sf001)
    whole = fact_job_postings_job(spark, sf001)
    assert appended.exceptAll(whole).count() == 0 and whole.exceptAll(appended).count() == 0
