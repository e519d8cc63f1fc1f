"""Reposted jobs and how long postings stay online, on hand-written sightings."""

import datetime as dt

import pytest

from studypay.plans import lifetimes
from tests.oracle import assert_same

SCHEMA = (
    "src_ord long, job_id string, title string, company string, country_name string, city_name string, category string, "
    "fetched_at timestamp"
)


def day(n):
    return dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def sightings(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("rows_per_bucket", [2, 200_000])
def test_an_old_posting_that_outlives_newer_ones_keeps_its_job_open(spark, rows_per_bucket):
    def ad(job, n, title="Cook", company=" ACME "):
        return (job, title, company, "X", None, "food", day(n))

    p = sightings(spark, [
        ad("old", 0), ad("old", 60), ad("short", 7, "COOK "), ad("late", 88), ad("new", 88 + 29), ad("edge", 60 + 57, "cook", "acme"),
        ad("other", 3, company="Other"), ad("none", 3, company=None), ad("unknown", 3, company="Unknown"), ad(None, 3),
    ])
    got = {r["job_id"]: (r["first_job_id"], r["posting_no"]) for r in lifetimes.reposted_jobs(p, rows_per_bucket=rows_per_bucket).collect()}
    assert got == {
        "old": ("old", 1), "short": ("old", 2), "late": ("old", 3), "new": ("new", 1), "edge": ("new", 2), "other": ("other", 1),
    }


def test_shares_online_worked_out_by_hand(spark):
    def seen(job, *weeks):
        return [(job, "t", "c", "X", "Y", "food", day(7 * w)) for w in weeks]

    # Lives: a 1 week, b 3 weeks with a gap, c 3 weeks and still open, d 1 week and still open.
    p = sightings(spark, seen("a", 0) + seen("b", 0, 2) + seen("c", 1, 2, 3) + seen("d", 3) + seen("d", 3) + seen(None, 2))
    got = [tuple(r)[1:] for r in lifetimes.posting_survival(p).orderBy("week_no").collect()]
    assert got == [(1, 4, 1, 0.75), (2, 2, 0, 0.75), (3, 2, 1, 0.375)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equal_to_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(lifetimes.reposted_jobs_job(spark, root), root, lifetimes.REPOSTED_JOBS_SQL)
    assert_same(lifetimes.posting_survival_job(spark, root), root, lifetimes.POSTING_SURVIVAL_SQL)
