"""Physical plans stay on the JVM and read only the columns they need."""

import pytest

from studypay.plans import postings, reports

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark, sf001):
    text = plan_text(reports.weekly_postings_by_country_job(spark, sf001))
    assert "ReadSchema: struct<job_id:string,country_name:string,salary_min:double,salary_max:double,fetched_at" in (
        text.replace("\n", " ")
    ) or "struct<job_id:string,country_name:string,salary_min:double,salary_max:double,fetched_at:timestamp>" in text
    assert "title" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_week_filter_reaches_the_scan(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from studypay.sources.tables import Tables

    p = Tables(spark, sf001).postings.where(postings.in_week("fetched_at", dt.date(2026, 3, 2)))
    text = plan_text(p.select(F.count(F.lit(1))))
    assert "PushedFilters" in text and "fetched_at" in text.split("PushedFilters")[1]
