"""The learned models beat their simple baselines on held-out later postings."""

from pyspark.sql import functions as F

from studypay.plans import models as M
from studypay.sources.tables import Tables


def test_pay_model_beats_country_median(spark, sf001):
    t = Tables(spark, sf001)
    pred = M.salary_model(t.postings, t.cost_rows)
    base = M.country_median_baseline(t.postings, t.cost_rows)
    j = pred.join(base, "src_ord")
    r = j.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted_usd") - F.col("y"))).alias("model"),
        F.avg(F.abs(F.col("baseline_usd") - F.col("y"))).alias("base"),
    ).first()
    assert r["n"] == pred.count() and r["n"] > 0
    assert r["model"] < r["base"]


def test_category_model_beats_majority(spark, sf001):
    postings = Tables(spark, sf001).postings
    pred = M.category_from_title(postings)
    lab = M.labelled_categories(postings)
    test = lab.where(F.col("fetched_at") >= F.lit(M.DEFAULT_CUTOFF)).select("src_ord", "category")
    train = lab.where(F.col("fetched_at") < F.lit(M.DEFAULT_CUTOFF))
    majority = train.groupBy("category").count().orderBy(F.desc("count"), "category").first()[0]
    j = pred.join(test, "src_ord")
    acc = j.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    share = test.agg(F.avg((F.col("category") == majority).cast("double"))).first()[0]
    seen = {r[0] for r in train.select("category").distinct().collect()}
    assert {r[0] for r in pred.select("predicted_category").distinct().collect()} <= seen
    assert pred.count() == test.count() and acc > share
