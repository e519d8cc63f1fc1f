"""Learned models over postings: USD pay from attributes, category from title.

Both train and predict as distributed Spark jobs. The pay model is a
conditional-median model: medians (which minimise absolute error) of the
training labels per feature group, from the most specific group with enough
support down to the country and overall medians. The category model is a
Spark ML pipeline: title tokens, hashed term counts and multinomial naive
Bayes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.plans.costs import country_rates
from studypay.plans.warehouse import with_usd_salaries
from studypay.sources.tables import Tables
from studypay.session import materialize

DEFAULT_CUTOFF = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)


def _title_token(position: int) -> Column:
    words = F.split(F.lower(F.trim(F.coalesce(F.col("title"), F.lit("")))), r"\s+")
    return F.coalesce(F.get(words, position), F.lit(""))


def pay_features(df: DataFrame) -> DataFrame:
    """Feature columns for the pay model (never salaries)."""
    return df.withColumns({"_w0": _title_token(0), "_w1": _title_token(1)})


#: Feature groups from most to least specific.
PAY_GROUPS: tuple[tuple[str, ...], ...] = (
    ("country_name", "_w0", "_w1"),
    ("country_name", "_w0"),
    ("_w0", "_w1"),
    ("_w0",),
    ("country_name",),
    (),
)


def fit_pay_model(train: DataFrame, label: str = "y", min_support: int = 30, accuracy: int = 10_000) -> list[DataFrame]:
    """Median label per feature group, for groups with at least ``min_support`` rows.

    One grouping-sets aggregate reads the rows once for all levels; medians come
    from the mergeable ``percentile_approx`` sketch, so a hot group costs no more
    memory than a small one. Returns one table per level of :data:`PAY_GROUPS`.
    """
    columns = PAY_GROUPS[0]
    found = materialize(
        pay_features(train).groupingSets([list(keys) for keys in PAY_GROUPS], *columns).agg(
            F.grouping_id().alias("_level"),
            F.percentile_approx(label, 0.5, accuracy).cast("double").alias("_m"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    tables = []
    for level, keys in enumerate(PAY_GROUPS):
        # The grouping id has a bit for each column that a level leaves out, the first column's highest.
        left_out = sum(1 << i for i, c in enumerate(reversed(columns)) if c not in keys)
        enough = F.col("_n") >= min_support if keys else F.lit(True)
        tables.append(found.where((F.col("_level") == left_out) & enough).select(*keys, F.col("_m").alias(f"_m{level}")))
    return tables


def predict_pay(model: Sequence[DataFrame], rows: DataFrame, out: str = "predicted_usd") -> DataFrame:
    """Predict with the most specific group that has a median."""
    x = pay_features(rows)
    for level, (keys, table) in enumerate(zip(PAY_GROUPS, model)):
        if keys:
            renamed = table.select(*[F.col(k).alias(f"_k{level}_{k}") for k in keys], f"_m{level}")
            cond = None
            for k in keys:
                c = F.col(k).eqNullSafe(F.col(f"_k{level}_{k}"))
                cond = c if cond is None else cond & c
            x = x.join(renamed, cond, "left").drop(*[f"_k{level}_{k}" for k in keys])
        else:
            # The overall median: one value, as a scalar subquery.
            x = x.withColumn(f"_m{level}", table.select(f"_m{level}").scalar())
    pred = F.coalesce(*[F.col(f"_m{level}") for level in range(len(PAY_GROUPS))])
    return x.withColumn(out, pred).drop("_w0", "_w1", *[f"_m{level}" for level in range(len(PAY_GROUPS))])


def labelled_pay(postings: DataFrame, cost_rows: DataFrame) -> DataFrame:
    """Postings with known USD pay as label ``y``."""
    s = with_usd_salaries(postings, country_rates(cost_rows))
    return s.where(F.col("salary_mean_usd") > 0).withColumn("y", F.col("salary_mean_usd").cast("double"))


def salary_model(postings: DataFrame, cost_rows: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Train on labelled rows before ``cutoff``; predict rows at or after it."""
    lab = labelled_pay(postings, cost_rows)
    model = fit_pay_model(lab.where(F.col("fetched_at") < F.lit(cutoff)))
    test = lab.where(F.col("fetched_at") >= F.lit(cutoff))
    return predict_pay(model, test).select("src_ord", "predicted_usd")


def salary_model_job(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Over the tables in ``root``: train on labelled rows before ``cutoff``; predict rows at or after it."""
    t = Tables(spark, root)
    return salary_model(t.postings, t.cost_rows, cutoff)


def country_median_baseline(postings: DataFrame, cost_rows: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The baseline predictor: training median of the row's country, else overall."""
    lab = labelled_pay(postings, cost_rows)
    train = lab.where(F.col("fetched_at") < F.lit(cutoff))
    model = [t for t in fit_pay_model(train, min_support=1)]
    only_country = [model[4], model[5]]
    test = lab.where(F.col("fetched_at") >= F.lit(cutoff))
    x = test.join(only_country[0].withColumnRenamed("country_name", "_c"), F.col("country_name") == F.col("_c"), "left")
    x = x.withColumn("_m5", only_country[1].select("_m5").scalar())
    return x.select("src_ord", "y", F.coalesce("_m4", "_m5").alias("baseline_usd"))


# ------------------------------------------------------------- category model

TITLE_FEATURES = 1 << 18


def title_pipeline() -> Pipeline:
    """Title -> tokens -> hashed counts -> multinomial naive Bayes on ``label``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="_title", outputCol="_tokens", pattern=r"[\s\p{Punct}]+", toLowercase=False),
            HashingTF(inputCol="_tokens", outputCol="features", numFeatures=TITLE_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        ]
    )


def labelled_categories(postings: DataFrame) -> DataFrame:
    known = F.col("category").isNotNull() & (F.col("category") != "unknown")
    return postings.where(known).withColumn("_title", F.coalesce(F.col("title"), F.lit("")))


def category_from_title(postings: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Train on labelled rows before ``cutoff``; predict the category of later ones.

    Predictions are always categories seen in training.
    """
    lab = labelled_categories(postings)
    train = lab.where(F.col("fetched_at") < F.lit(cutoff))
    test = lab.where(F.col("fetched_at") >= F.lit(cutoff))
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    model = title_pipeline().fit(indexer.transform(train))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    return to_text.transform(model.transform(test)).select("src_ord", "predicted_category")


def category_from_title_job(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Over the tables in ``root``: train on labelled rows before ``cutoff``; predict the category of later ones."""
    return category_from_title(Tables(spark, root).postings, cutoff)
