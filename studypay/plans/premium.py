"""What a city itself adds to pay, once its mix of jobs is allowed for."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.plans.costs import country_rates
from studypay.plans.warehouse import with_usd_salaries
from studypay.session import materialize
from studypay.sources.tables import Tables

#: Weight of the squared effects against the squared errors.
PENALTY = 10.0


def city_pay_premium(salaried: DataFrame, penalty: float = PENALTY, solver: str = "auto") -> DataFrame:
    """Each location's pay factor: 1.2 means 20% more pay for like jobs.

    The logarithm of pay is modelled as a constant plus one effect each for
    location, job category and contract time, by least squares with a ``penalty``
    on the squared effects, so that places with few postings stay near 1. Postings
    are first reduced to one row per combination of the three, which has the same
    solution. Up to 4096 effects are solved exactly, more by iteration. The driver holds one number and name per distinct location, category
    and contract time, never postings.
    Columns: country_name, city_name, n_salaried, pay_factor.
    """
    places = ["country_name", "city_name"]
    cells = materialize(
        salaried.where("salary_mean_usd > 0").groupBy(*places, "category", "contract_time").agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.avg(F.ln("salary_mean_usd")).alias("pay")
        )
    )
    by_place = cells.groupBy(*places).agg(F.sum("n").cast("long").alias("n_salaried"))
    total, mean, square = cells.agg(F.sum("n"), F.sum(F.expr("n * pay")), F.sum(F.expr("n * pay * pay"))).first()
    spread = max(square / total - (mean / total) ** 2, 0.0) ** 0.5 if total else 0.0
    if spread < 1e-9:
        # Equal pay everywhere: no effect can lower the error.
        return by_place.withColumn("pay_factor", F.lit(1.0))

    # As JSON text, a null differs from every other value.
    named = {"place": F.to_json(F.struct(*places)), "job": F.to_json(F.struct("category")), "contract": F.to_json(F.struct("contract_time"))}
    rows, kinds = cells.withColumns(named), list(named)
    indexer = StringIndexer(inputCols=kinds, outputCols=[f"{k}_no" for k in kinds], stringOrderType="alphabetAsc").fit(rows)
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{k}_is" for k in kinds], dropLast=False)
    numbered = indexer.transform(rows)
    encoded = encoder.fit(numbered).transform(numbered)
    encoded = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features").transform(encoded)
    # The regression divides its error by the rows and its penalty by the spread of the label.
    model = LinearRegression(
        labelCol="pay", weightCol="n", regParam=penalty / total * spread, standardization=False, solver=solver, tol=1e-12,
        maxIter=1000,
    ).fit(encoded.select("features", "pay", "n"))
    effects = list(zip(indexer.labelsArray[0], model.coefficients.toArray().tolist()))
    factors = cells.sparkSession.createDataFrame(effects, "place string, effect double")
    out = by_place.withColumn("place", named["place"]).join(factors, "place")
    return out.select(*places, "n_salaried", F.exp("effect").alias("pay_factor"))


def city_pay_premium_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: each location's pay level, allowing for its mix of jobs."""
    t = Tables(spark, root)
    return city_pay_premium(with_usd_salaries(t.postings, country_rates(t.cost_rows)))
