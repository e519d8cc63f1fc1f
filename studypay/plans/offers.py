"""Which study offers are worth considering, given their cost and the pay around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.operators.ranges import best_trade_offs
from studypay.plans.reports import offers_and_pay, study_payback_years

FEES = ("Tuition_USD", "Rent_USD", "Insurance_USD", "Visa_Fee_USD")


def best_value_offers(
    territory: DataFrame, major: DataFrame, edu_fact: DataFrame, job_fact: DataFrame, rows_per_bucket: int = 200_000
) -> DataFrame:
    """Study offers that no other offer of the same programme and degree beats on both cost and local pay.

    Offers with an unknown fee, cost or local pay take no part. Equal offers all
    stay. Columns: EducationID, UniversityName, Program, Degree, Country, City,
    total_cost, median_salary.
    """
    known = edu_fact.dropna(subset=list(FEES))
    offers = study_payback_years(major, known, job_fact).dropna(subset=["total_cost", "median_salary"])
    studies = known.select("EducationID", F.col("University").alias("UniversitiesID"))
    named = offers.join(studies, "EducationID").join(major, "UniversitiesID")
    best = best_trade_offs(named, ["Program", "Degree"], "total_cost", "median_salary", rows_per_bucket)
    places = territory.select(F.col("TeritoryID").alias("location"), "Country", "City")
    return best.join(places, "location").select(
        "EducationID", "UniversityName", "Program", "Degree", "Country", "City", "total_cost", "median_salary"
    )


def best_value_offers_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: study offers not beaten on both total cost and local pay."""
    w = offers_and_pay(spark, root)
    return best_value_offers(w["DimTerritory"], w["DimMajor"], w["fact_education_cost"], w["fact_job_postings"])
