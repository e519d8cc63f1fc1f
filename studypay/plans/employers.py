"""Recognise the different spellings of one employer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from studypay.operators.components import connected_components
from studypay.session import materialize
from studypay.sources.tables import Tables


def plain_name(name: str) -> str:
    """A name in upper case without accents, punctuation and white space."""
    letters = unicodedata.normalize("NFD", name.upper())
    return "".join(
        c for c in letters
        if not ("\u0300" <= c <= "\u036f" or c.isspace() or unicodedata.category(c).startswith("P"))
    )


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def merge_company_names(postings: DataFrame) -> DataFrame:
    """Every employer name with the name its employer is best known by.

    Names are linked when only case, accents, punctuation or spaces tell them
    apart, or when one posting id appeared under both; links are followed as far as
    they lead. Names that say nothing (empty, or 'Unknown') stay alone. Only
    distinct names are normalised, and an id links its names to the smallest of
    them, so links grow with the sightings and not with pairs.
    Columns: company, employer (the group's most frequent name, then the lowest),
    n_names, n_postings (rows with exactly this name).
    """
    counts = postings.where("company is not null").groupBy("company").agg(F.count(F.lit(1)).alias("n_postings"))
    plain = plain_names("company")
    names = materialize(counts.withColumn("plain", plain).withColumn("linkable", ~F.col("plain").isin("", "UNKNOWN")))

    telling = names.where("linkable").select("company", "plain")
    sightings = postings.where("job_id is not null and company is not null").select("job_id", "company").distinct()
    listed = materialize(sightings.join(telling, "company").select("job_id", "plain").distinct())
    hubs = listed.groupBy("job_id").agg(F.min("plain").alias("hub"))
    links = listed.join(hubs, "job_id").where("plain <> hub").select("hub", "plain")
    groups = connected_components(links, "hub", "plain").select(F.col("node").alias("plain"), "component")

    # A name without links to other spellings forms the group of its plain form; one that says nothing, its own.
    grouped = names.join(groups, "plain", "left").withColumn(
        "employer_key", F.when(F.col("linkable"), F.struct(F.coalesce("component", "plain").alias("plain"), F.lit("").alias("alone")))
        .otherwise(F.struct(F.lit("").alias("plain"), F.concat(F.lit("="), "company").alias("alone")))
    )
    best = grouped.groupBy("employer_key").agg(
        F.min(F.struct((-F.col("n_postings")).alias("n"), "company")).alias("best"), F.count(F.lit(1)).alias("n_names")
    )
    return grouped.join(best, "employer_key").select("company", F.col("best.company").alias("employer"), "n_names", "n_postings")


def merge_company_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: employer names with the name their employer is best known by."""
    return merge_company_names(Tables(spark, root).postings)
