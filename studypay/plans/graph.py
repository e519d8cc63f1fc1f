"""Locations linked by shared posting ids: connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.operators.components import connected_components
from studypay.sources.tables import Tables
from studypay.session import materialize


def location_overlap_groups(postings: DataFrame) -> DataFrame:
    """Group locations that share any posting id, following links transitively.

    Each posting id links its locations to the smallest of them, so the number
    of links grows with the sightings and not with pairs of locations. Chains of
    any length end up in one group. Locations are (country_name, city_name)
    structs, which order in binary text order with null first.
    Columns: country_name, city_name, group_country, group_city, group_size.
    """
    seen = materialize(postings.select("job_id", F.struct("country_name", "city_name").alias("loc")).distinct())
    known = seen.where(F.col("job_id").isNotNull())
    hubs = known.groupBy("job_id").agg(F.min("loc").alias("hub"))
    groups = connected_components(known.join(hubs, "job_id"), "hub", "loc")
    labels = known.select("loc").distinct().join(groups, F.col("loc") == F.col("node"), "left")
    labels = materialize(labels.select("loc", F.coalesce("component", "loc").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("loc.country_name").alias("country_name"),
        F.col("loc.city_name").alias("city_name"),
        F.col("label.country_name").alias("group_country"),
        F.col("label.city_name").alias("group_city"),
        "group_size",
    )


def location_overlap_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: group locations that share any posting id, following links transitively."""
    return location_overlap_groups(Tables(spark, root).postings)
