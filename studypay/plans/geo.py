"""Posting coordinates per searched city: job hubs, misplaced points and where those belong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.operators import null_safe_join
from studypay.operators.ranking import running_count
from studypay.session import materialize
from studypay.sources.tables import Tables

EARTH_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres; null if any coordinate is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Rounding may lift ``a`` just above 1. (``least`` would turn a null into 1.)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def posting_geo_clusters(
    postings: DataFrame,
    cell_deg: float = 0.05,
    hub_share: float = 0.05,
    hub_min: int = 5,
    far_km: float = 50.0,
    spread_factor: float = 5.0,
) -> DataFrame:
    """Grid clusters of posting coordinates per searched location.

    Each location's centre is the approximate median latitude and longitude
    of its points. A point is ``misplaced`` when it is (0, 0) or farther from
    the centre than ``far_km`` and ``spread_factor`` times the location's
    median distance. The others are binned into ``cell_deg`` grid cells; a
    cell holding at least ``hub_share`` of the location's points (and
    ``hub_min`` points) is a ``hub``, the rest are ``cell``. Everything is a
    grouped aggregate, so a hot city is combined map-side.
    ``cluster`` numbers a location's cells from 1, the fullest first (then by
    cell); misplaced points come last.
    Columns: country_name, city_name, cluster, kind, cell_lat, cell_lon,
    n_postings, share, mean_lat, mean_lon, max_km_from_centre.
    """
    loc = ["country_name", "city_name"]
    pts = postings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(*loc, "latitude", "longitude")
    zero = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    centre = pts.where(~zero).groupBy(*loc).agg(
        F.percentile_approx("latitude", 0.5, 10_000).alias("c_lat"),
        F.percentile_approx("longitude", 0.5, 10_000).alias("c_lon"),
    )
    cols = pts.columns
    c = centre.select(*[F.col(k).alias(f"_c_{k}") for k in loc], "c_lat", "c_lon")
    on = F.col("country_name").eqNullSafe(F.col("_c_country_name")) & F.col("city_name").eqNullSafe(F.col("_c_city_name"))
    with_c = pts.join(c, on, "left").select(*cols, "c_lat", "c_lon")
    with_d = with_c.withColumn("km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon")))
    spread = with_d.where(~zero).groupBy(*[F.col(k).alias(f"_s_{k}") for k in loc]).agg(
        F.percentile_approx("km", 0.5, 10_000).alias("med_km"), F.count(F.lit(1)).alias("n_loc")
    )
    on_s = F.col("country_name").eqNullSafe(F.col("_s_country_name")) & F.col("city_name").eqNullSafe(F.col("_s_city_name"))
    d = with_d.join(spread, on_s, "left")
    misplaced = zero | F.col("c_lat").isNull() | (
        (F.col("km") > F.lit(far_km)) & (F.col("km") > F.lit(spread_factor) * F.col("med_km"))
    )
    binned = d.select(
        *loc,
        "latitude",
        "longitude",
        "km",
        F.coalesce(F.col("n_loc"), F.lit(0)).alias("n_loc"),
        misplaced.alias("misplaced"),
        F.when(~misplaced, F.floor(F.col("latitude") / cell_deg) * cell_deg).alias("cell_lat"),
        F.when(~misplaced, F.floor(F.col("longitude") / cell_deg) * cell_deg).alias("cell_lon"),
    )
    cells = binned.groupBy(*loc, "misplaced", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.max("n_loc").alias("n_loc"),
        F.avg("latitude").alias("mean_lat"),
        F.avg("longitude").alias("mean_lon"),
        F.max("km").alias("max_km_from_centre"),
    )
    share = F.col("n_postings") / F.greatest(F.col("n_loc"), F.lit(1))
    kind = (
        F.when(F.col("misplaced"), "misplaced")
        .when((share >= hub_share) & (F.col("n_postings") >= hub_min), "hub")
        .otherwise("cell")
    )
    # A location has as many cells as its points spread over; one with very many is numbered in ranges.
    rank = F.when(F.col("misplaced"), F.lit(1)).otherwise(-F.col("n_postings"))
    numbered = running_count(
        cells.withColumn("_rank", rank), "_rank", by=loc, tiebreak=["cell_lat", "cell_lon"], out="cluster"
    )
    return numbered.select(
        *loc, F.col("cluster").cast("int").alias("cluster"), kind.alias("kind"), "cell_lat", "cell_lon", "n_postings", share.alias("share"), "mean_lat", "mean_lon",
        "max_km_from_centre",
    )


# ------------------------------------------------------- misplaced postings


def space_cell(lat: Column, lon: Column, km: float) -> list[Column]:
    """The cube of edge ``km`` that holds a point of the globe.

    Cubes in space, unlike cells of latitude and longitude, are equally wide
    everywhere: two points within ``km`` of each other lie in the same cube or in
    neighbouring ones, also across the date line and around the poles.
    """
    up, across = F.radians(lat), F.radians(lon)
    x, y, z = F.cos(up) * F.cos(across), F.cos(up) * F.sin(across), F.sin(up)
    return [F.floor(v * (EARTH_KM / km)).cast("int") for v in (x, y, z)]


def city_centres(clusters: DataFrame) -> DataFrame:
    """Mean coordinates of each named location's first cluster that is not misplaced."""
    usable = clusters.where("kind <> 'misplaced' and city_name is not null and city_name <> ''")
    first = F.min_by(F.struct("mean_lat", "mean_lon"), "cluster").alias("at")
    return usable.groupBy("country_name", "city_name").agg(first).select(
        "country_name", "city_name", F.col("at.mean_lat").alias("lat"), F.col("at.mean_lon").alias("lon")
    )


def relocate_misplaced_postings(postings: DataFrame, centres: DataFrame, near_km: float = 50.0) -> DataFrame:
    """Postings far from their own city's centre but near another one, with the city they belong to.

    ``centres`` are those of :func:`city_centres`. A posting is astray when its own
    location has no centre or one more than ``near_km`` away. Each distinct point
    meets the centres in its cube of space and the 26 around it; of those within
    ``near_km`` the nearest is named, ties going to the lower country, then city.
    Repeated postings stay repeated.
    """
    loc = ["country_name", "city_name"]
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    rows = postings.where(valid).select("src_ord", "job_id", *loc, "latitude", "longitude")
    rows = null_safe_join(rows, centres, [(c, c) for c in loc])
    astray = rows.withColumn("own_km", haversine_km(lat, lon, F.col("lat"), F.col("lon"))).drop("lat", "lon")
    astray = astray.where(F.col("own_km").isNull() | (F.col("own_km") > near_km))

    cube = ["cube_x", "cube_y", "cube_z"]
    points = astray.select("latitude", "longitude").distinct()
    points = points.withColumns(dict(zip(cube, space_cell(lat, lon, near_km))))
    around = [F.explode(F.sequence(c - 1, c + 1)) for c in space_cell(F.col("lat"), F.col("lon"), near_km)]
    spread = centres
    for name, cells in zip(cube, around):
        spread = spread.withColumn(name, cells)
    km = haversine_km(lat, lon, F.col("lat"), F.col("lon"))
    met = points.join(spread, cube).withColumn("km", km).where(F.col("km") <= near_km)
    nearest = met.groupBy("latitude", "longitude").agg(F.min(F.struct("km", *loc)).alias("near"))
    return astray.join(nearest, ["latitude", "longitude"]).select(
        "src_ord", "job_id", *loc, "own_km", F.col("near.country_name").alias("near_country"),
        F.col("near.city_name").alias("near_city"), F.col("near.km").alias("near_km"),
    )


def relocate_misplaced_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: postings that lie near another city than the searched one."""
    postings = Tables(spark, root).postings
    return relocate_misplaced_postings(postings, materialize(city_centres(posting_geo_clusters(postings))))


def posting_geo_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: grid clusters of posting coordinates per searched location."""
    return posting_geo_clusters(Tables(spark, root).postings)
