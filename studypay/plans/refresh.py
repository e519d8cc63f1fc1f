"""Weekly refresh of one persistent warehouse.

Each fetch week is one load. It adds the dimension members that the warehouse
does not hold yet, numbered on from the highest key, and the facts of the week's
own postings; keys once given never change. Territory coordinates and currency
codes follow all postings loaded so far.

The tables lie in a :class:`TableStore`. A load writes its parts, dimensions before
facts, and then one commit record, so readers see a week entirely or not at all. A
load that was stopped has left no record and is simply done again. The record also
keeps a checksum of the postings each week was loaded from: a week
loaded again adds nothing, unless late postings have arrived for it, in which case
its facts are replaced by the fuller ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.functions import date_key, iso_date
from studypay.operators import assign_keys, null_safe_join
from studypay.plans.costs import country_rates, typed_costs
from studypay.plans.postings import fetch_weeks, in_week
from studypay.plans.warehouse import (
    TABLE_COLUMNS,
    currency_keys,
    dim_major,
    fact_education_cost,
    fact_job_postings,
    territory_keys,
    with_usd_salaries,
)
from studypay.schemas import CONTRACT_TYPE_NAME, WAREHOUSE_TABLES
from studypay.session import fresh_dir, materialize, run_concurrently
from studypay.sources.store import Part, TableStore
from studypay.sources.tables import Tables

#: Per-week sums kept beside the warehouse, from which coordinates and currency codes are brought up to date.
CITY_SUMS, RATE_FIRSTS = "city_sums", "rate_firsts"
REFRESH_SCHEMA = "week date, table_name string, rows_added bigint"


def stored_warehouse(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The eight tables of the warehouse in ``target`` as of its last complete load."""
    store = TableStore(spark, target)
    return {t: store.read(t).select(*TABLE_COLUMNS[t]) for t in WAREHOUSE_TABLES if store.of(t)}


def load_tables(store: TableStore, tables: Mapping[str, DataFrame], week: dt.date) -> None:
    """Add whole tables to the warehouse in one commit, dimensions before facts."""
    names = [n for n in WAREHOUSE_TABLES if n in tables]
    written = []
    for facts in (False, True):
        group = [n for n in names if n.startswith("fact_") == facts]
        written += run_concurrently([lambda n=n: store.write(n, week, tables[n].select(*TABLE_COLUMNS[n])) for n in group])
    store.commit(store.parts + written)


# ------------------------------------------------------------------- one week

_GROUPED = ("company", "contract_time", "category", "day", "city_name", "rate", "salary_currency")
_SETS = {
    "companies": ["company"], "attributes": ["contract_time", "category"], "dates": ["day"], "cities": ["city_name"],
    "rates": ["rate", "salary_currency"], "all": [],
}


def week_members(salaried: DataFrame) -> dict[str, DataFrame]:
    """What a week's postings bring to each dimension, from one scan.

    Every set is combined within tasks first. ``all`` is one row whose
    ``checksum`` changes with any posting of the week.
    """
    columns = [c for c in salaried.columns if c not in ("salary_min_usd", "salary_max_usd", "salary_mean_usd")]
    row_hash = F.xxhash64(*columns).cast("decimal(20,0)")
    rows = salaried.select(*_GROUPED[:3], iso_date("created_at").alias("day"), *_GROUPED[4:], "src_ord", "latitude", "longitude",
                           row_hash.alias("row_hash"))
    found = materialize(rows.groupingSets(list(_SETS.values()), *_GROUPED).agg(
        F.grouping_id().alias("gid"), F.min("src_ord").alias("first_ord"), F.count(F.lit(1)).alias("n_rows"),
        F.sum("latitude").alias("lat_sum"), F.count("latitude").alias("lat_n"),
        F.sum("longitude").alias("lon_sum"), F.count("longitude").alias("lon_n"),
        F.sum("row_hash").alias("hash_sum"),
    ))
    # grouping_id has a bit per column, the first one highest, set where the column is not grouped.
    ids = {name: sum(1 << i for i, c in enumerate(reversed(_GROUPED)) if c not in cols) for name, cols in _SETS.items()}
    return {name: found.where(F.col("gid") == gid) for name, gid in ids.items()}


def add_members(store: TableStore, table: str, week: dt.date, members: DataFrame, pairs: Mapping[str, str],
                key: str, constants: Mapping[str, str] | None = None) -> list[Part]:
    """Write the members (column -> dimension column in ``pairs``) that ``table`` lacks, numbered on from its highest key."""
    fresh, top = members.select(*pairs, "first_ord"), 0
    if store.of(table):
        held = store.read(table)
        top = held.agg(F.max(key)).first()[0] or 0
        marked = held.select(*pairs.values()).withColumn("_held", F.lit(True))
        known = null_safe_join(fresh, marked, list(pairs.items()), keep_right=["_held"])
        fresh = known.where(F.col("_held").isNull()).drop("_held")
    keyed = assign_keys(fresh, "_n", "first_ord")
    columns = {**{new: F.col(old) for old, new in pairs.items()}, key: F.col("_n") + F.lit(int(top))}
    columns |= {c: F.lit(v) for c, v in (constants or {}).items()}
    part = store.write(table, week, keyed.select(*[columns[c].alias(c) for c in TABLE_COLUMNS[table]]))
    return [part] if part.row_count else []


def add_dates(store: TableStore, week: dt.date, dates: DataFrame) -> list[Part]:
    """Write the creation dates that the date dimension lacks; their keys are the dates themselves."""
    fresh = dates.where("day is not null").select(F.date_format("day", "yyyy-MM-dd").alias("Date"), date_key("day").alias("DateID"))
    if store.of("DimDate"):
        fresh = fresh.join(store.read("DimDate").select("DateID"), "DateID", "left_anti")
    part = store.write("DimDate", week, fresh.select(*TABLE_COLUMNS["DimDate"]))
    return [part] if part.row_count else []


def located(keys: DataFrame, sums: DataFrame) -> DataFrame:
    """Territories with the mean coordinates of all postings loaded for their city name."""
    means = sums.groupBy(F.col("city_name").alias("_city")).agg(
        (F.sum("lon_sum") / F.nullif(F.sum("lon_n"), F.lit(0))).alias("Longitude"),
        (F.sum("lat_sum") / F.nullif(F.sum("lat_n"), F.lit(0))).alias("Latitude"),
    )
    joined = keys.join(means, F.col("City") == F.col("_city"), "left")
    return joined.select(*TABLE_COLUMNS["DimTerritory"])


def labelled(keys: DataFrame, firsts: DataFrame) -> DataFrame:
    """Currencies with the code of the earliest posting loaded at their rate, or USD."""
    earliest = F.min_by("salary_currency", F.struct("first_ord", "salary_currency"))
    codes = firsts.groupBy(F.col("rate").alias("_rate")).agg(earliest.alias("_code"))
    joined = keys.join(codes, F.col("Money") == F.col("_rate"), "left")
    return joined.select("CurrencyID", "Money", F.coalesce("_code", F.lit("USD")).alias("CurrencyCode"))


def refresh_week(store: TableStore, cost_rows: DataFrame, rates: DataFrame, postings: DataFrame, week: dt.date) -> dict[str, int]:
    """Load the postings of one fetch week; returns the rows added to each table.

    ``rates`` are the conversion rates of :func:`country_rates`. The first load
    brings in all of ``cost_rows``, with their three dimensions and their fact.
    """
    added = dict.fromkeys(WAREHOUSE_TABLES, 0)
    salaried = with_usd_salaries(postings.where(in_week("fetched_at", week)), rates)
    members = week_members(salaried)
    total = members["all"].first()
    if total is None or not total["n_rows"]:
        return added
    checksum = f"{total['n_rows']}:{total['hash_sum']}"
    before = store.of("fact_job_postings", week)
    if before and before[0].checksum == checksum:
        return added

    # What this week told before is replaced; members it added stay.
    replaced = {CITY_SUMS, RATE_FIRSTS, "fact_job_postings"}
    parts = [p for p in store.parts if p.week != week or p.table_name not in replaced]
    costs = typed_costs(cost_rows)
    first_load = not store.of("DimTerritory")

    cities = members["cities"].where("city_name is not null").select("city_name", "lat_sum", "lat_n", "lon_sum", "lon_n")
    firsts = members["rates"].select("rate", "salary_currency", "first_ord")

    def territories() -> list[Part]:
        own = store.write(CITY_SUMS, week, cities)
        keys = (
            territory_keys(costs).withColumnRenamed("Living_Cost_Index", "LivingCostIndex") if first_load
            else store.read("DimTerritory").drop("Longitude", "Latitude")
        )
        sums = [p for p in parts if p.table_name == CITY_SUMS] + [own]
        return [own, store.write("DimTerritory", week, located(keys, store.read(CITY_SUMS, sums)))]

    def currencies() -> list[Part]:
        own = store.write(RATE_FIRSTS, week, firsts)
        keys = currency_keys(costs) if first_load else store.read("DimCurrency").drop("CurrencyCode")
        told = [p for p in parts if p.table_name == RATE_FIRSTS] + [own]
        return [own, store.write("DimCurrency", week, labelled(keys, store.read(RATE_FIRSTS, told)))]

    loads = [
        territories, currencies, lambda: add_dates(store, week, members["dates"]),
        lambda: add_members(store, "DimCompanies", week, members["companies"].where("company is not null"),
                            {"company": "CompanyName"}, "CompaniesID"),
        lambda: add_members(store, "DimAtributes", week, members["attributes"],
                            {"contract_time": "ContractTime", "category": "JobCategory"}, "ContractTypeID",
                            {"ContractTypeName": CONTRACT_TYPE_NAME}),
    ]
    if first_load:
        loads.append(lambda: [store.write("DimMajor", week, dim_major(costs))])
    new = reduce(list.__add__, run_concurrently(loads))
    rewritten = {"DimTerritory", "DimCurrency"}
    parts = [p for p in parts if p.table_name not in rewritten] + new

    def dimension(name: str) -> DataFrame:
        held = [p for p in parts if p.table_name == name]
        return store.read(name, held) if held else store.spark.createDataFrame([], "CompanyName string, CompaniesID long")

    facts = []
    if first_load:
        education = fact_education_cost(costs, dimension("DimTerritory"), dimension("DimMajor"), dimension("DimCurrency"))
        facts.append(store.write("fact_education_cost", week, education))
    jobs = fact_job_postings(salaried, dimension("DimTerritory"), dimension("DimCompanies"), dimension("DimAtributes"))
    facts.append(store.write("fact_job_postings", week, jobs, checksum))
    store.commit(parts + facts)

    for p in new + facts:
        if p.table_name in added and (first_load or p.table_name not in rewritten):
            added[p.table_name] += p.row_count
    added["fact_job_postings"] -= sum(p.row_count for p in before)
    return added


def refresh_warehouse(cost_rows: DataFrame, postings: DataFrame, target: str) -> DataFrame:
    """Bring the warehouse in ``target`` up to date with ``postings``, week by week.

    Returns one row per fetch week and table: week, table_name, rows_added. Weeks
    loaded before cost one scan each and add nothing unless late postings came in.
    """
    spark = postings.sparkSession
    store, rates = TableStore(spark, target), materialize(country_rates(cost_rows))
    rows = []
    for week in fetch_weeks(postings):
        added = refresh_week(store, cost_rows, rates, postings, week)
        rows += [(week, name, added[name]) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def refresh_warehouse_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the stored postings week by week into the warehouse in ``target``, or a new one."""
    t = Tables(spark, root)
    return refresh_warehouse(t.cost_rows, t.postings, target or fresh_dir(spark, "refreshed_warehouse"))
