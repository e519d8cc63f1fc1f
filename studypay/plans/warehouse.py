"""Star schema for comparing study costs with pay: six dimensions, two facts.

Surrogate keys are dense 1..n in first-seen order: the lowest cost-file line
(``line_no``) or the lowest fetch position (``src_ord``) of each member.
Text is compared exactly, null matches null, and empty cost-file text is
treated as null. All joins are equi-joins on ``<=>`` keys, so AQE can choose
broadcast (after measuring the dimension) or sort-merge with skew splitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.functions import date_key, iso_date, null_if_empty, salary_midpoint, to_usd
from studypay.operators import assign_keys, first_non_null_seen, first_seen, null_safe_join
from studypay.plans.costs import country_rates, typed_costs
from studypay.schemas import (
    CONTRACT_TYPE_NAME,
    DIM_ATTRIBUTES,
    DIM_COMPANIES,
    DIM_CURRENCY,
    DIM_DATE,
    DIM_MAJOR,
    DIM_TERRITORY,
    FACT_EDUCATION_COST,
    FACT_JOB_POSTINGS,
)
from studypay.sources.tables import Tables
from studypay.session import materialize, run_concurrently


@dataclass(frozen=True)
class WarehouseOptions:
    """Switches for the modelling choices of the default build.

    * ``one_territory_per_city``: resolve each posting to the first territory
      of its city instead of one row per cost index of the city.
    * ``coords_by_country``: average coordinates per (country, city) instead
      of per city name across countries.
    * ``dedupe_postings``: keep only each posting id's first sighting.
    """

    one_territory_per_city: bool = False
    coords_by_country: bool = False
    dedupe_postings: bool = False


# ---------------------------------------------------------------- salaries


def with_usd_salaries(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate``, ``salary_min_usd``, ``salary_max_usd``, ``salary_mean_usd``.

    The rate is the country's first-line rate (1.0 when missing or when the
    country has no cost row); the posting's own currency is ignored. The rate
    table has one row per country, so the join never multiplies postings.
    """
    r = rates.select(F.col("Country").alias("__rate_country"), F.col("rate").alias("__rate"))
    joined = postings.join(r, postings["country_name"] == r["__rate_country"], "left")
    rate = F.coalesce(F.col("__rate"), F.lit(1.0))
    lo = to_usd("salary_min", rate)
    hi = to_usd("salary_max", rate)
    out = joined.withColumns({"rate": rate, "salary_min_usd": lo, "salary_max_usd": hi})
    out = out.withColumn("salary_mean_usd", salary_midpoint("salary_min_usd", "salary_max_usd"))
    return out.drop("__rate_country", "__rate")


def normalize_salaries(postings: DataFrame, cost_rows: DataFrame) -> DataFrame:
    """USD salary bounds and midpoint for every posting row.

    Columns: src_ord, job_id, rate, salary_min_usd, salary_max_usd, salary_mean_usd.
    """
    salaried = with_usd_salaries(postings, country_rates(cost_rows))
    return salaried.select("src_ord", "job_id", "rate", "salary_min_usd", "salary_max_usd", "salary_mean_usd")


# -------------------------------------------------------------- dimensions


def city_coordinates(postings: DataFrame, by_country: bool = False) -> DataFrame:
    """Mean latitude and longitude per city name (or per country and city).

    Each mean skips its own nulls; the null-city group is dropped.
    """
    keys = ["country_name", "city_name"] if by_country else ["city_name"]
    return (
        postings.where(F.col("city_name").isNotNull())
        .groupBy(*keys)
        .agg(
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def territory_keys(costs: DataFrame) -> DataFrame:
    """Key of each (Country, City, cost index) of the typed cost rows."""
    return assign_keys(first_seen(costs, ["Country", "City", "Living_Cost_Index"], "line_no"), "TeritoryID", "first_ord")


def currency_keys(costs: DataFrame) -> DataFrame:
    """Key of each distinct parsed rate (``Money``) of the typed cost rows."""
    keyed = assign_keys(first_seen(costs, ["Exchange_Rate"], "line_no"), "CurrencyID", "first_ord")
    return keyed.select("CurrencyID", F.col("Exchange_Rate").alias("Money"))


def dim_territory(
    costs: DataFrame, postings: DataFrame, coords_by_country: bool = False, coords: DataFrame | None = None
) -> DataFrame:
    """One row per (Country, City, cost index) of the typed cost rows.

    ``coords`` may carry precomputed city coordinates (see
    :func:`posting_members`); otherwise they are computed from ``postings``.
    """
    keyed = territory_keys(costs)
    if coords is None:
        coords = city_coordinates(postings, by_country=coords_by_country)
    if coords_by_country:
        pairs = [("Country", "country_name"), ("City", "city_name")]
    else:
        pairs = [("City", "city_name")]
    # City is null-safe here only in form: the coordinate table has no null city.
    with_coords = keyed.join(
        coords,
        on=[keyed[a] == coords[b] for a, b in pairs],
        how="left",
    ).select(keyed["*"], coords["latitude"], coords["longitude"])
    return with_coords.select(
        "TeritoryID",
        "Country",
        "City",
        F.col("longitude").alias("Longitude"),
        F.col("latitude").alias("Latitude"),
        F.col("Living_Cost_Index").alias("LivingCostIndex"),
    )


def dim_major(costs: DataFrame) -> DataFrame:
    """One row per (University, Program, Level, Duration_Years)."""
    members = first_seen(costs, ["University", "Program", "Level", "Duration_Years"], "line_no")
    keyed = assign_keys(members, "UniversitiesID", "first_ord")
    return keyed.select(
        "UniversitiesID",
        F.col("University").alias("UniversityName"),
        "Program",
        F.col("Level").alias("Degree"),
        "Duration_Years",
    )


def dim_companies(postings: DataFrame) -> DataFrame:
    """One row per non-null employer name, compared exactly."""
    # Stored first: numbering counts the members, and would read the postings again for that.
    return _companies_from(materialize(first_non_null_seen(postings, "company", "src_ord")))


def _companies_from(members: DataFrame) -> DataFrame:
    keyed = assign_keys(members, "CompaniesID", "first_ord")
    return keyed.select(F.col("company").alias("CompanyName"), "CompaniesID")


def dim_attributes(postings: DataFrame) -> DataFrame:
    """One row per (contract_time, category) pair, nulls included."""
    return _attributes_from(materialize(first_seen(postings, ["contract_time", "category"], "src_ord")))


def _attributes_from(members: DataFrame) -> DataFrame:
    keyed = assign_keys(members, "ContractTypeID", "first_ord")
    return keyed.select(
        "ContractTypeID",
        F.lit(CONTRACT_TYPE_NAME).alias("ContractTypeName"),
        F.col("contract_time").alias("ContractTime"),
        F.col("category").alias("JobCategory"),
    )


def dim_date(postings: DataFrame) -> DataFrame:
    """Observed posting creation dates only (not a calendar)."""
    return _dates_from(postings.select(iso_date("created_at").alias("d")).where(F.col("d").isNotNull()).distinct())


def _dates_from(dates: DataFrame) -> DataFrame:
    return dates.select(F.date_format("d", "yyyy-MM-dd").alias("Date"), date_key("d").alias("DateID"))


def dim_currency(costs: DataFrame, salaried: DataFrame) -> DataFrame:
    """One row per distinct parsed rate, labelled by the first posting converted at it.

    ``salaried`` is postings with ``rate`` (see :func:`with_usd_salaries`).
    A rate no posting used, and the null rate, are labelled USD.
    """
    # One read of the postings: the first posting per (rate, currency), then the first of these per rate.
    firsts = salaried.groupBy("rate", "salary_currency").agg(F.min("src_ord").alias("_first"))
    earliest = F.min_by("salary_currency", F.struct("_first", "salary_currency"))
    labels = firsts.where("_first is not null").groupBy("rate").agg(earliest.alias("CurrencyCode"))
    keyed = currency_keys(costs)
    joined = keyed.join(labels, keyed["Money"] == labels["rate"], "left")
    return joined.select("CurrencyID", "Money", F.coalesce("CurrencyCode", F.lit("USD")).alias("CurrencyCode"))


# Grouping ids of the sets in :func:`posting_members` (bit set = column not grouped),
# for the column order company, contract_time, category, d, city_name.
_G_COMPANY, _G_ATTRIBUTES, _G_DATE, _G_CITY = 15, 19, 29, 30


def posting_members(postings: DataFrame) -> DataFrame:
    """First-seen members of the postings-based dimensions in one scan.

    One grouping-sets aggregate yields the distinct companies, (contract time,
    category) pairs and creation dates with their lowest src_ord, and the
    mean coordinates per city name. Partial aggregation runs map-side for all
    sets at once, so postings are read and shuffled once instead of four
    times; the result is small (one row per member).
    """
    p = postings.select(
        "src_ord", "company", "contract_time", "category", iso_date("created_at").alias("d"), "city_name",
        "latitude", "longitude",
    )
    sets = [["company"], ["contract_time", "category"], ["d"], ["city_name"]]
    return p.groupingSets(sets, "company", "contract_time", "category", "d", "city_name").agg(
        F.grouping_id().alias("gid"),
        F.min("src_ord").alias("first_ord"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def dimensions_from_members(members: DataFrame) -> dict[str, DataFrame]:
    """Company, attribute and date dimensions and city coordinates from :func:`posting_members`."""
    m = F.col("gid")
    companies = members.where((m == _G_COMPANY) & F.col("company").isNotNull()).select("company", "first_ord")
    attributes = members.where(m == _G_ATTRIBUTES).select("contract_time", "category", "first_ord")
    dates = members.where((m == _G_DATE) & F.col("d").isNotNull()).select("d")
    coords = members.where((m == _G_CITY) & F.col("city_name").isNotNull()).select(
        "city_name", "latitude", "longitude", "n_rows"
    )
    return {
        "DimCompanies": _companies_from(companies),
        "DimAtributes": _attributes_from(attributes),
        "DimDate": _dates_from(dates),
        "coords": coords,
    }


# ------------------------------------------------------------------- facts


def fact_education_cost(costs: DataFrame, territory: DataFrame, major: DataFrame, currency: DataFrame) -> DataFrame:
    """Every cost row with its programme, territory and currency keys.

    A cost row meets every territory of its (Country, City), so a city with k
    cost indexes gives k rows; ``EducationID`` numbers them by
    (line_no, TeritoryID).
    """
    t = territory.select(F.col("TeritoryID"), F.col("Country").alias("t_country"), F.col("City").alias("t_city"))
    with_t = null_safe_join(costs, t, [("Country", "t_country"), ("City", "t_city")], how="left")
    m = major.select(
        "UniversitiesID",
        F.col("UniversityName").alias("m_u"),
        F.col("Program").alias("m_p"),
        F.col("Degree").alias("m_l"),
        F.col("Duration_Years").alias("m_d"),
    )
    with_m = null_safe_join(
        with_t, m, [("University", "m_u"), ("Program", "m_p"), ("Level", "m_l"), ("Duration_Years", "m_d")]
    )
    c = currency.select("CurrencyID", F.col("Money").alias("c_money"))
    with_c = null_safe_join(with_m, c, [("Exchange_Rate", "c_money")])
    keyed = assign_keys(with_c, "EducationID", "line_no", tiebreak=["TeritoryID"])
    return keyed.select(
        "EducationID",
        F.col("UniversitiesID").alias("University"),
        F.col("TeritoryID").alias("location"),
        "Tuition_USD",
        "Visa_Fee_USD",
        "Insurance_USD",
        "Rent_USD",
        F.col("CurrencyID").alias("Exchange_Rate"),
    )


def first_territory_per_city(territory: DataFrame) -> DataFrame:
    """The lowest-key territory of each (Country, City)."""
    return territory.groupBy("Country", "City").agg(F.min("TeritoryID").alias("TeritoryID"))


def with_place(postings: DataFrame) -> DataFrame:
    """Add ``_country`` and ``_city``, by which a posting meets its territories: empty names are null."""
    return postings.withColumns({"_country": null_if_empty("country_name"), "_city": null_if_empty("city_name")})


def resolve_job_keys(
    salaried: DataFrame,
    territory: DataFrame,
    companies: DataFrame,
    attributes: DataFrame,
    one_territory: bool = False,
    how_territory: str = "inner",
) -> DataFrame:
    """Postings with territory, company and attribute keys (not yet projected).

    With ``how_territory='left'`` and a left company join, unresolved rows are
    kept with null keys so callers can report them. Empty country and city
    names count as null, as in the territory dimension; with ``one_territory``
    they are compared as they stand.
    """
    t_src = first_territory_per_city(territory) if one_territory else territory
    t = t_src.select("TeritoryID", F.col("Country").alias("t_country"), F.col("City").alias("t_city"))
    places = salaried if one_territory else with_place(salaried)
    pairs = [("country_name", "t_country"), ("city_name", "t_city")] if one_territory else [("_country", "t_country"), ("_city", "t_city")]
    with_t = null_safe_join(places, t, pairs, how=how_territory, keep_right=["TeritoryID"]).drop("_country", "_city")
    comp = companies.select(F.col("CompanyName").alias("c_name"), "CompaniesID")
    with_c = with_t.join(comp, with_t["company"] == comp["c_name"], "left").drop("c_name")
    a = attributes.select("ContractTypeID", F.col("ContractTime").alias("a_ct"), F.col("JobCategory").alias("a_cat"))
    return null_safe_join(with_c, a, [("contract_time", "a_ct"), ("category", "a_cat")], keep_right=["ContractTypeID"])


def project_job_fact(resolved: DataFrame) -> DataFrame:
    """Fact columns from resolved postings; rows without territory or company drop."""
    return resolved.where(F.col("TeritoryID").isNotNull() & F.col("CompaniesID").isNotNull()).select(
        "job_id",
        "title",
        F.col("TeritoryID").alias("location"),
        F.col("ContractTypeID").alias("contract_attributes"),
        F.col("salary_min_usd").alias("salary_min"),
        F.col("salary_mean_usd").alias("salary_mean"),
        F.col("salary_max_usd").alias("salary_max"),
        "url",
        F.col("CompaniesID").alias("company"),
        F.coalesce(date_key(iso_date("created_at")), F.lit(0)).alias("created_at"),
        F.lit(1).alias("is_active"),
    )


def fact_job_postings(
    salaried: DataFrame,
    territory: DataFrame,
    companies: DataFrame,
    attributes: DataFrame,
    one_territory: bool = False,
) -> DataFrame:
    """Postings with territory, attribute, company and date keys and USD pay.

    The date key is computed from the text (``yyyyMMdd``, 0 when the posting
    has no date), which equals the date dimension's key without a join.
    """
    resolved = resolve_job_keys(salaried, territory, companies, attributes, one_territory)
    return project_job_fact(resolved)


# --------------------------------------------------------------- the build


class WarehouseParts:
    """Inputs of a warehouse build, prepared once and shared by all tables."""

    def __init__(self, cost_rows: DataFrame, postings: DataFrame, options: WarehouseOptions | None = None,
                 cost_order: str = "line_no"):
        self.options = options or WarehouseOptions()
        if cost_order != "line_no":
            cost_rows = cost_rows.withColumnRenamed(cost_order, "line_no")
        self.cost_rows = cost_rows
        if self.options.dedupe_postings:
            from studypay.plans.postings import dedupe_postings

            postings = dedupe_postings(postings)
        self.postings = postings
        self.costs = typed_costs(cost_rows)
        self.rates = country_rates(cost_rows)
        self.salaried = with_usd_salaries(postings, self.rates)

    def dimensions(self, checkpointed: bool = False) -> dict[str, DataFrame]:
        """The six dimensions; with ``checkpointed`` each is checkpointed once
        so later joins reuse it instead of recomputing its numbering."""
        o = self.options
        members = posting_members(self.postings)
        if checkpointed:
            members = materialize(members)
        from_members = dimensions_from_members(members)
        coords = None if o.coords_by_country else from_members["coords"]
        dims = {
            "DimTerritory": dim_territory(self.costs, self.postings, o.coords_by_country, coords=coords),
            "DimMajor": dim_major(self.costs),
            "DimCompanies": from_members["DimCompanies"],
            "DimAtributes": from_members["DimAtributes"],
            "DimDate": from_members["DimDate"],
            "DimCurrency": dim_currency(self.costs, self.salaried),
        }
        if checkpointed:
            names = list(dims)
            done = run_concurrently([lambda d=dims[n]: materialize(d) for n in names])
            dims = dict(zip(names, done))
        return dims

    def facts(self, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            "fact_education_cost": fact_education_cost(
                self.costs, dims["DimTerritory"], dims["DimMajor"], dims["DimCurrency"]
            ),
            "fact_job_postings": fact_job_postings(
                self.salaried, dims["DimTerritory"], dims["DimCompanies"], dims["DimAtributes"],
                self.options.one_territory_per_city,
            ),
        }


def build_warehouse(
    cost_rows: DataFrame,
    postings: DataFrame,
    options: WarehouseOptions | None = None,
    checkpointed: bool = True,
) -> dict[str, DataFrame]:
    """All eight tables, dimensions first, as lazy DataFrames.

    With ``checkpointed`` the dimensions are checkpointed (written once to the
    session's checkpoint folder) so the facts join against the same keys that
    are loaded, without recomputing the dimensions from the raw tables.
    """
    parts = WarehouseParts(cost_rows, postings, options)
    dims = parts.dimensions(checkpointed=checkpointed)
    return {**dims, **parts.facts(dims)}


# -------------------------------------------------------------------- jobs

TABLE_COLUMNS = {
    "DimTerritory": DIM_TERRITORY,
    "DimMajor": DIM_MAJOR,
    "DimCompanies": DIM_COMPANIES,
    "DimAtributes": DIM_ATTRIBUTES,
    "DimDate": DIM_DATE,
    "DimCurrency": DIM_CURRENCY,
    "fact_education_cost": FACT_EDUCATION_COST,
    "fact_job_postings": FACT_JOB_POSTINGS,
}


def _parts(spark: SparkSession, root: str, options: WarehouseOptions | None = None) -> WarehouseParts:
    t = Tables(spark, root)
    return WarehouseParts(t.cost_rows, t.postings, options)


def normalize_salaries_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: uSD salary bounds and midpoint for every posting row."""
    t = Tables(spark, root)
    return normalize_salaries(t.postings, t.cost_rows)


def city_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: mean latitude and longitude per city name (or per country and city)."""
    return city_coordinates(Tables(spark, root).postings)


def dim_territory_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: one row per (Country, City, cost index) of the typed cost rows."""
    p = _parts(spark, root)
    return dim_territory(p.costs, p.postings)


def dim_territory_country_coords_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: territory dimension with coordinates averaged per country and city."""
    p = _parts(spark, root)
    return dim_territory(p.costs, p.postings, coords_by_country=True)


def dim_major_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: one row per (University, Program, Level, Duration_Years)."""
    return dim_major(_parts(spark, root).costs)


def dim_companies_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: one row per non-null employer name, compared exactly."""
    return dim_companies(Tables(spark, root).postings)


def dim_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: one row per (contract_time, category) pair, nulls included."""
    return dim_attributes(Tables(spark, root).postings)


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: observed posting creation dates only (not a calendar)."""
    return dim_date(Tables(spark, root).postings)


def dim_currency_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: one row per distinct parsed rate, labelled by the first posting converted at it."""
    p = _parts(spark, root)
    return dim_currency(p.costs, p.salaried)


def fact_education_cost_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: every cost row with its programme, territory and currency keys."""
    # The fact needs only the keys of its dimensions, and those come from cost rows alone.
    costs = typed_costs(Tables(spark, root).cost_rows)
    t, m, c = run_concurrently([
        lambda: materialize(territory_keys(costs)),
        lambda: materialize(dim_major(costs)),
        lambda: materialize(currency_keys(costs)),
    ])
    return fact_education_cost(costs, t, m, c)


def fact_job_postings_job(spark: SparkSession, root: str, one_territory: bool = False) -> DataFrame:
    """Over the tables in ``root``: postings with territory, attribute, company and date keys and USD pay."""
    p = _parts(spark, root)
    t, c, a = job_fact_dimensions(p)
    return fact_job_postings(p.salaried, t, c, a, one_territory)


def job_fact_dimensions(p: WarehouseParts) -> list[DataFrame]:
    """Territory, company and attribute dimensions, checkpointed, from one postings scan."""
    members = dimensions_from_members(materialize(posting_members(p.postings)))
    return run_concurrently([
        lambda: materialize(dim_territory(p.costs, p.postings, coords=members["coords"])),
        lambda: materialize(members["DimCompanies"]),
        lambda: materialize(members["DimAtributes"]),
    ])


def fact_job_postings_one_territory_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: the job fact with each city resolved to its first territory only."""
    return fact_job_postings_job(spark, root, one_territory=True)


def warehouse_tables_job(spark: SparkSession, root: str, options: WarehouseOptions | None = None) -> dict[str, DataFrame]:
    """The eight tables of one build over the stored tables, not yet written."""
    t = Tables(spark, root)
    return build_warehouse(t.cost_rows, t.postings, options)


def load_warehouse(
    tables: dict[str, DataFrame],
    target: str | None = None,
    *,
    mode: str = "append",
    jdbc: dict[str, str] | None = None,
) -> list[tuple[str, int]]:
    """Append the eight tables (dimensions first) to a folder or a JDBC database."""
    from studypay.schemas import WAREHOUSE_TABLES
    from studypay.sources.sinks import write_tables

    ordered = {n: tables[n].select(*TABLE_COLUMNS[n]) for n in WAREHOUSE_TABLES}
    dims = [n for n in WAREHOUSE_TABLES if not n.startswith("fact_")]
    facts = [n for n in WAREHOUSE_TABLES if n.startswith("fact_")]
    # Every dimension is written before any fact; within each group the
    # writes are independent and run side by side.
    written = write_tables(ordered, dims, target, mode=mode, jdbc=jdbc, concurrent=True)
    return written + write_tables(ordered, facts, target, mode=mode, jdbc=jdbc, concurrent=True)


def build_and_load(
    cost_rows: DataFrame,
    postings: DataFrame,
    target: str | None = None,
    *,
    options: WarehouseOptions | None = None,
    mode: str = "append",
    jdbc: dict[str, str] | None = None,
) -> DataFrame:
    """Weekly warehouse build: build all eight tables and append them.

    Returns one (table_name, row_count) row per table written. With no
    postings nothing is built or written, not even the cost tables, and the
    result is empty.
    """
    from studypay.sources.sinks import summary_frame

    spark = postings.sparkSession
    if postings.isEmpty():
        return summary_frame(spark, [])
    tables = build_warehouse(cost_rows, postings, options)
    return summary_frame(spark, load_warehouse(tables, target, mode=mode, jdbc=jdbc))


def build_warehouse_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the warehouse from the stored tables and append it to ``target``.

    Without a target the tables go to a new folder below the session's
    checkpoint folder.
    """
    from studypay.session import fresh_dir

    t = Tables(spark, root)
    target = target or fresh_dir(spark, "warehouse")
    return build_and_load(t.cost_rows, t.postings, target)


# ------------------------------------------------------------ results as SQL
# DuckDB statements over the stored tables (registered as views under their
# names) that state what the builders above return. Tests compare them.

#: Trimmed text read as a decimal, else NULL (DuckDB).
SQL_DECIMAL = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim({c}) AS DOUBLE) END"
)
#: Calendar date of ISO-8601 text, else NULL (DuckDB).
SQL_ISO_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    "([.][0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?') "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"
)

_SQL_COSTS = f"""costs AS (
  SELECT line_no, Country, NULLIF(City, '') AS City, NULLIF(University, '') AS University,
         NULLIF(Program, '') AS Program, NULLIF(Level, '') AS Level,
         {SQL_DECIMAL.format(c='Duration_Years')} AS Duration_Years,
         {SQL_DECIMAL.format(c='Tuition_USD')} AS Tuition_USD,
         {SQL_DECIMAL.format(c='Living_Cost_Index')} AS Living_Cost_Index,
         {SQL_DECIMAL.format(c='Rent_USD')} AS Rent_USD,
         {SQL_DECIMAL.format(c='Visa_Fee_USD')} AS Visa_Fee_USD,
         {SQL_DECIMAL.format(c='Insurance_USD')} AS Insurance_USD,
         {SQL_DECIMAL.format(c='Exchange_Rate')} AS Exchange_Rate
  FROM cost_rows)"""

_SQL_SALARIED = f"""rates AS (
  SELECT Country, coalesce(first({SQL_DECIMAL.format(c='Exchange_Rate')} ORDER BY line_no), 1.0) AS rate
  FROM cost_rows GROUP BY Country),
salaried AS (
  SELECT p.*, coalesce(r.rate, 1.0) AS rate,
         coalesce(TRY_CAST(trunc(p.salary_min / NULLIF(coalesce(r.rate, 1.0), 0)) AS BIGINT), 0) AS lo,
         coalesce(TRY_CAST(trunc(p.salary_max / NULLIF(coalesce(r.rate, 1.0), 0)) AS BIGINT), 0) AS hi
  FROM postings p LEFT JOIN rates r ON p.country_name = r.Country),
usd AS (
  SELECT *, lo AS salary_min_usd, hi AS salary_max_usd,
         CASE WHEN lo > 0 AND hi = 0 THEN lo WHEN hi > 0 AND lo = 0 THEN hi
              ELSE CAST(trunc((lo + hi) / 2.0) AS BIGINT) END AS salary_mean_usd
  FROM salaried)"""

NORMALIZE_SALARIES_SQL = f"""WITH {_SQL_SALARIED}
SELECT src_ord, job_id, rate, salary_min_usd, salary_max_usd, salary_mean_usd FROM usd"""

CITY_COORDINATES_SQL = """SELECT city_name, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n_rows
FROM postings WHERE city_name IS NOT NULL GROUP BY city_name"""

_SQL_TERRITORY = f"""{_SQL_COSTS},
terr AS (
  SELECT row_number() OVER (ORDER BY min(line_no)) AS TeritoryID, Country, City, Living_Cost_Index
  FROM costs GROUP BY Country, City, Living_Cost_Index),
coords AS ({CITY_COORDINATES_SQL}),
dim_territory AS (
  SELECT t.TeritoryID, t.Country, t.City, c.longitude AS Longitude, c.latitude AS Latitude,
         t.Living_Cost_Index AS LivingCostIndex
  FROM terr t LEFT JOIN coords c ON t.City = c.city_name)"""

DIM_TERRITORY_SQL = f"WITH {_SQL_TERRITORY} SELECT * FROM dim_territory"

_SQL_MAJOR = """dim_major AS (
  SELECT row_number() OVER (ORDER BY min(line_no)) AS UniversitiesID, University AS UniversityName, Program,
         Level AS Degree, Duration_Years
  FROM costs GROUP BY University, Program, Level, Duration_Years)"""

DIM_MAJOR_SQL = f"WITH {_SQL_COSTS}, {_SQL_MAJOR} SELECT * FROM dim_major"

_SQL_COMPANIES = """dim_companies AS (
  SELECT company AS CompanyName, row_number() OVER (ORDER BY min(src_ord)) AS CompaniesID
  FROM postings WHERE company IS NOT NULL GROUP BY company)"""

DIM_COMPANIES_SQL = f"WITH {_SQL_COMPANIES} SELECT * FROM dim_companies"

_SQL_ATTRIBUTES = """dim_attributes AS (
  SELECT row_number() OVER (ORDER BY min(src_ord)) AS ContractTypeID, 'Pobrane z API' AS ContractTypeName,
         contract_time AS ContractTime, category AS JobCategory
  FROM postings GROUP BY contract_time, category)"""

DIM_ATTRIBUTES_SQL = f"WITH {_SQL_ATTRIBUTES} SELECT * FROM dim_attributes"

DIM_DATE_SQL = f"""SELECT DISTINCT strftime(d, '%Y-%m-%d') AS Date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateID
FROM (SELECT {SQL_ISO_DATE.format(c='created_at')} AS d FROM postings) WHERE d IS NOT NULL"""

_SQL_CURRENCY = """labels AS (
  SELECT rate, first(salary_currency ORDER BY src_ord) AS code FROM usd GROUP BY rate),
dim_currency AS (
  SELECT k.CurrencyID, k.Exchange_Rate AS Money, coalesce(l.code, 'USD') AS CurrencyCode
  FROM (SELECT row_number() OVER (ORDER BY min(line_no)) AS CurrencyID, Exchange_Rate
        FROM costs GROUP BY Exchange_Rate) k
  LEFT JOIN labels l ON k.Exchange_Rate = l.rate)"""

DIM_CURRENCY_SQL = f"WITH {_SQL_COSTS}, {_SQL_SALARIED}, {_SQL_CURRENCY} SELECT * FROM dim_currency"

FACT_EDUCATION_COST_SQL = f"""WITH {_SQL_TERRITORY}, {_SQL_MAJOR}, {_SQL_SALARIED}, {_SQL_CURRENCY}
SELECT row_number() OVER (ORDER BY c.line_no, t.TeritoryID) AS EducationID, m.UniversitiesID AS University,
       t.TeritoryID AS location, c.Tuition_USD, c.Visa_Fee_USD, c.Insurance_USD, c.Rent_USD,
       cur.CurrencyID AS Exchange_Rate
FROM costs c
LEFT JOIN dim_territory t ON c.Country IS NOT DISTINCT FROM t.Country AND c.City IS NOT DISTINCT FROM t.City
LEFT JOIN dim_major m ON c.University IS NOT DISTINCT FROM m.UniversityName AND c.Program IS NOT DISTINCT FROM m.Program
     AND c.Level IS NOT DISTINCT FROM m.Degree AND c.Duration_Years IS NOT DISTINCT FROM m.Duration_Years
LEFT JOIN dim_currency cur ON c.Exchange_Rate IS NOT DISTINCT FROM cur.Money"""

_SQL_JOB_ROWS = f"""SELECT u.job_id, u.title, t.TeritoryID AS location, a.ContractTypeID AS contract_attributes,
       u.salary_min_usd AS salary_min, u.salary_mean_usd AS salary_mean, u.salary_max_usd AS salary_max, u.url,
       co.CompaniesID AS company,
       coalesce(CAST(strftime({SQL_ISO_DATE.format(c='u.created_at')}, '%Y%m%d') AS INTEGER), 0) AS created_at,
       1 AS is_active
FROM usd u
JOIN __territory__ t ON __country__ IS NOT DISTINCT FROM t.Country AND __city__ IS NOT DISTINCT FROM t.City
JOIN dim_companies co ON u.company = co.CompanyName
LEFT JOIN dim_attributes a ON u.contract_time IS NOT DISTINCT FROM a.ContractTime
     AND u.category IS NOT DISTINCT FROM a.JobCategory"""


def _sql_job_fact(territory: str, country: str, city: str) -> str:
    return _SQL_JOB_ROWS.replace("__territory__", territory).replace("__country__", country).replace("__city__", city)


_SQL_JOB_FACT = _sql_job_fact("dim_territory", "NULLIF(u.country_name, '')", "NULLIF(u.city_name, '')")

FACT_JOB_POSTINGS_SQL = f"""WITH {_SQL_TERRITORY}, {_SQL_SALARIED}, {_SQL_COMPANIES}, {_SQL_ATTRIBUTES}
{_SQL_JOB_FACT}"""

FACT_JOB_POSTINGS_ONE_TERRITORY_SQL = f"""WITH {_SQL_TERRITORY}, {_SQL_SALARIED}, {_SQL_COMPANIES}, {_SQL_ATTRIBUTES},
first_territory AS (SELECT Country, City, min(TeritoryID) AS TeritoryID FROM dim_territory GROUP BY Country, City)
{_sql_job_fact('first_territory', 'u.country_name', 'u.city_name')}"""

DIM_TERRITORY_COUNTRY_COORDS_SQL = f"""WITH {_SQL_COSTS},
terr AS (
  SELECT row_number() OVER (ORDER BY min(line_no)) AS TeritoryID, Country, City, Living_Cost_Index
  FROM costs GROUP BY Country, City, Living_Cost_Index),
coords AS (SELECT country_name, city_name, avg(latitude) AS latitude, avg(longitude) AS longitude
           FROM postings WHERE city_name IS NOT NULL GROUP BY country_name, city_name)
SELECT t.TeritoryID, t.Country, t.City, c.longitude AS Longitude, c.latitude AS Latitude,
       t.Living_Cost_Index AS LivingCostIndex
FROM terr t LEFT JOIN coords c ON t.Country = c.country_name AND t.City = c.city_name"""
