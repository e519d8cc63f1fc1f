"""Data-quality reports: problems in cost rows and postings, warehouse checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.functions import bad_number, missing_token, parse_decimal, week_monday
from studypay.operators import null_safe_join
from studypay.plans.warehouse import (
    SQL_DECIMAL,
    _SQL_COMPANIES,
    _SQL_TERRITORY,
    WarehouseParts,
    dim_territory,
    with_place,
)
from studypay.schemas import COST_COLUMNS, NUMERIC_COLUMNS, TEXT_WIDTHS
from studypay.sources.tables import Tables

PROBLEM_SCHEMA = "line_no bigint, problem string, column string"


def validate_cost_rows(cost_rows: DataFrame, country_map: DataFrame) -> DataFrame:
    """One row per (cost row, problem, column) found before staging.

    Problems: ``unsupported_country``, ``missing_city``, ``bad_number`` (per
    numeric column), ``too_long`` (per text column over its staging width)
    and ``duplicate_line`` (all twelve fields repeat an earlier line's).
    """
    names = country_map.select(F.col("country_name").alias("_name")).distinct()
    flagged = cost_rows.join(names, cost_rows["Country"] == names["_name"], "left")
    checks = [
        F.when(F.col("_name").isNull(), F.struct(F.lit("unsupported_country").alias("p"), F.lit(None).cast("string").alias("c"))),
        F.when(
            F.col("City").isNull() | (F.col("City") == ""),
            F.struct(F.lit("missing_city").alias("p"), F.lit("City").alias("c")),
        ),
    ]
    checks += [F.when(bad_number(c), F.struct(F.lit("bad_number").alias("p"), F.lit(c).alias("c"))) for c in NUMERIC_COLUMNS]
    checks += [
        F.when(F.char_length(F.col(c)) > w, F.struct(F.lit("too_long").alias("p"), F.lit(c).alias("c")))
        for c, w in TEXT_WIDTHS.items()
    ]
    per_row = flagged.select("line_no", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("x"))
    problems = per_row.select("line_no", F.col("x.p").alias("problem"), F.col("x.c").alias("column"))

    # A line repeats an earlier one when its twelve fields (null equal to
    # null) were seen at a lower line_no: group by the fields themselves.
    first = cost_rows.groupBy(*COST_COLUMNS).agg(F.min("line_no").alias("_first"))
    dups = null_safe_join(cost_rows, first, [(c, c) for c in COST_COLUMNS], how="inner", keep_right=["_first"])
    dups = dups.where(F.col("line_no") > F.col("_first")).select(
        "line_no", F.lit("duplicate_line").alias("problem"), F.lit(None).cast("string").alias("column")
    )
    return problems.unionByName(dups)


def validate_cost_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: one row per (cost row, problem, column) found before staging."""
    t = Tables(spark, root)
    return validate_cost_rows(t.cost_rows, t.country_map)


def cost_rows_profile(cost_rows: DataFrame) -> DataFrame:
    """Per cost column: nulls, empties, missing tokens, bad numbers, distinct values, longest value.

    One pass computes every column's counts; the result is then unpivoted to
    one row per column.
    """
    aggs = []
    for c in COST_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == "").alias(f"{c}__empty"),
            F.count_if(missing_token(col)).alias(f"{c}__na"),
            (F.count_if(bad_number(col)) if c in NUMERIC_COLUMNS else F.lit(None).cast("long")).alias(f"{c}__bad"),
            F.max(F.char_length(col)).alias(f"{c}__maxlen"),
        ]
    wide = cost_rows.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__empty").alias("n_empty"),
            F.col(f"{c}__na").alias("n_na"),
            F.col(f"{c}__bad").alias("n_bad_number"),
            F.col(f"{c}__maxlen").cast("int").alias("max_length"),
        )
        for c in COST_COLUMNS
    ]
    long = wide.select("n_rows", F.explode(F.array(*structs)).alias("s")).select("n_rows", "s.*")
    # Exact distinct counts: one (column, value) pair per distinct value, combined map-side.
    stacked = cost_rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in COST_COLUMNS])).alias("s")
    ).select("s.column", "s.v")
    distinct = (
        stacked.where(F.col("v").isNotNull()).distinct().groupBy(F.col("column").alias("_col")).agg(
            F.count(F.lit(1)).alias("n_distinct")
        )
    )
    out = long.join(distinct, long["column"] == distinct["_col"], "left")
    return out.select(
        "column", "n_rows", "n_null", "n_empty", "n_na", "n_bad_number",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"), "max_length",
    )


def cost_rows_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: per cost column: nulls, empties, missing tokens, bad numbers, distinct values, longest value."""
    return cost_rows_profile(Tables(spark, root).cost_rows)


def unresolved_job_facts(parts: WarehouseParts, dims: dict[str, DataFrame]) -> DataFrame:
    """Postings the job fact drops, one row each, with ``no_territory`` or ``no_company``.

    Places are matched as in the fact, so an empty name meets a null one.
    Territory existence is checked against the distinct (Country, City) pairs,
    so a city with several cost indexes does not repeat its postings. Every
    non-null company has a key, so only a null company is unresolved.
    """
    places = dims["DimTerritory"].select(F.col("Country").alias("t_c"), F.col("City").alias("t_city")).distinct()
    places = places.withColumn("_found", F.lit(True))
    on = F.col("_country").eqNullSafe(F.col("t_c")) & F.col("_city").eqNullSafe(F.col("t_city"))
    p = with_place(parts.postings.select("src_ord", "job_id", "country_name", "city_name", "company"))
    flagged = p.join(places, on, "left")
    no_place = F.col("_found").isNull()
    dropped = flagged.where(no_place | F.col("company").isNull())
    reason = F.when(no_place, "no_territory").otherwise("no_company")
    return dropped.select("src_ord", "job_id", "country_name", "city_name", reason.alias("reason"))


def unresolved_job_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: postings the job fact drops, one row each, with ``no_territory`` or ``no_company``."""
    t = Tables(spark, root)
    parts = WarehouseParts(t.cost_rows, t.postings)
    return unresolved_job_facts(parts, {"DimTerritory": dim_territory(parts.costs, parts.postings)})


_FOREIGN_KEYS = (
    ("fact_education_cost", "University", "DimMajor", "UniversitiesID"),
    ("fact_education_cost", "location", "DimTerritory", "TeritoryID"),
    ("fact_education_cost", "Exchange_Rate", "DimCurrency", "CurrencyID"),
    ("fact_job_postings", "location", "DimTerritory", "TeritoryID"),
    ("fact_job_postings", "contract_attributes", "DimAtributes", "ContractTypeID"),
    ("fact_job_postings", "company", "DimCompanies", "CompaniesID"),
    ("fact_job_postings", "created_at", "DimDate", "DateID"),
)


def warehouse_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: fact rows, zero date keys, unresolved keys and repeated dimension keys.

    Each fact is reduced to one row per combination of its keys in a single pass;
    every dimension then answers for all of its fact's key columns at once.
    """
    parts = []
    for fact in dict.fromkeys(f for f, *_ in _FOREIGN_KEYS):
        links = [link[1:] for link in _FOREIGN_KEYS if link[0] == fact]
        pairs = [F.struct(F.lit(col).alias("fact_column"), F.col(col).cast("long").alias("fk")) for col, _, _ in links]
        used = tables[fact].select(F.inline(F.array(*pairs))).groupBy("fact_column", "fk").agg(F.count(F.lit(1)).alias("n"))
        held = [
            tables[dim].groupBy(F.col(key).cast("long").alias("dk")).agg(F.count(F.lit(1)).alias("copies")).select(
                F.lit(col).alias("column"), F.lit(dim).alias("dimension"), "dk", "copies"
            )
            for col, dim, key in links
        ]
        keys = reduce(DataFrame.union, held)
        on = (F.col("fact_column") == F.col("column")) & (F.col("fk") == F.col("dk"))
        # A full join also brings the dimension keys that no fact row uses, which may be repeated too.
        met = used.join(keys, on, "full_outer").withColumn("fact_column", F.coalesce("fact_column", "column"))
        is_zero = (F.col("fact_column") == "created_at") & F.col("fk").eqNullSafe(0)
        n = F.coalesce(F.col("n"), F.lit(0))
        counts = met.groupBy("fact_column").agg(
            F.sum(n).alias("n_rows"), F.sum(F.when(is_zero, n).otherwise(0)).alias("n_zero"),
            F.sum(F.when(~is_zero & F.col("dk").isNull(), n).otherwise(0)).alias("n_missing"),
            F.count_if(F.col("copies") > 1).alias("dup_keys"),
        )
        names = F.create_map(*[F.lit(x) for col, dim, _ in links for x in (col, dim)])
        # Key columns of an empty fact without dimension rows still get their row.
        listed = tables[fact].sparkSession.createDataFrame([(col,) for col, _, _ in links], "fact_column string")
        full = listed.join(counts, "fact_column", "left")
        parts.append(full.select(
            F.lit(fact).alias("fact"), "fact_column", names[F.col("fact_column")].alias("dimension"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_zero", "n_missing", "dup_keys")],
        ))
    return reduce(DataFrame.union, parts)


def warehouse_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: per foreign key: fact rows, zero date keys, unresolved keys and repeated dimension keys."""
    from studypay.plans.warehouse import build_warehouse

    t = Tables(spark, root)
    return warehouse_key_check(build_warehouse(t.cost_rows, t.postings))


def territory_fanout(parts: WarehouseParts) -> DataFrame:
    """(Country, City) pairs with several territories, with cost rows and postings affected."""
    territory = dim_territory(parts.costs, parts.postings)
    multi = territory.groupBy("Country", "City").agg(F.count(F.lit(1)).alias("n_territories")).where(
        F.col("n_territories") > 1
    )
    costs = parts.costs.groupBy(F.col("Country").alias("c_country"), F.col("City").alias("c_city")).agg(
        F.count(F.lit(1)).alias("n_cost_rows")
    )
    posts = parts.postings.groupBy("country_name", "city_name").agg(F.count(F.lit(1)).alias("n_postings"))
    out = null_safe_join(multi, costs, [("Country", "c_country"), ("City", "c_city")], keep_right=["n_cost_rows"])
    out = null_safe_join(out, posts, [("Country", "country_name"), ("City", "city_name")], keep_right=["n_postings"])
    return out.select(
        "Country", "City", "n_territories",
        F.coalesce("n_cost_rows", F.lit(0)).cast("long").alias("n_cost_rows"),
        F.coalesce("n_postings", F.lit(0)).cast("long").alias("n_postings"),
    )


def territory_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: (Country, City) pairs with several territories, with cost rows and postings affected."""
    t = Tables(spark, root)
    return territory_fanout(WarehouseParts(t.cost_rows, t.postings))


def rate_conflicts(cost_rows: DataFrame) -> DataFrame:
    """Countries with more than one distinct parsed rate, and the rate conversion uses."""
    r = parse_decimal("Exchange_Rate")
    agg = cost_rows.groupBy("Country").agg(
        F.count_distinct(r).alias("n_rates"),
        F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
        F.coalesce(F.min_by(r, F.col("line_no")), F.lit(1.0)).alias("used_rate"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.where(F.col("n_rates") > 1)


def rate_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: countries with more than one distinct parsed rate, and the rate conversion uses."""
    return rate_conflicts(Tables(spark, root).cost_rows)


def shared_rate_currencies(cost_rows: DataFrame) -> DataFrame:
    """Parsed rates used by two or more country texts, with the sorted country list."""
    pairs = cost_rows.select(parse_decimal("Exchange_Rate").alias("rate"), "Country").where(
        F.col("rate").isNotNull() & F.col("Country").isNotNull()
    ).distinct()
    agg = pairs.groupBy("rate").agg(
        F.count(F.lit(1)).alias("n_countries"), F.array_sort(F.collect_list("Country")).alias("countries")
    )
    return agg.where(F.col("n_countries") >= 2)


def shared_rate_currencies_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: parsed rates used by two or more country texts, with the sorted country list."""
    return shared_rate_currencies(Tables(spark, root).cost_rows)


def currency_mismatch(postings: DataFrame, country_map: DataFrame) -> DataFrame:
    """Per country: postings whose stated currency differs from the country's."""
    cm = country_map.select(F.col("country_name").alias("_name"), F.col("currency").alias("_cur"))
    j = postings.join(cm, postings["country_name"] == cm["_name"], "left")
    own = F.coalesce(F.col("_cur"), F.lit("USD"))
    other = F.col("salary_currency").isNull() | (F.col("salary_currency") != own)
    agg = j.groupBy("country_name").agg(F.count(F.lit(1)).alias("n_postings"), F.count_if(other).alias("n_other"))
    return agg.withColumn("share", F.col("n_other") / F.col("n_postings"))


def currency_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: per country: postings whose stated currency differs from the country's."""
    t = Tables(spark, root)
    return currency_mismatch(t.postings, t.country_map)


_POSTING_FIELDS = (
    "job_id", "country_name", "city_name", "title", "company", "salary_min", "salary_max", "salary_currency",
    "latitude", "longitude", "contract_time", "category", "created_at", "url", "fetched_at",
)


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Posting ids sighted more than once, with locations, weeks and exact repeats.

    Exact repeats are counted per group of rows equal in every column but
    src_ord (null equal to null, which ``groupBy`` already gives), so no row
    is compared with every other row of its id.
    """
    p = postings.where(F.col("job_id").isNotNull())
    exact = p.groupBy(*_POSTING_FIELDS).agg(F.count(F.lit(1)).alias("_n")).groupBy("job_id").agg(
        F.sum(F.col("_n") - 1).alias("n_exact")
    )
    # A (country, city) struct is never null, so a null city still counts as a location.
    main = p.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("country_name", "city_name")).alias("n_locations"),
        F.count_distinct(week_monday("fetched_at")).alias("n_weeks"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    ).where(F.col("n_rows") > 1)
    out = main.join(exact, "job_id")
    return out.select("job_id", "n_rows", "n_locations", "n_weeks", F.col("n_exact").cast("long"), "first_seen", "last_seen")


def duplicate_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: posting ids sighted more than once, with locations, weeks and exact repeats."""
    return duplicate_postings(Tables(spark, root).postings)


def salary_anomalies(postings: DataFrame) -> DataFrame:
    """One row per (posting, problem): min above max, non-positive bound, one bound only."""
    lo, hi = F.col("salary_min"), F.col("salary_max")
    null_s = F.lit(None).cast("string")
    checks = F.array(
        F.when(lo.isNotNull() & hi.isNotNull() & (lo > hi), F.struct(F.lit("min_above_max").alias("p"), null_s.alias("b"))),
        F.when(lo.isNotNull() & (lo <= 0), F.struct(F.lit("non_positive").alias("p"), F.lit("salary_min").alias("b"))),
        F.when(hi.isNotNull() & (hi <= 0), F.struct(F.lit("non_positive").alias("p"), F.lit("salary_max").alias("b"))),
        F.when(lo.isNull() != hi.isNull(), F.struct(F.lit("one_bound_only").alias("p"), null_s.alias("b"))),
    )
    x = postings.select("src_ord", "job_id", "salary_min", "salary_max", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("x"))
    return x.select("src_ord", F.col("x.p").alias("problem"), F.col("x.b").alias("bound"), "job_id", "salary_min", "salary_max")


def salary_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: one row per (posting, problem): min above max, non-positive bound, one bound only."""
    return salary_anomalies(Tables(spark, root).postings)




# ------------------------------------------------------------ results as SQL
# DuckDB statements over the stored tables that state what the checks return.


_R = SQL_DECIMAL.format(c="Exchange_Rate")
_WEEK = "CAST(date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS DATE)"

RATE_CONFLICTS_SQL = f"""SELECT * FROM (
  SELECT Country, count(DISTINCT {_R}) AS n_rates, min({_R}) AS min_rate, max({_R}) AS max_rate,
         coalesce(first({_R} ORDER BY line_no), 1.0) AS used_rate, count(*) AS n_rows
  FROM cost_rows GROUP BY Country) WHERE n_rates > 1"""

SHARED_RATE_CURRENCIES_SQL = f"""SELECT rate, count(*) AS n_countries, list_sort(list(Country)) AS countries
FROM (SELECT DISTINCT {_R} AS rate, Country FROM cost_rows) WHERE rate IS NOT NULL AND Country IS NOT NULL
GROUP BY rate HAVING count(*) >= 2"""

CURRENCY_MISMATCH_SQL = """SELECT p.country_name, count(*) AS n_postings,
       count(*) FILTER (WHERE p.salary_currency IS NULL OR p.salary_currency <> coalesce(m.currency, 'USD')) AS n_other,
       n_other / n_postings AS share
FROM postings p LEFT JOIN country_map m ON p.country_name = m.country_name GROUP BY p.country_name"""

SALARY_ANOMALIES_SQL = """SELECT src_ord, 'min_above_max' AS problem, NULL AS bound, job_id, salary_min, salary_max
FROM postings WHERE salary_min > salary_max
UNION ALL SELECT src_ord, 'non_positive', 'salary_min', job_id, salary_min, salary_max FROM postings WHERE salary_min <= 0
UNION ALL SELECT src_ord, 'non_positive', 'salary_max', job_id, salary_min, salary_max FROM postings WHERE salary_max <= 0
UNION ALL SELECT src_ord, 'one_bound_only', NULL, job_id, salary_min, salary_max FROM postings
WHERE (salary_min IS NULL) <> (salary_max IS NULL)"""

DUPLICATE_POSTINGS_SQL = f"""WITH p AS (SELECT * FROM postings WHERE job_id IS NOT NULL),
ex AS (SELECT job_id, sum(n - 1) AS n_exact FROM (
         SELECT job_id, count(*) AS n FROM p
         GROUP BY job_id, country_name, city_name, title, company, salary_min, salary_max, salary_currency, latitude,
                  longitude, contract_time, category, created_at, url, fetched_at) GROUP BY job_id)
SELECT p.job_id, count(*) AS n_rows, count(DISTINCT (country_name, city_name)) AS n_locations,
       count(DISTINCT {_WEEK}) AS n_weeks, any_value(ex.n_exact) AS n_exact,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM p JOIN ex ON p.job_id = ex.job_id GROUP BY p.job_id HAVING count(*) > 1"""

TERRITORY_FANOUT_SQL = f"""WITH {_SQL_TERRITORY},
multi AS (SELECT Country, City, count(*) AS n_territories FROM dim_territory GROUP BY ALL HAVING count(*) > 1)
SELECT m.Country, m.City, m.n_territories,
       (SELECT count(*) FROM costs c WHERE c.Country IS NOT DISTINCT FROM m.Country AND c.City IS NOT DISTINCT FROM m.City)
         AS n_cost_rows,
       (SELECT count(*) FROM postings p WHERE p.country_name IS NOT DISTINCT FROM m.Country
          AND p.city_name IS NOT DISTINCT FROM m.City) AS n_postings
FROM multi m"""

UNRESOLVED_JOB_FACTS_SQL = f"""WITH {_SQL_TERRITORY}, {_SQL_COMPANIES}
SELECT p.src_ord, p.job_id, p.country_name, p.city_name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dim_territory t WHERE NULLIF(p.country_name, '') IS NOT DISTINCT FROM t.Country
                                AND NULLIF(p.city_name, '') IS NOT DISTINCT FROM t.City) THEN 'no_territory'
            ELSE 'no_company' END AS reason
FROM postings p
WHERE NOT EXISTS (SELECT 1 FROM dim_territory t WHERE NULLIF(p.country_name, '') IS NOT DISTINCT FROM t.Country
                     AND NULLIF(p.city_name, '') IS NOT DISTINCT FROM t.City)
   OR p.company IS NULL"""

VALIDATE_COST_ROWS_SQL = """WITH c AS (SELECT * FROM cost_rows),
bad AS (
  SELECT line_no, unnest(['Duration_Years', 'Tuition_USD', 'Living_Cost_Index', 'Rent_USD', 'Visa_Fee_USD',
                          'Insurance_USD', 'Exchange_Rate']) AS col,
         unnest([Duration_Years, Tuition_USD, Living_Cost_Index, Rent_USD, Visa_Fee_USD, Insurance_USD,
                 Exchange_Rate]) AS v FROM c),
txt AS (
  SELECT line_no, unnest(['Country', 'City', 'University', 'Program', 'Level']) AS col,
         unnest([Country, City, University, Program, Level]) AS v,
         unnest([100, 100, 255, 255, 50]) AS w FROM c)
SELECT line_no, 'unsupported_country' AS problem, NULL AS "column" FROM c
WHERE Country IS NULL OR Country NOT IN (SELECT country_name FROM country_map)
UNION ALL SELECT line_no, 'missing_city', 'City' FROM c WHERE City IS NULL OR City = ''
UNION ALL SELECT line_no, 'bad_number', col FROM bad
WHERE v IS NOT NULL AND trim(v) NOT IN ('', 'NA', 'NaN', 'n/a')
  AND NOT regexp_full_match(trim(v), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
UNION ALL SELECT line_no, 'too_long', col FROM txt WHERE length(v) > w
UNION ALL SELECT line_no, 'duplicate_line', NULL FROM (
  SELECT line_no, min(line_no) OVER (PARTITION BY Country, City, University, Program, Level, Duration_Years,
         Tuition_USD, Living_Cost_Index, Rent_USD, Visa_Fee_USD, Insurance_USD, Exchange_Rate) AS first_line FROM c)
WHERE line_no > first_line"""
