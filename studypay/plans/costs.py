"""Typed education-cost rows and the per-country exchange rates used for pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.functions import coerce_rate, null_if_empty, parse_decimal
from studypay.operators import first_per_key
from studypay.schemas import NUMERIC_COLUMNS, TEXT_WIDTHS
from studypay.sources.tables import Tables

TEXT_COLUMNS = tuple(TEXT_WIDTHS)


def typed_costs(cost_rows: DataFrame, order: str = "line_no") -> DataFrame:
    """Cost rows with empty text as null and the seven numbers parsed.

    Text keeps its case, padding, accents and length. Numbers are trimmed text read as decimals, and any
    other text (``NA``, ``NaN``, ``n/a``, decimal commas) is null. The raw
    rate text is kept as ``rate_text``.
    """
    cols = [F.col(order)]
    for c in TEXT_COLUMNS:
        cols.append(null_if_empty(c).alias(c))
    for c in NUMERIC_COLUMNS:
        src = F.col(c)
        cols.append((src if _is_double(cost_rows, c) else parse_decimal(src)).alias(c))
    rate_src = F.col("Exchange_Rate")
    cols.append((rate_src if not _is_double(cost_rows, "Exchange_Rate") else rate_src.cast("string")).alias("rate_text"))
    return cost_rows.select(*cols)


def _is_double(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() in ("double", "float")


def country_rates(cost_rows: DataFrame, order: str = "line_no") -> DataFrame:
    """Each country's conversion rate: the rate of its first cost row.

    Countries compare as exact text. A missing or unparsable first rate
    becomes 1.0. One row per distinct ``Country``.
    """
    rate = cost_rows.schema["Exchange_Rate"].dataType.typeName()
    parsed = F.col("Exchange_Rate") if rate in ("double", "float") else parse_decimal("Exchange_Rate")
    first = first_per_key(cost_rows.select("Country", order, parsed.alias("raw_rate")), ["Country"], order, ["raw_rate"])
    return first.select("Country", coerce_rate("raw_rate").alias("rate"))


def first_rate_per_country(cost_rows: DataFrame) -> DataFrame:
    """Per Country text: first line, its rate text, the rate used and distinct rates.

    Columns: Country, first_line, rate_text, rate, n_rates.
    """
    parsed = parse_decimal("Exchange_Rate")
    agg = cost_rows.groupBy("Country").agg(
        F.min("line_no").alias("first_line"),
        F.min_by("Exchange_Rate", "line_no").alias("rate_text"),
        F.count_distinct(parsed).alias("n_rates"),
    )
    return agg.select(
        "Country", "first_line", "rate_text", coerce_rate(parse_decimal("rate_text")).alias("rate"), "n_rates"
    )


def first_rate_per_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: per Country text: first line, its rate text, the rate used and distinct rates."""
    return first_rate_per_country(Tables(spark, root).cost_rows)


#: DuckDB statement stating what :func:`first_rate_per_country` returns.
FIRST_RATE_PER_COUNTRY_SQL = """WITH r AS (
  SELECT Country, line_no, Exchange_Rate,
         CASE WHEN regexp_full_match(trim(Exchange_Rate), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(Exchange_Rate) AS DOUBLE) END AS v
  FROM cost_rows)
SELECT Country, min(line_no) AS first_line, first(Exchange_Rate ORDER BY line_no) AS rate_text,
       coalesce(first(v ORDER BY line_no), 1.0) AS rate, count(DISTINCT v) AS n_rates
FROM r GROUP BY Country"""
