"""Staging loads: typed cost rows, landed raw pages and the raw-document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.functions import bad_number, null_if_empty, parse_decimal, raw_file_name
from studypay.operators import assign_keys
from studypay.schemas import NUMERIC_COLUMNS, TEXT_WIDTHS
from studypay.sources.landing import land_documents, table_exists
from studypay.sources.tables import Tables

STAGED_COST_COLUMNS = ("line_no", *TEXT_WIDTHS, *NUMERIC_COLUMNS)


def stage_costs(cost_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed staging rows and rejected rows of the cost file.

    Columns are bound by name. Text is cut to its staging width (empty text
    becomes null); numbers are trimmed decimals, with empty text and the
    missing tokens as null. A row holding any other non-number is rejected
    with the offending column names.
    """
    bad = F.filter(F.array(*[F.when(bad_number(c), F.lit(c)) for c in NUMERIC_COLUMNS]), lambda x: x.isNotNull())
    checked = cost_rows.withColumn("_bad", bad)
    staged = checked.where(F.size("_bad") == 0).select(
        "line_no",
        *[null_if_empty(F.substring(F.col(c), 1, w)).alias(c) for c, w in TEXT_WIDTHS.items()],
        *[parse_decimal(c).alias(c) for c in NUMERIC_COLUMNS],
    )
    rejects = checked.where(F.size("_bad") > 0).select("line_no", F.col("_bad").alias("columns"))
    return staged, rejects


def stage_education_costs(cost_rows: DataFrame, target: str) -> DataFrame:
    """Append typed rows to ``<target>/stg_education_costs`` and rejects to
    ``<target>/stg_education_costs_rejects``; returns the staged rows."""
    staged, rejects = stage_costs(cost_rows)
    staged.write.mode("append").parquet(f"{target}/stg_education_costs")
    rejects.write.mode("append").parquet(f"{target}/stg_education_costs_rejects")
    return staged


def stage_education_costs_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Over the tables in ``root``: append typed rows to ``<target>/stg_education_costs`` and rejects to."""
    from studypay.session import fresh_dir

    target = target or fresh_dir(spark, "staging")
    stage_education_costs(Tables(spark, root).cost_rows, target)
    return spark.read.parquet(f"{target}/stg_education_costs")


def latest_first_pages(pages: DataFrame) -> DataFrame:
    """Per (country_code, city): the latest successful first page (fetched_at, then page_id)."""
    ok = pages.where((F.col("page") == 1) & (F.col("status") == 200))
    latest = ok.groupBy("country_code", "city").agg(
        F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "page_id")).alias("_l")
    )
    return latest.select(
        raw_file_name("country_code", "city").alias("file_name"),
        "country_code",
        "city",
        F.col("_l.fetched_at").alias("fetched_at"),
        F.col("_l.body").alias("body"),
    )


def land_raw_pages(pages: DataFrame, landing: str, subfolder: str | None = None) -> DataFrame:
    """Land each location's latest first page as ``<code>_<city>_raw.json``.

    Bodies are written byte for byte, invalid JSON included; a later week
    overwrites the same name. Returns one row per file.
    """
    return land_documents(latest_first_pages(pages), landing, subfolder)


def land_raw_pages_job(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Over the tables in ``root``: land each location's latest first page as ``<code>_<city>_raw.json``."""
    from studypay.session import fresh_dir

    return land_raw_pages(Tables(spark, root).search_pages, landing or fresh_dir(spark, "landing"))


def raw_documents(pages: DataFrame) -> DataFrame:
    """Status-200 pages as raw documents (page_id, RawJsonData, SourceFileName, LoadDate)."""
    return pages.where(F.col("status") == 200).select(
        "page_id",
        F.col("body").alias("RawJsonData"),
        raw_file_name("country_code", "city").alias("SourceFileName"),
        F.col("fetched_at").alias("LoadDate"),
    )


def next_staging_id(spark: SparkSession, target: str) -> int:
    """Largest StagingId already in the staging table, 0 when it is empty or absent."""
    if not table_exists(spark, target):
        return 0
    top = spark.read.parquet(target).agg(F.max("StagingId")).first()[0]
    return int(top or 0)


def _append_staged(keyed: DataFrame, target: str, offset: int) -> DataFrame:
    """Append documents whose ids follow ``offset`` to the staging table; returns them as stored."""
    keyed.write.mode("append").parquet(target)
    return keyed.sparkSession.read.parquet(target).where(F.col("StagingId") > offset)


def stage_raw_documents(docs: DataFrame, target: str) -> DataFrame:
    """Append documents to the raw staging table with running StagingId values.

    Ids continue after the largest id already staged and follow page_id.
    Existing rows are not touched. Returns the appended rows.
    """
    spark = docs.sparkSession
    offset = next_staging_id(spark, target)
    keyed = assign_keys(docs, "_n", "page_id", wide="RawJsonData").select(
        "page_id", (F.col("_n") + F.lit(offset)).alias("StagingId"), "RawJsonData", "SourceFileName", "LoadDate"
    )
    return _append_staged(keyed, target, offset)


def stage_raw_documents_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Over the tables in ``root``: append documents to the raw staging table with running StagingId values."""
    from studypay.session import fresh_dir

    target = target or fresh_dir(spark, "raw_staging")
    return stage_raw_documents(raw_documents(Tables(spark, root).search_pages), target)


__all__ = [
    "STAGED_COST_COLUMNS",
    "land_raw_pages",
    "land_raw_pages_job",
    "latest_first_pages",
    "next_staging_id",
    "raw_documents",
    "stage_costs",
    "stage_education_costs",
    "stage_education_costs_job",
    "stage_raw_documents",
    "stage_raw_documents_job",
]


def stage_landed_files(spark: SparkSession, landing: str, target: str, load_time=None) -> DataFrame:
    """Stage every landed document below ``landing`` whole into the raw staging table.

    StagingId continues after the largest id already staged, in file-name
    order; SourceFileName is the file's name and LoadDate is ``load_time``
    (default: now). Returns the appended rows.
    """
    from studypay.sources.landing import read_landed

    files = read_landed(spark, landing)
    when = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    offset = next_staging_id(spark, target)
    ordered = files.select("file_name", "body").withColumn("_h", F.xxhash64("file_name"))
    keyed = assign_keys(ordered, "_n", "_h", tiebreak=["file_name"], wide="body").select(
        (F.col("_n") + F.lit(offset)).alias("StagingId"),
        F.col("body").alias("RawJsonData"),
        F.col("file_name").alias("SourceFileName"),
        when.alias("LoadDate"),
    )
    return _append_staged(keyed, target, offset)


_SQL_DEC = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim({c}) AS DOUBLE) END"
)
_SQL_BAD = (
    "({c} IS NOT NULL AND trim({c}) NOT IN ('', 'NA', 'NaN', 'n/a') "
    "AND NOT regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))"
)

#: DuckDB statement stating the rows :func:`stage_costs` stages.
STAGE_EDUCATION_COSTS_SQL = f"""SELECT line_no,
  NULLIF(substr(Country, 1, 100), '') AS Country, NULLIF(substr(City, 1, 100), '') AS City,
  NULLIF(substr(University, 1, 255), '') AS University, NULLIF(substr(Program, 1, 255), '') AS Program,
  NULLIF(substr(Level, 1, 50), '') AS Level,
  {', '.join(_SQL_DEC.format(c=c) + ' AS ' + c for c in NUMERIC_COLUMNS)}
FROM cost_rows
WHERE NOT ({' OR '.join(_SQL_BAD.format(c=c) for c in NUMERIC_COLUMNS)})"""
