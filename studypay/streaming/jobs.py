"""Streaming monitors and loads. See the package docstring for the guarantees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.functions import utc_date, week_monday
from studypay.operators import assign_keys
from studypay.plans.costs import country_rates
from studypay.plans.pages import flatten_results
from studypay.plans.staging import raw_documents
from studypay.plans.warehouse import with_usd_salaries
from studypay.sources.landing import is_folder, table_exists
from studypay.sources.tables import Tables

_BATCH = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes its output."""

    checkpoint: str
    sink: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamPaths:
        from studypay.session import fresh_dir

        base = fresh_dir(spark, f"streams/{name}")
        return cls(f"{base}/checkpoint", f"{base}/sink")


def read_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over the Parquet files below ``folder`` matching ``pattern``.

    Subfolders are searched too (landing zones are usually nested by date),
    and folder names are not read as partition columns. The schema is taken
    from the files already there; files that land later are picked up by the
    next trigger. Where ``pattern`` names a table stored as a folder of part
    files, its parts are streamed.
    """
    if "*" not in pattern and is_folder(spark, f"{folder}/{pattern}"):
        folder, pattern = f"{folder}/{pattern}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _append(stream: DataFrame, paths: StreamPaths) -> None:
    """Append rows to a Parquet sink; the sink's log makes each batch land once."""
    _run(stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", paths.checkpoint).option("path", paths.sink))


def _upsert_batches(stream: DataFrame, paths: StreamPaths) -> None:
    """Write each batch's updated aggregate rows under ``batch_id=<n>``.

    The write replaces only that batch's partition, so a retried batch does
    not duplicate rows. The newest row per key is the current value.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(_BATCH, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_BATCH)
            .parquet(paths.sink)
        )

    _run(stream.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(write))


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of each key in a batch-keyed aggregate sink."""
    rows = spark.read.parquet(sink)
    latest = F.max_by(F.struct(*values), F.col(_BATCH)).alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# -------------------------------------------------------------- postings


def postings_per_city_week(stream: DataFrame) -> DataFrame:
    """Running sightings and salaried sightings per location and fetch week.

    No watermark: every row must count however late it
    arrives, so state holds one row per (location, week), not per posting.
    """
    salaried = F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()
    return stream.groupBy("country_name", "city_name", week_monday("fetched_at").alias("week")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(salaried).alias("n_salaried")
    )


def stream_postings_per_city_week(
    spark: SparkSession, folder: str, paths: StreamPaths, pattern: str = "postings.parquet", max_files: int | None = None
) -> DataFrame:
    _upsert_batches(postings_per_city_week(read_stream(spark, folder, pattern, max_files)), paths)
    return latest_per_key(spark, paths.sink, ["country_name", "city_name", "week"], ["n_rows", "n_salaried"])


def stream_postings_per_city_week_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: sightings per location and fetch week, as a stream."""
    return stream_postings_per_city_week(spark, root, StreamPaths.fresh(spark, "postings_per_city_week"))


def new_companies_stream(stream: DataFrame) -> DataFrame:
    """Each non-null company name once, when a row carrying it first arrives."""
    named = stream.where(F.col("company").isNotNull()).select("company", F.col("src_ord").alias("first_src_ord"))
    return named.dropDuplicates(["company"])


def stream_new_companies(
    spark: SparkSession, folder: str, paths: StreamPaths, pattern: str = "postings.parquet", max_files: int | None = None
) -> DataFrame:
    _append(new_companies_stream(read_stream(spark, folder, pattern, max_files)), paths)
    return spark.read.parquet(paths.sink)


def stream_new_companies_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: each employer name once, when first seen, as a stream."""
    return stream_new_companies(spark, root, StreamPaths.fresh(spark, "new_companies"))


def usd_salaries_stream(stream: DataFrame, cost_rows: DataFrame) -> DataFrame:
    """Each arriving posting converted at its country's fixed first-line rate."""
    salaried = with_usd_salaries(stream, country_rates(cost_rows))
    return salaried.select("src_ord", "job_id", "rate", "salary_min_usd", "salary_max_usd", "salary_mean_usd")


def stream_usd_salaries(
    spark: SparkSession, folder: str, cost_rows: DataFrame, paths: StreamPaths, pattern: str = "postings.parquet",
    max_files: int | None = None,
) -> DataFrame:
    _append(usd_salaries_stream(read_stream(spark, folder, pattern, max_files), cost_rows), paths)
    return spark.read.parquet(paths.sink)


def stream_usd_salaries_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: USD pay of each arriving posting, as a stream."""
    cost_rows = Tables(spark, root).cost_rows
    return stream_usd_salaries(spark, root, cost_rows, StreamPaths.fresh(spark, "usd_salaries"))


# ----------------------------------------------------------------- pages


def page_status_by_city_day(stream: DataFrame) -> DataFrame:
    """Running page counts per (country_code, status, UTC day, city)."""
    return stream.groupBy("country_code", "status", utc_date("fetched_at").alias("day"), "city").agg(
        F.count(F.lit(1)).alias("n_pages")
    )


def stream_page_status_daily(
    spark: SparkSession, folder: str, paths: StreamPaths, pattern: str = "search_pages.parquet", max_files: int | None = None
) -> DataFrame:
    """Pages and distinct cities per (country_code, status, day).

    Distinct counts are not incremental, so the stream keeps counts per city
    and the final rollup to cities happens on read.
    """
    _upsert_batches(page_status_by_city_day(read_stream(spark, folder, pattern, max_files)), paths)
    per_city = latest_per_key(spark, paths.sink, ["country_code", "status", "day", "city"], ["n_pages"])
    return per_city.groupBy("country_code", "status", "day").agg(
        F.sum("n_pages").alias("n_pages"), F.count_distinct("city").alias("n_locations")
    )


def stream_page_status_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: pages and distinct cities per (country_code, status, day)."""
    return stream_page_status_daily(spark, root, StreamPaths.fresh(spark, "page_status_daily"))


def stream_landed_postings(
    spark: SparkSession, folder: str, country_map: DataFrame, paths: StreamPaths, pattern: str = "search_pages.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Posting rows parsed from every arriving status-200 page (no stop rule)."""
    pages = read_stream(spark, folder, pattern, max_files).where(F.col("status") == 200)
    _append(flatten_results(pages, country_map), paths)
    return spark.read.parquet(paths.sink)


def stream_landed_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: posting rows parsed from every arriving status-200 page (no stop rule)."""
    country_map = Tables(spark, root).country_map
    return stream_landed_postings(spark, root, country_map, StreamPaths.fresh(spark, "landed_postings"))


def _stage_stream(stream: DataFrame, paths: StreamPaths, order: str, tiebreak: tuple[str, ...], columns: str) -> DataFrame:
    """Stage an available-now stream of documents with running StagingId; returns all staged ``columns``.

    Batch ``n`` numbers its rows after the last id of the batches before ``n`` and
    replaces only its own ``batch_id=n`` partition, so a retried or restarted batch
    writes its rows once and the ids stay 1..n. Each batch also records its last id
    in a one-row-per-batch offsets table, so finding the next id never rescans the
    staged documents.
    """
    spark, staging, offsets = stream.sparkSession, paths.sink, f"{paths.sink}_offsets"
    names = [c.split()[0] for c in columns.split(", ")]

    def replace_batch(rows: DataFrame, target: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_BATCH).parquet(target)

    def write(batch: DataFrame, batch_id: int) -> None:
        offset = 0
        if table_exists(spark, offsets):
            top = spark.read.parquet(offsets).where(F.col(_BATCH) < batch_id).agg(F.max("last_id")).first()[0]
            offset = int(top or 0)
        keyed = assign_keys(batch, "_n", order, tiebreak=tiebreak, wide="RawJsonData")
        keyed = keyed.withColumn("StagingId", F.col("_n") + F.lit(offset))
        replace_batch(keyed.select(*names, F.lit(int(batch_id)).alias(_BATCH)), staging)
        last = batch.agg((F.count(F.lit(1)) + F.lit(offset)).alias("last_id"))
        replace_batch(last.withColumn(_BATCH, F.lit(int(batch_id))), offsets)

    _run(stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write))
    if not table_exists(spark, staging):
        return spark.createDataFrame([], columns)
    return spark.read.parquet(staging).drop(_BATCH)


def ingest_new_pages(
    spark: SparkSession, folder: str, paths: StreamPaths, pattern: str = "search_pages.parquet", max_files: int | None = None
) -> DataFrame:
    """Stage the status-200 pages landed since the last run, with running StagingId in page_id order."""
    columns = "page_id bigint, StagingId bigint, RawJsonData string, SourceFileName string, LoadDate timestamp"
    return _stage_stream(raw_documents(read_stream(spark, folder, pattern, max_files)), paths, "page_id", (), columns)


def ingest_new_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Over the tables in ``root``: stage the status-200 pages landed since the last run, with running StagingId."""
    return ingest_new_pages(spark, root, StreamPaths.fresh(spark, "raw_staging"))


def ingest_landed_files(spark: SparkSession, landing: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Stage the raw documents landed below ``landing`` since the previous call.

    A text stream reads each new file whole. It never rereads a path it has seen, so
    land each run under a new subfolder (``land_documents(..., subfolder=date)``).
    """
    from studypay.sources.landing import landed_file_name

    reader = spark.readStream.option("wholetext", True).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    stream = reader.text(landing).select(
        F.col("value").alias("RawJsonData"), landed_file_name(spark, landing).alias("SourceFileName"),
        F.current_timestamp().alias("LoadDate"),
    ).withColumn("_h", F.xxhash64("SourceFileName"))
    columns = "StagingId bigint, RawJsonData string, SourceFileName string, LoadDate timestamp"
    return _stage_stream(stream, paths, "_h", ("SourceFileName",), columns)
