"""A content-addressed web archive: payload bytes stored once, record headers apart.

An archive is a folder with two Parquet tables. ``payloads`` holds each distinct
payload once, compressed, under its SHA-256 digest; ``headers`` holds the exact WARC
header of every record with the digest of its payload. Joining them gives back the
records byte for byte. Payloads travel compressed and are unpacked where they are
used; their digests are then computed again, and a mismatch stops the job.

Of records with equal payloads of at least ``revisit_from`` bytes, the one with
the largest id is a ``response`` and the others are ``revisit`` records that
refer to it. Null and empty payloads are responses of 0 bytes. Rows repeated
with the same id and payload are equal records. A null url gives an empty target.
Other columns are ignored, and an empty table gives an empty archive.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from studypay.llm.batches import read_table, slices, unpack_text
from studypay.session import fresh_dir, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def record_headers(records: DataFrame, date: str) -> DataFrame:
    """Add the WARC header text of each record, the closing empty line included."""
    revisit = F.col("record_type") == "revisit"
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit(END))
    parts = [
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.coalesce(name("page_id"), F.lit("<urn:page:>"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, line("WARC-Refers-To", name("refers_to"))).otherwise(""),
        F.when(revisit, line("WARC-Profile", F.lit(REVISIT_PROFILE))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes")).cast("string")),
        F.lit(END),
    ]
    return records.withColumn("header", F.concat(*parts))


def packed(rows: DataFrame) -> DataFrame:
    """Compress the ``payload`` of rows with place and digest, as ``data`` with its plain ``size``."""

    def run(batches):
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            for part in slices(batch, "payload"):
                plain = part.column("payload").to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "place": part.column("place"), "digest": part.column("digest"), "size": pa.array(map(len, plain), pa.int64()),
                    "data": pa.array([codec.compress(p, asbytes=True) if p else b"" for p in plain], pa.binary()),
                })

    return rows.select("place", "digest", "payload").mapInArrow(run, "place string, digest string, size long, data binary")


def unpacked(rows: DataFrame) -> DataFrame:
    """Put the checked ``payload`` in place of ``data`` and ``size``; all other columns stay."""
    schema = StructType([f for f in rows.schema if f.name not in ("data", "size")] + [StructField("payload", BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        last, payload = None, b""
        for batch in batches:
            for part in slices(batch, "data"):
                found = []
                for digest, size, data in zip(*(part.column(c).to_pylist() for c in ("digest", "size", "data"))):
                    # Records with the same payload follow one another after the join.
                    if digest != last:
                        last, payload = digest, unpack_text(data, size)
                        if hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload {digest}")
                    found.append(payload)
                columns = [part.column(n).cast(arrow.field(n).type) for n in arrow.names[:-1]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], schema=arrow)

    return rows.mapInArrow(run, schema)


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_from: int = 1000,
    date: str = "2026-01-01T00:00:00Z",
) -> None:
    """Write one record per row into a new archive folder.

    Only digests are grouped; payloads move once, compressed, to meet the choice of
    the row that stores them, and repeats of that row are dropped where they arrive.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    digest = F.sha2("payload", 256)
    rows = materialize(
        pages.select("page_id", "url", digest.alias("digest"), F.sha1("payload").alias("sha1"),
                     F.octet_length("payload").cast("long").alias("n_bytes"))
    )
    keepers = rows.groupBy("digest").agg(F.max("page_id").alias("keeper"))
    known = rows.join(keepers, "digest")
    revisit = (F.col("n_bytes") >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    known = known.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
    known = known.withColumn("refers_to", F.when(revisit, F.col("keeper")))
    record_headers(known, date).select("page_id", "digest", "header").write.parquet(f"{folder}/headers")

    # As text, a null id is a place like any other, so rows are dealt by plain columns and stay where they meet.
    place = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias("place")
    payloads = packed(pages.select(place("page_id"), digest.alias("digest"), "payload"))
    kept = payloads.join(keepers.select(place("keeper"), "digest"), ["place", "digest"], "left_semi")
    kept.dropDuplicates(["place", "digest"]).select("digest", "size", "data").write.parquet(f"{folder}/payloads")


def _field(name: str):
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Records with the fields read from their stored headers."""
    page = lambda c: F.nullif(F.regexp_extract(c, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    return (
        spark.read.parquet(f"{folder}/headers")
        .withColumn("record_type", _field("WARC-Type"))
        .withColumn("url", _field("WARC-Target-URI"))
        .withColumn("sha1", F.substring(_field("WARC-Payload-Digest"), 6, 40))
        .withColumn("refers_to", page(_field("WARC-Refers-To")))
    )


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payloads, each checked against the digest that names it."""
    return unpacked(spark.read.parquet(f"{folder}/payloads"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its fields, its full payload and its exact WARC bytes (``record``)."""
    found = unpacked(read_headers(spark, folder).join(spark.read.parquet(f"{folder}/payloads"), "digest"))
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return found.withColumn("record", F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")))


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, rebuild the records from the archive and describe each one.

    ``record_sha256`` is the digest of the record's exact bytes.
    """
    folder = fresh_dir(spark, "archive")
    write_archive(read_table(spark, root, "pages"), folder)
    return read_records(spark, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        "record_type", "refers_to", F.sha2("record", 256).alias("record_sha256"),
    )
