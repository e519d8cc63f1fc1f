"""Landing raw documents as individual files, and staging them back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from studypay.session import materialize

LANDED_SCHEMA = "file_name string, country_code string, city string, fetched_at timestamp, body string"


def _write_files(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        fs, base = (pafs.LocalFileSystem(), root[7:]) if root.startswith("file://") else pafs.FileSystem.from_uri(root)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            for name, body in zip(batch["file_name"], batch["body"]):
                final = f"{base.rstrip('/')}/{name}"
                # Write beside the target, then rename over it: a rerun or a
                # retried task replaces the file whole, never half-written.
                tmp = f"{base.rstrip('/')}/.{uuid.uuid4().hex}.tmp"
                if "/" in name:
                    fs.create_dir(final.rpartition("/")[0], recursive=True)
                with fs.open_output_stream(tmp) as out:
                    out.write((body or "").encode("utf-8"))
                fs.move(tmp, final)
            yield batch

    return write


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the file system that Spark itself would use for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    full = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def land_documents(docs: DataFrame, root: str, subfolder: str | None = None) -> DataFrame:
    """Write each row's ``body`` byte for byte to ``<root>/<file_name>``.

    ``docs`` has one row per file name (columns of ``LANDED_SCHEMA``). Rows
    are spread over tasks by file name, so each file is written by exactly
    one task; an existing file of the same name is overwritten. A null body
    gives an empty file. ``root`` is read as Spark reads paths. The returned
    rows are checkpointed, so the files are written once per call.

    With ``subfolder`` (the run's date, as 2026-06-08) files land in
    ``<root>/<subfolder>/``, so a file stream over ``root`` sees each week's
    documents as new files instead of overwritten ones.
    """
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = docs.repartition(parts, "file_name")
    folder = f"{root.rstrip('/')}/{subfolder}" if subfolder else root
    return materialize(spread.mapInPandas(_write_files(qualified(docs.sparkSession, folder)), LANDED_SCHEMA))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file below ``root`` whole, with the name it was landed under: ``file_name``, ``body``."""
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(root)
    return files.select(landed_file_name(spark, root).alias("file_name"), F.col("value").alias("body"))


def landed_file_name(spark: SparkSession, root: str) -> Column:
    """The name below ``root`` of the file a row was read from, without the subfolder of a dated run.

    File sources report paths URL-encoded. A name may itself hold slashes, as some
    city names do.
    """
    path = F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(qualified(spark, root)).toUri().getPath().rstrip("/") + "/"
    name = F.substr(path, F.instr(path, base) + F.lit(len(base)))
    return F.regexp_replace(name, r"^\d{4}-\d{2}-\d{2}/", "")


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path is an existing folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a folder holds committed Parquet files; one left by a write that was cut short does not count."""
    if not is_folder(spark, path):
        return False
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().toString()
        if name.endswith(".parquet") and "/_temporary/" not in name and "/.spark-staging" not in name:
            return True
    return False


__all__ = ["LANDED_SCHEMA", "land_documents", "read_landed", "table_exists"]


def list_committed(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the subfolders of ``folder`` starting with ``prefix`` that hold
    a completed Spark write (a ``_SUCCESS`` marker). Lists files only; runs
    no Spark job."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)
