"""Readers for the education-cost CSV in its two dialects."""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.functions.parsing import DECIMAL_PATTERN, MISSING_TOKENS, parse_decimal
from studypay.operators import assign_keys, ensure_columns
from studypay.schemas import COST_COLUMNS, FEE_COLUMNS, NUMERIC_COLUMNS, TEXT_WIDTHS


def read_csv_inferred(
    spark: SparkSession, path: str, fee_columns=FEE_COLUMNS, numeric_columns=NUMERIC_COLUMNS,
    text_columns=tuple(TEXT_WIDTHS),
) -> DataFrame:
    """Read one headered CSV file (or a folder holding one) with doubled-quote
    escaping, inferring column types.

    Empty fields and the tokens ``NA``, ``NaN`` and ``n/a`` are null. A column whose
    remaining values are all decimals is inferred as double, otherwise as text. The
    cost file's own columns have known types, which go before what was inferred:
    ``numeric_columns`` are doubles, a value that is no decimal (such as a decimal
    comma) reading as null, and ``text_columns`` are text as written. Fee columns missing from the header are added as 0.0.
    ``src_ord`` numbers the data lines 1..n in file order. A missing file
    raises.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
        .select("*", F.monotonically_increasing_id().alias("_mono"))
    )
    data_cols = [c for c in raw.columns if c != "_mono"]
    cleaned = raw.select(
        *[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in data_cols], "_mono"
    )
    # Decide each column's type from all its values, in one aggregate.
    decimal = {c: F.coalesce(F.bool_and(F.trim(F.col(c)).rlike(DECIMAL_PATTERN)), F.lit(False)).alias(c) for c in data_cols}
    inferred = cleaned.agg(*decimal.values()).first()

    def typed_col(c: str):
        is_number = c in numeric_columns or (inferred[c] and c not in text_columns)
        return (parse_decimal(c) if is_number else F.col(c)).alias(c)

    typed = cleaned.select(*[typed_col(c) for c in data_cols], "_mono")
    # Read positions are evenly spread, so lines are numbered in even ranges.
    ordered = assign_keys(typed, "src_ord", "_mono").drop("_mono")
    with_fees = ensure_columns(ordered, {c: 0.0 for c in fee_columns})
    front = ["src_ord"] + [c for c in COST_COLUMNS if c in with_fees.columns]
    return with_fees.select(*front, *[c for c in with_fees.columns if c not in front])


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first line with text in each file, null for files without any."""
    from pyarrow import fs

    def header(path: str) -> str | None:
        uri = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file:///") else path
        files, name = (fs.LocalFileSystem(), uri[7:]) if uri.startswith("file://") else fs.FileSystem.from_uri(uri)
        with io.TextIOWrapper(io.BufferedReader(files.open_input_file(name)), encoding="utf-8", errors="replace") as lines:
            return next((line.rstrip("\r\n") for line in lines if line.strip()), None)

    for batch in batches:
        yield pd.DataFrame({"path": batch["path"], "header": [header(p) for p in batch["path"]]})


def read_csv_declared(spark: SparkSession, root: str, columns=COST_COLUMNS) -> DataFrame:
    """Read every headered CSV below ``root`` as declared text columns.

    Quotes are ``"`` with backslash escapes, folders are searched recursively
    and folder names are not partition columns. Columns are bound by header
    name, in whatever order a file has them; files with the same header are
    read together. Empty text comes back null, empty files give no rows, and a
    file without one of the columns raises.
    """
    # Only the names of files are listed here, and of each file no more than its first line is read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path")
    headers = files.mapInPandas(_first_lines, "path string, header string").where("header is not null")
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header").collect()

    def read(paths: list[str]) -> DataFrame:
        raw = (
            spark.read.option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", "\\")
            .option("inferSchema", False)
            .csv(paths)
        )
        return raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])

    if not groups:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    return reduce(DataFrame.union, [read(g["paths"]) for g in groups])
