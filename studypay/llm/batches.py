"""Run a Python function over document texts, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Characters of text turned into Python strings at a time (one text may be longer).
SLICE_CHARS = 8_000_000


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``SLICE_CHARS`` bytes of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > SLICE_CHARS:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str]], list[list]]],
    columns: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id of every row with the columns that a function computes from its text.

    ``make`` runs once per task and returns a function from a list of texts
    (null read as empty) to one list per output column. Only the two named
    columns are read, so other columns cannot clash with the new ones.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([StructField(id_col, source.schema["id"].dataType), *_parse_datatype_string(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        compute = make()
        for batch in batches:
            for part in slices(batch):
                found = compute([t or "" for t in part.column("text").to_pylist()])
                arrays = [pa.array(v, type=f.type) for v, f in zip(found, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id").cast(arrow[0].type), *arrays], schema=arrow)

    return source.mapInArrow(run, schema)


def text_column(make: Callable[[], Callable[[list[str]], list]], kind: str) -> Callable:
    """A column function of a text column, for operators that keep a table's rows and columns.

    ``make`` runs once per task; null texts are read as empty.
    """

    @F.pandas_udf(kind)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compute = make()
        for texts in batches:
            yield pd.Series(compute([t or "" for t in texts]))

    return column


def packed_texts(docs: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Ids with their texts as compressed UTF-8 (``data``) and its plain ``size``, for texts that must be shuffled."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def run(batches):
        codec = pa.Codec("zstd", compression_level=6)
        for batch in batches:
            for part in slices(batch):
                raw = [t.encode() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "size": pa.array(list(map(len, raw)), pa.int64()),
                    "data": pa.array([codec.compress(r, asbytes=True) if r else b"" for r in raw], pa.binary()),
                })

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, size long, data binary")


def unpack_text(data: bytes, size: int) -> bytes:
    """The UTF-8 bytes of one packed text."""
    return pa.decompress(data, size, codec="zstd", asbytes=True) if size else b""


def read_table(spark, root: str, name: str) -> DataFrame:
    """One of the corpus tables stored below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
