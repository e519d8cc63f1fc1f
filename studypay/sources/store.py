"""Tables kept as sets of Parquet folders, changed all at once by a commit record.

A writer stores new parts under new names and then one record that names the parts
of every table. Readers follow the last complete record, so they see a change to
several tables entirely or not at all, and a writer that was stopped has changed
nothing. One writer works on a store at a time. Parts that no record names any more
are never read; deleting them is left to storage rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from studypay.sources.landing import list_committed
from studypay.sources.sinks import write_table

COMMIT_ARROW = pa.schema([
    ("table_name", pa.string()), ("week", pa.date32()), ("part", pa.string()), ("row_count", pa.int64()), ("checksum", pa.string()),
])
COMMIT_SCHEMA = "table_name string, week date, part string, row_count bigint, checksum string"


@dataclass(frozen=True)
class Part:
    """One folder of a table, and the week that wrote it."""

    table_name: str
    week: dt.date
    part: str
    row_count: int | None = None
    checksum: str | None = None


class TableStore:
    """The committed parts of the tables in folder ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")
        commits = list_committed(spark, self.target, "commit-")
        self.number = int(commits[-1].split("-")[1]) if commits else 0
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.target}/{commits[-1]}").collect() if commits else []
        self.parts = [Part(**r.asDict()) for r in rows]

    def of(self, table: str, week: dt.date | None = None) -> list[Part]:
        return [p for p in self.parts if p.table_name == table and week in (None, p.week)]

    def read(self, table: str, parts: list[Part] | None = None) -> DataFrame:
        """A table, or some of its parts."""
        parts = self.of(table) if parts is None else parts
        return self.spark.read.parquet(*dict.fromkeys(f"{self.target}/{table}/{p.part}" for p in parts))

    def write(self, table: str, week: dt.date, rows: DataFrame, checksum: str | None = None) -> Part:
        """Write a new part; it belongs to the table once it is committed."""
        name = f"{week.isoformat()}-{uuid.uuid4().hex}"
        return Part(table, week, name, write_table(rows, name, f"{self.target}/{table}"), checksum)

    def write_buckets(self, table: str, week: dt.date, rows: DataFrame, column: str) -> list[Part]:
        """Write rows as one part per value of the integer ``column``."""
        name = f"{week.isoformat()}-{uuid.uuid4().hex}"
        folder = f"{self.target}/{table}/{name}"
        rows.repartition(column).write.partitionBy(column).parquet(folder)
        written = self.spark.read.schema(f"{column} int").parquet(folder).distinct().collect()
        return [Part(table, week, f"{name}/{column}={b}") for b in sorted(r[0] for r in written)]

    def commit(self, parts: list[Part]) -> None:
        """Make ``parts`` the content of the store, all tables at once."""
        # As an Arrow table the few rows reach Spark without starting Python workers.
        rows = pa.Table.from_pylist([vars(p) for p in parts], schema=COMMIT_ARROW)
        name = f"commit-{self.number + 1:08d}-{uuid.uuid4().hex}"
        self.spark.createDataFrame(rows).coalesce(1).write.parquet(f"{self.target}/{name}")
        self.parts, self.number = parts, self.number + 1
