"""Access to the input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazy readers for ``<root>/<name>.parquet``.

    Reading is lazy, so column pruning and filters reach the Parquet scan of
    whatever query uses the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def cost_rows(self) -> DataFrame:
        return self.read("cost_rows")

    @property
    def postings(self) -> DataFrame:
        return self.read("postings")

    @property
    def search_pages(self) -> DataFrame:
        return self.read("search_pages")

    @property
    def country_map(self) -> DataFrame:
        return self.read("country_map")
