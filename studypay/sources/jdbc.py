"""Relational sources over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    url: str,
    *,
    table: str | None = None,
    query: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a table, or all rows of a query, from a database over JDBC.

    Give exactly one of ``table`` or ``query``. Extra options go to the JDBC
    source unchanged: credentials, ``driver``, ``fetchsize``, and for
    parallel reads ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` (with ``table`` only, as the source requires).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
