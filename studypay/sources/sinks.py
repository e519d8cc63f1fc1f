"""Writers for warehouse and staging tables: Parquet folders or JDBC tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "table_name string, row_count bigint"


def write_table(
    df: DataFrame,
    name: str,
    target: str | None = None,
    *,
    mode: str = "append",
    jdbc: Mapping[str, str] | None = None,
) -> int:
    """Write one table and return the number of rows written.

    ``target`` is a folder (the table goes to ``<target>/<name>`` as Parquet);
    ``jdbc`` holds ``url`` plus any driver options and writes table ``name``.
    Appends leave existing rows and table definitions alone. The row count is
    observed during the write itself, so the table is computed only once.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if jdbc is not None:
        options = dict(jdbc)
        url = options.pop("url")
        observed.write.mode(mode).jdbc(url, name, properties=options)
    else:
        if target is None:
            raise ValueError("either a target folder or jdbc options are required")
        observed.write.mode(mode).parquet(f"{target.rstrip('/')}/{name}")
    return int(obs.get["rows"])


def write_tables(
    tables: Mapping[str, DataFrame],
    order: Sequence[str],
    target: str | None = None,
    *,
    mode: str = "append",
    jdbc: Mapping[str, str] | None = None,
    concurrent: bool = False,
) -> list[tuple[str, int]]:
    """Write tables in ``order`` (or side by side with ``concurrent``); returns (name, rows) pairs.

    Loads are not atomic across tables: a failure part-way leaves the earlier
    tables written. Callers write dimensions before facts so facts never
    point at missing keys.
    """
    from studypay.session import run_concurrently

    tasks = [lambda n=name: write_table(tables[n], n, target, mode=mode, jdbc=jdbc) for name in order]
    counts = run_concurrently(tasks) if concurrent else [t() for t in tasks]
    return list(zip(order, counts))


def summary_frame(spark: SparkSession, rows: Sequence[tuple[str, int]]) -> DataFrame:
    """A small (table_name, row_count) result for a load."""
    return spark.createDataFrame(list(rows), SUMMARY_SCHEMA)
