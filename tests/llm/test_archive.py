"""The archived-pages job against plain Python, damaged payloads and odd tables."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from studypay.llm import warc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_of_all_pages(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{root}/pages.parquet").collect()]
    largest = {}
    for page, payload in pages:
        largest[payload] = max(largest.get(payload, page), page)
    want = []
    for page, payload in pages:
        again = len(payload) >= 1000 and page != largest[payload]
        digest = hashlib.sha1(payload).hexdigest()
        want.append((page, len(payload), digest, "revisit" if again else "response", largest[payload] if again else None))
    got = [tuple(r)[:5] for r in warc.archived_pages_job(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_damage_is_found(spark, tmp_path):
    folder = str(tmp_path / "a")
    pages = spark.createDataFrame([(1, "u", "x" * 50), (2, "u", "y")], "page_id long, url string, html string")
    warc.write_archive(pages, folder)
    stored = spark.read.parquet(f"{folder}/payloads")
    swapped = stored.withColumn("digest", F.when(F.col("size") == 1, F.sha2(F.lit("z"), 256)).otherwise(F.col("digest")))
    swapped.write.parquet(str(tmp_path / "b/payloads"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_payloads(spark, str(tmp_path / "b")).collect()


def test_empty_table_and_clashing_columns(spark, tmp_path):
    schema = "page_id long, url string, html string, digest string, place int, size string, keeper string, data int"
    rows = [(None, None, None, "d", 1, "s", "k", 2), (7, "u", "<p>", "d", 1, "s", "k", 2)]
    warc.write_archive(spark.createDataFrame(rows, schema), str(tmp_path / "some"))
    got = warc.read_records(spark, str(tmp_path / "some")).collect()
    assert sorted((r["page_id"] or 0, bytes(r["payload"])) for r in got) == [(0, b""), (7, b"<p>")]
    warc.write_archive(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert warc.read_records(spark, str(tmp_path / "none")).collect() == []
