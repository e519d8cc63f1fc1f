"""Mixing, archiving, nearest neighbours and toxicity on small invented tables."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from studypay.llm import mixing, toxicity, warc


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "b", "b", "b", "B", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    plan = mixing.plan_copies(docs)
    got = plan.collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.plan_copies(docs.repartition(7)).collect()))
    source, size = {i: s for i, _, s in rows}, {i: len((t or "").split()) for i, t, _ in rows}
    totals = {s: sum(size[i] for i in source if source[i] == s) for s in ("B", "a", "b", None)}
    weight, left, target = {"B": 5.0, "a": 2.0, "b": 1.0, None: 5.0}, dict(totals), {}
    while left:
        level = (1.5 * sum(totals.values()) - sum(target.values())) / sum(weight[s] for s in left)
        full = [s for s in left if 2 * totals[s] <= level * weight[s]]
        target |= {s: 2.0 * totals[s] for s in full} or {s: level * weight[s] for s in left}
        left = {s: n for s, n in left.items() if s not in target}
    taken = dict.fromkeys(totals, 0)
    for r in got:
        s = source[r["doc_id"]]
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == totals[s] and 0 <= r["copies"] <= 2
        assert r["target"] == pytest.approx(target[s])
        taken[s] += r["size"] * r["copies"]
    for s in totals:
        assert abs(taken[s] - target[s]) <= 60
    assert mixing.plan_copies(docs.where("false")).collect() == []


def test_archive_round_trip(spark, tmp_path):
    long = "é<html>" * 300
    rows = [(1, "u1", long), (2, "u2", long), (3, None, "short"), (4, "u4", "short"), (5, "u5", None), (2, "u2", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "a"))
    got = warc.read_records(spark, str(tmp_path / "a")).collect()
    assert len(got) == len(rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        body = html[r["page_id"]]
        assert bytes(r["payload"]) == body and r["sha1"] == hashlib.sha1(body).hexdigest()
        revisit = r["page_id"] == 1
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if revisit else ("response", None))
        assert bytes(r["record"]) == r["header"].encode() + (b"" if revisit else body) + b"\r\n\r\n"
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3


def test_toxicity_tolerates_spelling(spark):
    # Invented words; "gromble" and "fzattik" stand for insults.
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        text, toxic = rng.choices(words, k=30), i % 4 == 0
        if toxic:
            text[rng.randrange(30)] = rng.choice(["gromble", "fzattik", "Gromble,", "fzattiks"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels + [(9999, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, known.where("doc_id < 400 or doc_id is null or doc_id = 9999"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(t) for i, t in labels if i >= 400)
    assert right >= 195
    odd = ["you gromxble", "g r o m b l e", "you fza.ttik", "", None, " ".join(words[:20])]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model)
    assert [r["score"] >= 0.5 for r in scored.orderBy("doc_id").collect()] == [True, True, True, False, False, False]
    alone = toxicity.train(docs, known.where("toxic = 0"))
    assert {r["score"] for r in toxicity.score(docs.limit(3), alone).collect()} == {0.0}
