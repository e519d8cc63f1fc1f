"""Quality scores: learning junk from document labels, and odd inputs."""

import os
import random

import numpy as np
import pytest

from studypay.llm import quality

LABELS = "doc_id long, quality int"


def test_passages_of_a_text():
    words = [f"w{i}" for i in range(200)]
    long, repeated, none = quality.bags(["  " + " ".join(words), "la " * 64, " \n "])
    assert [len(long), len(repeated), len(none)] == [4, 1, 1]
    distinct, again = long[:, -4], repeated[0, -3]
    assert np.allclose(distinct, 1.0)
    assert repeated[0, -4] == pytest.approx(1 / 64) and again == pytest.approx(63 / 64)
    assert np.allclose(np.exp(long[:, -1]) - 1, [64, 64, 64, 8])


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(f"w{i % 900}" for i in range(5000))
    whole = quality.bags([text])[0]
    monkeypatch.setattr(quality, "PIECE", 3000)
    cut = quality.bags([text, "short", ""])
    assert [len(b) for b in cut[1:]] == [1, 1]
    assert abs(len(cut[0]) - len(whole)) <= len(text) // 3000 + 1
    assert round((np.exp(cut[0][:, -1]) - 1).sum()) == 5000
    assert "".join(quality.pieces("x" * 7001)) == "x" * 7001


def test_finds_junk_in_one_passage(spark):
    """Made-up texts: the junk ones hold one passage of marks among clean ones."""
    rng = random.Random(6)

    def text(junk):
        passages = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(64)) for _ in range(6)]
        if junk:
            passages[rng.randrange(6)] = " ".join("".join(rng.choices("abcdefgh", k=4)) + "$$$" for _ in range(64))
        return " ".join(passages)

    rows = [(i, text(i % 3 == 0), "x", 1.0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, label double").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], LABELS)
    model = quality.train(docs, labels)
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert sum((found[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)) >= 95
    again = quality.score(docs, quality.train(docs, labels)).collect()
    assert {r["doc_id"]: r["score"] for r in again} == found
    # The network attends to the passage that gives the junk away.
    held = quality.bags([rows[201][1]])[0]
    share = model.forward((held - model.mean) / model.spread, np.array([0]))["share"]
    assert share.argmax() == held[:, : quality.KINDS**2].reshape(6, quality.KINDS, -1)[:, -2, -2].argmax()


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "One two."), (3, "One two."), (None, "x" * 1_200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one_class = spark.createDataFrame([(1, 1), (3, 1), (3, None), (None, 0)], LABELS)
    assert [r["score"] for r in quality.score(docs, quality.train(docs, one_class)).collect()] == [1.0] * 5
    no_labels = spark.createDataFrame([], LABELS)
    assert [r["score"] for r in quality.score(docs, quality.train(docs, no_labels)).collect()] == [0.0] * 5
    both = spark.createDataFrame([(1, 0), (3, 1), (3, 0)], LABELS)
    scores = [r["score"] for r in quality.score(docs, quality.train(docs, both)).orderBy("doc_id").collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert quality.score(spark.createDataFrame([], docs.schema), quality.train(docs, both)).count() == 0


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    found = [r for r in quality.quality_scores_job(spark, root).collect() if r["held_out"] and r["doc_id"] in labels]
    right = sum(r["predicted"] == labels[r["doc_id"]] for r in found)
    assert right >= 0.98 * len(found)
