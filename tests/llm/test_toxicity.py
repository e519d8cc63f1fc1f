"""Toxicity scores of labelled documents that were kept out of training."""

import os

from studypay.llm.toxicity import toxicity_scores_job


def test_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores_job(spark, root).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r["predicted"] for r in rows if r["toxic"] == label] for label in (1, 0))
    assert sum(toxic) >= 0.75 * len(toxic) > 0
    assert sum(clean) <= 0.01 * len(clean)
    assert all(0 <= r["score"] <= 1 for r in rows)
