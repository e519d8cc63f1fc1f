"""The fingerprint job: edited texts against plain Python, and what the likeness means."""

import hashlib
import os

import pytest

from studypay.llm.fingerprints import fingerprint_edits_job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edited_texts(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    docs = [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = fingerprint_edits_job(spark, root).collect()
    assert len(got) == len(docs)
    # Rows that share an id may follow one another in either order of their texts.
    docs.sort(key=lambda d: (-d[0], d[1][:64], hashlib.md5(d[1].encode()).hexdigest()))
    want = []
    for (doc, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        want.append((doc, len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    assert sorted((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in got) == sorted(want)
    marks = {}
    for r in got:
        marks.setdefault(r["doc_id"], set()).add(r["fingerprint"])
    texts = {}
    for doc, text in docs:
        if len(marks[doc]) == 1:
            texts.setdefault(text, set()).update(marks[doc])
    assert all(len(m) == 1 for m in texts.values()), "equal texts have equal fingerprints"
    assert all(0 <= r[c] <= 1 for r in got for c in ("near_edited", "near_next"))
