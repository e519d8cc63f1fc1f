"""The filter audit against filtering the documents in every order."""

import random
import re
from itertools import permutations

import numpy as np

from studypay.llm.filter_audit import audit, count_bits

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, part string, fails int, good boolean"
LABELS = "doc_id long, quality int, toxic int"


def by_filtering(docs, labels):
    """Apply the filters one after the other, in every order, to every part."""
    docs = [(i, t or "", s or "") for i, t, s in docs]
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text] = min(first.get(text, i), i)
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, x in labels if x == 1 and i is not None}
    rows = []
    for part in {s for _, _, s in docs}:
        held = []
        for i, text, source in docs:
            if source == part:
                words = WORD.findall(text)
                fails = {
                    "A": len(words) < 200,
                    "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                    "D": bool(re.search(r"[#$%&*|]", text)),
                    "E": i is not None and i > first[text],
                }
                held.append((i, {f for f, bad in fails.items() if bad}))
        found, everywhere = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = held
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                everywhere[f] += len(gone)
                failing = sum(f in d[1] for d in held)
                found.append((
                    part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(d[1] == {f} for d in held),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                ))
        rows += [(*r, everywhere[r[1][r[2] - 1]]) for r in found]
    return sorted(rows)


def made_up_documents():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one\x0btwo", "A" * 50]
    for n in (150, 199, 200, 201, 400):
        plain = rng.sample(words, min(n, 400))
        texts += [" ".join(plain), " ".join(plain) + " *", " ".join(plain[: n // 2] * 2), " ".join(plain).upper(), " ".join(plain)]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", "", None, "ß"])) for i in range(400)]
    rows += [rows[7], rows[7], (None, texts[4], "a"), (None, None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 2)]
    return rows, [*labels, (0, 1, 1), (None, 1, 1), (9999, 1, 1)]


def test_equals_filtering_in_every_order(spark):
    rows, labels = made_up_documents()
    docs = spark.createDataFrame([(*r, "x", 3, True) for r in rows], DOCS).repartition(5)
    found = audit(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert sorted(tuple(r) for r in found) == by_filtering(rows, labels)


def test_carry_save_counts_equal_plain_counts():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 4, 100, 12345):
        words = rng.integers(0, 1 << 32, n, np.uint32)
        plain = [(words >> np.uint32(s) & 1).sum() for s in range(32)]
        assert count_bits(words).tolist() == plain


def test_no_documents(spark):
    assert audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []
