"""Near-duplicate groups, repeated passages and fingerprints against brute force over small invented texts."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

import corpus_pipeline
from studypay.llm import fingerprints, repeats, similar_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed=1):
    """Random texts with exact copies, near copies in a chain, one large group, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    make = lambda n: rng.choices(words, k=n)
    passage, rows = make(30), []
    for _ in range(60):
        rows.append(make(rng.randint(1, 150)) + passage * rng.randint(0, 1) + make(rng.randint(0, 40)))
    for _ in range(60):
        copy = list(rng.choice(rows))
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append(copy)
    base = make(80)
    for _ in range(50):  # more than a common signature's members
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append(copy)
    texts = [rng.choice([" ", "\n", "  "]).join(r) for r in rows]
    texts += ["", None, " \t", "one", "ONE", "one two three four", "one  two three FOUR", "x" * 5000, "x" * 6000]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts)) + [(ids[0], texts[0]), (None, texts[1])]


def versions():
    """Versions of one text, each with some of the same few edits: hardly a shingle is rare, and many pairs are just not similar."""
    rng = random.Random(3)
    base, edits = [f"w{i}" for i in range(90)], range(2, 90, 6)
    rows = []
    for doc_id in range(120):
        made = set(rng.sample(edits, rng.randint(3, 8)))
        rows.append((doc_id, " ".join("new" if i in made else w for i, w in enumerate(base))))
    return rows


def long_passage():
    """Texts that share one long passage and each add many words of their own."""
    passage = [f"w{i}" for i in range(900)]
    return [(doc_id, " ".join(passage + [f"own{doc_id}x{i}" for i in range(100)])) for doc_id in range(60)]


def spread():
    """Many versions of one text with many edits each: all signatures are common, and few pairs of a large group are similar."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    return [(doc_id, " ".join("new" if rng.random() < 0.05 else w for w in base)) for doc_id in range(250)]


def shingles(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force_groups(rows):
    """The smallest id reachable over links, by id."""
    known = [(i, shingles(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in known}
    changed = True
    links = [(a, b) for a, s in known for b, t in known if a < b and s and 4 * len(s & t) >= 3 * len(s | t)]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize(("make", "common"), [(corpus, 16), (corpus, 3), (versions, 16), (long_passage, 16), (spread, 16)])
def test_similar_groups_match_brute_force(documents, monkeypatch, make, common):
    monkeypatch.setattr(similar_texts, "COMMON", common)
    rows = make()
    known = [(i, shingles(t)) for i, t in rows if i is not None]
    group = brute_force_groups(rows)
    got = similar_texts.similar_groups(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["component_id"] == group.get(r["doc_id"])
        if r["doc_id"] is not None:
            assert r["n_shingles"] == len(dict(known)[r["doc_id"]])


def test_large_groups_are_compared_in_parts(documents, monkeypatch):
    monkeypatch.setattr(similar_texts, "SHINGLES", 2000)
    rows = spread()
    found = similar_texts.similar_groups(documents(rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force_groups(rows)


def test_a_group_returns_no_more_links_than_join_it():
    rows = spread()
    texts = [t.encode() for _, t in rows]
    table = pa.table({
        "a": [i for i, _ in rows], "near": [False] * len(rows), "size": list(map(len, texts)),
        "data": [pa.compress(t, codec="zstd", asbytes=True) for t in texts],
    })
    links = similar_texts.joining_links(table).to_pylist()
    groups = brute_force_groups(rows)
    assert all(groups[r["a"]] == groups[r["b"]] for r in links)
    assert len(links) == len(rows) - len(set(groups.values()))


def test_rows_that_share_an_id_but_not_the_text(documents, spark):
    rng = random.Random(9)
    one, two = ([f"w{rng.randrange(10**6)}" for _ in range(100)] for _ in range(2))
    text = lambda words, *more: " ".join([*words, *more])
    rows = [(1, text(one)), (1, text(two)), (1, text(two)), (2, text(one, "new")), (3, text(two, "new")), (4, text(one[:50]))]
    docs = documents(rows)
    groups = {(r["doc_id"], r["component_id"]) for r in similar_texts.similar_groups(docs).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1), (4, 4)}
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([rows[0], rows[1], rows[5]])


def test_repeated_passages_match_brute_force(documents):
    rows, size = corpus(2), repeats.LENGTH
    first = {}
    order = lambda i: i if i is not None else repeats.LAST
    for i, t in rows:
        raw = (t or "").encode()
        for p in range(len(raw) - size + 1):
            key = raw[p : p + size]
            first[key] = min(first.get(key, order(i)), order(i))
    want = set()
    for i, t in rows:
        raw = (t or "").encode()
        gone = set()
        for p in range(len(raw) - size + 1):
            if first[raw[p : p + size]] < order(i):
                gone.update(range(p, p + size))
        kept = bytes(b for p, b in enumerate(raw) if p not in gone)
        want.add((i, len(raw), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in repeats.remove_repeats(documents(rows)).collect()} == want
    assert any(w[2] for w in want)


def test_fingerprints_of_equal_and_edited_texts(documents):
    rows = corpus(3)
    found = fingerprints.fingerprints(documents(rows), rarest=0.01, commonest=0.6).collect()
    text, by_text = dict(rows), {}
    for r in found:
        by_text.setdefault(text[r["doc_id"]] or "", set()).add(r["fingerprint"])
    assert all(len(prints) == 1 for prints in by_text.values())
    assert fingerprints.likeness("a,b,-", "a,c,-") == 0.5
    assert fingerprints.edited("abcde", "xyz") == "abcxy"


def test_fingerprints_of_a_large_group_of_near_copies_are_alike(documents):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(5000)]
    base, rows = rng.sample(words, 200), []
    for doc_id in range(300):
        copy = list(base) if doc_id % 3 == 0 else rng.sample(words, 200)
        copy[rng.randrange(200)] = rng.choice(words)
        rows.append((doc_id, " ".join(copy)))
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(documents(rows)).collect()}
    assert min(fingerprints.likeness(found[0], found[i]) for i in range(3, 300, 3)) >= 0.5
    assert max(fingerprints.likeness(found[i], found[i + 1]) for i in range(299)) <= 0.2


def test_only_the_lexicon_is_collected(documents, monkeypatch):
    docs = documents([(i, f"often{i % 50} once{i}") for i in range(2000)])
    collected, collect = [], type(docs).collect

    def counted(frame):
        rows = collect(frame)
        collected.extend(rows)
        return rows

    monkeypatch.setattr(type(docs), "collect", counted)
    fingerprints.shared_terms(docs)
    assert len(collected) == 50


def test_empty_tables(documents, spark):
    none = documents([(1, "a")]).where("doc_id > 1")
    assert similar_texts.similar_groups(none).collect() == []
    assert repeats.remove_repeats(none).collect() == []
    assert fingerprints.fingerprints(none).collect() == []
