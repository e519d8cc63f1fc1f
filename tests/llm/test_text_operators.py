"""Token counts, encoding and secret scanning against the tokenizer libraries and hand-written rows."""

import hashlib
import os
import random

import tiktoken
from tokenizers import Tokenizer

from studypay.llm import byte_bpe, secret_scan, token_counts

ODD = [
    "", " ", "a" * 3000, "ab" * 2000, "\n\t \r\n", "don't WON'T", "İstanbul ΑΣ ß ẞ é é", "日本語 中文 한국어",
    "<|endoftext|> plain <|startoftext|>", "x\x1cy\x85z\xa0w", "🙂👩‍👩‍👧", "1234567 12.5", "!?!?", "'s 'LL",
]


def texts():
    """Invented texts with letters, marks, digits and blanks in random order."""
    rng = random.Random(3)
    letters = list("aeèßΣσı'’.,!?<>|\n\t  019_-=ABC日本")
    return ODD + ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(300)]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_match_the_library(documents):
    rows = texts()
    library = Tokenizer.from_file(folder("word_bpe_49k.json"))
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(rows)}
    docs = documents([*enumerate(rows), (-1, None)])
    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs, folder("word_bpe_49k.json")).collect()}
    assert {i: r["n_tokens"] for i, r in got.items()} == want | {-1: 0}
    assert all(got[i]["n_bytes"] == len(t.encode()) for i, t in enumerate(rows))


def test_ids_match_the_library_and_decode_to_the_text(documents):
    rows, ranks = texts(), folder("byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.Codec(open(ranks, "rb").read())
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    docs = documents([*enumerate(rows), (-1, None)])
    got = {r["doc_id"]: r["ids"] for r in byte_bpe.encode(docs, ranks).collect()}
    assert got == {i: library.encode_ordinary(t) for i, t in enumerate(rows)} | {-1: []}
    for r in byte_bpe.digests(docs, ranks).collect():
        text = rows[r["doc_id"]] if r["doc_id"] >= 0 else ""
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, got[r["doc_id"]])).encode()).hexdigest()


def test_secrets_are_found_and_masked(documents):
    # All credentials here are made up for the test.
    rows = [
        (1, 'api_key: "abcdef123"\nplain text'), (2, "AKIA" + "B2" * 8 + " " + "0a" * 12), (3, "token=abc"),
        (4, 'K = "q8Zr71kLmv0"\ndb_pass = K'), (5, None), (6, "a: b, c = d"), (7, "Secret='é' token : x1y2z3"),
    ]
    found = {r["doc_id"]: r["findings"] for r in secret_scan.find_secrets(documents(rows)).collect()}
    spans = {i: [(f["kind"], f["start"], f["end"]) for f in fs] for i, fs in found.items()}
    assert spans[1] == [("assign", 0, 19)]
    assert spans[2] == [("access", 0, 20), ("hex", 21, 45)]
    assert spans[3] == spans[5] == spans[6] == []
    assert spans[4] == [("literal", 5, 16)]
    assert spans[7] == [("assign", 11, 25)]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(documents(rows)).collect()}
    assert masked[1] == 'api_key: "[SECRET]"\nplain text'
    assert masked[4] == 'K = "[SECRET]"\ndb_pass = K'
