"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A piece of text starts as a linked list of bytes. One bucket per merge rank
holds the list positions where that merge applies, and a bitmap of two levels
marks the buckets in use, so the next rank is found by two find-first-set steps
however long the piece is. Entries made stale by a neighbour's merge are
skipped when met. The cost is near linear even for pieces of many thousand bytes.

Null and empty texts have no ids and decode to no bytes. Special tokens are
never produced: their names are ordinary text. Repeated
rows get equal results, and an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import os
from heapq import heappop, heappush
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession

from studypay.llm.batches import map_texts, read_table

#: How texts are cut into pieces; merges never cross a cut.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered per task before the table starts afresh, and the longest piece kept.
REMEMBERED = 800_000
LONGEST = 64


class Codec(dict):
    """Ids of each piece, computed on first use; the table starts afresh when full."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.words = [0] * (len(self.ranks) // 256 + 1)
        self.pieces = regex.compile(SPLIT)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode()
        whole = self.ranks.get(raw)
        ids = (whole,) if whole is not None else self.merge(raw)
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids

    def merge(self, raw: bytes) -> tuple[int, ...]:
        """Ids of one piece, merging the leftmost pair of the lowest rank first."""
        n, rank_of, longest = len(raw), self.ranks.get, self.longest
        after, before = list(range(1, n + 1)), list(range(-1, n))
        # joint[i]: rank of the merge of the token at i with the one behind it
        joint = [rank_of(raw[i : i + 2]) for i in range(n - 1)]
        joint.append(None)
        buckets: dict[int, list[int]] = {}
        words, used = self.words, 0  # bit r & 255 of words[r >> 8]: bucket r is in use; bit w of used: words[w] is not 0
        for i, r in enumerate(joint):
            if r is not None:
                if r in buckets:
                    buckets[r].append(i)
                else:
                    buckets[r] = [i]
                    words[r >> 8] |= 1 << (r & 255)
                    used |= 1 << (r >> 8)
        while used:
            w = (used & -used).bit_length() - 1
            bits = words[w]
            rank = w << 8 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                i = heappop(bucket)
            else:
                i = bucket[0]
                del buckets[rank]
                words[w] = bits = bits & bits - 1
                if not bits:
                    used &= used - 1
            if joint[i] != rank:
                continue
            j = after[i]
            joint[j] = None
            after[i] = k = after[j]
            before[k] = i
            h = before[i]
            for start, end in ((i, after[k] if k < n else 0), (h, k if h >= 0 else 0)):
                if end:
                    joint[start] = r = rank_of(raw[start:end]) if end - start <= longest else None
                    if r is not None:
                        if r in buckets:
                            heappush(buckets[r], start)
                        else:
                            buckets[r] = [start]
                            words[r >> 8] |= 1 << (r & 255)
                            used |= 1 << (r >> 8)
                elif start == i:
                    joint[i] = None
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(raw[i : after[i]]))
            i = after[i]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        if len(self) > REMEMBERED:
            self.clear()
        return list(chain.from_iterable(map(self.__getitem__, self.pieces.findall(text))))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _shared(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, its token ``ids`` and ``n_tokens``."""
    ranks = _shared(docs.sparkSession, rank_file)

    def make():
        codec = Codec(ranks.value)

        def run(texts):
            ids = [codec.encode(t) for t in texts]
            return [ids, list(map(len, ids))]

        return run

    return map_texts(docs, make, "ids array<int>, n_tokens long", id_col, text_col)


def digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass and keep only counts and digests.

    Comparing ``decoded_sha256`` with the digest of the text proves the round
    trip without moving the ids or the decoded bytes out of the tasks.
    """
    ranks = _shared(docs.sparkSession, rank_file)

    def make():
        codec = Codec(ranks.value)
        names = {i: str(i) for i in codec.tokens}

        def run(texts):
            counts, ids_sha, decoded_sha = [], [], []
            for text in texts:
                ids = codec.encode(text)
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            return [counts, ids_sha, decoded_sha]

        return run

    return map_texts(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def encoded_documents_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digests(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
