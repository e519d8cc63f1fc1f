"""Count the tokens of texts under a word-level BPE vocabulary, without producing ids.

Each word starts as a doubly linked list of symbols. A heap holds the adjacent
pairs that the vocabulary can merge; the pair of lowest rank is merged first,
stale heap entries are skipped, and the count is the number of initial symbols
minus the number of merges. Word counts are kept in a bounded per-task table,
because most words repeat.

Null and empty texts have 0 tokens. A special token written out in a text
counts as one token, as the tokenizer library reads it by default. Repeated
rows get equal results, and an empty table gives an empty one.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.llm.batches import map_texts, read_table

#: Words remembered per task before the table starts afresh, and the longest word kept.
REMEMBERED = 1_000_000
LONGEST = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordCounts(dict):
    """Tokens of each space-free piece of raw text, computed on first use."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.end = model.get("end_of_word_suffix") or ""
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        specials = [t["content"] for t in spec["added_tokens"]]
        self.specials = re.compile("|".join(map(re.escape, specials)) or r"(?!)")
        self.symbols = byte_symbols()

    def __missing__(self, piece: str) -> int:
        text = unicodedata.normalize("NFC", piece)
        text = text.lower() if text.isascii() else "".join(c.lower() for c in text)
        n = sum(self.merged_length(w) for w in self.words.findall(text))
        if len(piece) <= LONGEST:
            self[piece] = n
        return n

    def merged_length(self, word: str) -> int:
        """Symbols left after all merges of one word."""
        held = [self.symbols[b] for b in word.encode()]
        held[-1] += self.end
        n = len(held)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks
        heap = [(r, i, held[i], held[i + 1]) for i in range(n - 1) if (r := ranks.get((held[i], held[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if held[i] != left or j >= n or held[j] != right:
                continue
            held[i], held[j] = left + right, ""
            after[i] = k = after[j]
            merges += 1
            if k < n:
                before[k] = i
                if (r := ranks.get((held[i], held[k]))) is not None:
                    heapq.heappush(heap, (r, i, held[i], held[k]))
            h = before[i]
            if h >= 0 and (r := ranks.get((held[h], held[i]))) is not None:
                heapq.heappush(heap, (r, h, held[h], held[i]))
        return n - merges

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if len(self) > REMEMBERED:
            self.clear()
        total = 0
        if "<" in text:
            total = len(self.specials.findall(text))
            parts = self.specials.split(text) if total else [text]
        else:
            parts = [text]
        return total + sum(sum(map(self.__getitem__, p.replace("\n", " ").split(" "))) for p in parts)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` is read once here; its content (a few MB) goes to the
    tasks as a broadcast variable.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        counts = WordCounts(definition.value)
        return lambda texts: [[len(t.encode()) for t in texts], [counts.count(t) for t in texts]]

    return map_texts(docs, make, "n_bytes long, n_tokens long", id_col, text_col)


def token_counts_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read_table(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
