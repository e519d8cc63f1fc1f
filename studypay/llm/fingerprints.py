"""I-Match fingerprints: hashes of a text's terms of middling document frequency.

The lexicon holds the terms found in at least ``rarest`` and at most ``commonest``
of all rows (a band of inverse document frequency). A text keeps its distinct
terms in the lexicon, sorted; each of several randomised subsets of the lexicon
then gives one hash of the terms that remain. The subsets differ in size, so
that short and long texts alike have subsets in which a few terms remain. The
likeness of two fingerprints is the share of equal hashes among the subsets in
which either text keeps a term.

The lower bound of the band also bounds the lexicon: at most (mean distinct
terms per row) / ``rarest`` terms, whatever the number of rows, so it may be
broadcast.

The terms that a large group of near copies shares are too common for the
lexicon. So a text with few of its terms in the lexicon also gets the same
subsets' hashes over all its terms, and one hash of all of them. Two such texts
are compared by these, other pairs by their lexicon terms. Null and empty texts
have the fingerprint of no terms.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.llm.batches import map_texts, packed_texts, read_table, slices, unpack_text

#: One in so many lexicon terms is kept, for each subset.
SUBSETS = [rate for rate in (16, 64, 256, 1024) for _ in range(10)]
EMPTY = "-"
#: A text with less than this share of its terms in the lexicon is hashed over all its terms too. Where only one of
#: two texts is, the other has enough lexicon terms to tell whether they are near copies.
FEW = 0.25


def terms_of(text: str) -> set[str]:
    """Distinct lower-case terms."""
    return set(text.lower().split())


def term_hash(term: str) -> int:
    return int.from_bytes(hashlib.blake2b(term.encode(), digest_size=8).digest(), "little")


def lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.1, text_col: str = "text") -> DataFrame:
    """Terms in the frequency band, each with its exact number of rows (``df``).

    Tasks add up their own rows first. Only the lexicon is small: the many rare
    terms are summed and dropped on the executors.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    total = texts.count()

    def count(batches):
        of = lambda counts: pa.RecordBatch.from_pydict(
            {"term": pa.array(counts.keys(), pa.string()), "df": pa.array(counts.values(), pa.int64())}
        )
        counts = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in part.column(0).to_pylist():
                    counts.update(terms_of(text or ""))
                    if len(counts) > 1_000_000:  # give out the sums so far and start anew
                        yield of(counts)
                        counts = Counter()
        yield of(counts)

    counted = texts.mapInArrow(count, "term string, df long").groupBy("term").agg(F.sum("df").alias("df"))
    return counted.where(F.col("df").between(rarest * total, commonest * total))


class Fingerprinter:
    """Fingerprints of texts under one lexicon."""

    def __init__(self, terms):
        self.hashes = {t: term_hash(t) for t in terms}
        rng = np.random.default_rng(20)
        self.keys = rng.integers(1, 2**63, len(SUBSETS), dtype=np.uint64) | np.uint64(1)
        self.limits = np.array([2**64 // rate - 1 for rate in SUBSETS], dtype=np.uint64)

    def __call__(self, text: str) -> str:
        terms = terms_of(text)
        known = terms & self.hashes.keys()
        found = self.subsets(map(self.hashes.__getitem__, known))
        if known and len(known) >= FEW * len(terms):
            return found
        whole = hashlib.blake2b("\n".join(sorted(terms)).encode(), digest_size=16).hexdigest()
        return "|".join([found, self.subsets(map(term_hash, terms)), whole])

    def subsets(self, hashes) -> str:
        """One hash for each subset, of the given term hashes in it."""
        kept = np.array(sorted(hashes), dtype=np.uint64)
        mixed = kept[:, None] * self.keys
        mixed ^= mixed >> np.uint64(29)
        inside = mixed * self.keys < self.limits
        return ",".join(
            hashlib.blake2b(kept[chosen].tobytes(), digest_size=4).hexdigest() if chosen.any() else EMPTY for chosen in inside.T
        )


def likeness(one: str, other: str) -> float:
    """0 to 1: equal hashes among the subsets that are not empty on both sides."""
    if one == other:
        return 1.0
    a, b = one.split("|"), other.split("|")
    part = 1 if len(a) > 1 and len(b) > 1 else 0
    pairs = [(x, y) for x, y in zip(a[part].split(","), b[part].split(","), strict=True) if x != EMPTY or y != EMPTY]
    return sum(x == y for x, y in pairs) / len(pairs) if pairs else 0.0


def shared_terms(docs: DataFrame, **options) -> object:
    """The lexicon's terms as a broadcast variable (bounded, see above)."""
    terms = [r["term"] for r in lexicon(docs, **options).select("term").collect()]
    return docs.sparkSession.sparkContext.broadcast(sorted(terms))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Every row's id and I-Match ``fingerprint``."""
    terms = shared_terms(docs, text_col=text_col, **options)

    def make():
        of = Fingerprinter(terms.value)
        return lambda texts: [[of(t) for t in texts]]

    return map_texts(docs, make, "fingerprint string", id_col, text_col)


def in_order(docs: DataFrame) -> DataFrame:
    """Rows in runs of descending id; each run ends with a copy (``extra``) of the row that follows it.

    Runs are ranges of ids. Only the range ends and the largest id of each range
    reach the driver, so a task can walk its runs and see every row's successor.
    The last row of all is followed by the first. Rows that share an id are ordered
    by the start of their text, then by its digest. Texts travel compressed, as
    ``data`` and its plain ``size``.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-sys.maxsize - 1))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.select(key.alias("key")).approxQuantile("key", [i / runs for i in range(1, runs)], 0.2 / runs) if runs > 1 else []
    splits = [-math.inf, *sorted(set(ends or [])), math.inf]

    def with_run(rows: DataFrame) -> DataFrame:
        cut = Bucketizer(splits=splits, inputCol="place", outputCol="at").transform(rows.withColumn("place", F.col("key").cast("double")))
        return cut.withColumn("run", F.col("at").cast("int")).drop("place", "at")

    heads = with_run(docs.select(key.alias("key"))).groupBy("run").agg(F.max("key").alias("head")).orderBy("run").collect()
    before = {h["head"]: heads[(i + 1) % len(heads)]["run"] for i, h in enumerate(heads)}
    also = F.lit(None).cast("int")
    if before:
        also = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("key")).cast("int")
    rows = with_run(docs.select("doc_id", text.alias("text"), key.alias("key"), F.left(text, F.lit(64)).alias("start"), F.md5(text).alias("digest")))
    order = F.struct("doc_id", "key", "run", "start", "digest", also.alias("also"))
    first = F.struct(F.col("id.run").alias("run"), F.lit(False).alias("extra"))
    second = F.struct(F.col("id.also").alias("run"), F.lit(True).alias("extra"))
    places = F.explode(F.filter(F.array(first, second), lambda p: p["run"].isNotNull()))
    return (
        packed_texts(rows.select(order.alias("id"), "text")).withColumn("place", places)
        .select("id.doc_id", "size", "data", "id.key", "id.start", "id.digest", "place.run", "place.extra")
        .repartition(runs, "run").sortWithinPartitions("run", "extra", F.desc("key"), "start", "digest")
    )


def edited(text: str, other: str) -> str:
    """The text with its second half replaced by the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def fingerprint_edits_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and the same document with its second half replaced by the next one's start.

    ``near_edited`` and ``near_next`` say how alike the fingerprint is to that of
    the edited text and of the next document (in descending id, then by text).
    """
    docs = read_table(spark, root, "documents")
    terms = shared_terms(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")

    def compare(batches):
        of = Fingerprinter(terms.value)
        last = None
        for batch in batches:
            for part in slices(batch, "data"):
                ids, out = [], []
                for doc, size, data, run, extra in zip(*(part.column(c).to_pylist() for c in ("doc_id", "size", "data", "run", "extra"))):
                    text = unpack_text(data, size).decode()
                    now = (doc, text, run, extra, of(text))
                    if last and last[2] == now[2] and not last[3]:
                        changed = edited(last[1], now[1])
                        mark = of(changed)
                        ids.append(last[0])
                        out.append((len(last[1]), hashlib.sha256(changed.encode()).hexdigest(), last[4], mark,
                                    likeness(last[4], mark), likeness(last[4], now[4])))
                    last = now
                if out:
                    yield pa.RecordBatch.from_pydict({"doc_id": ids} | dict(zip(columns, map(list, zip(*out)))))

    return in_order(docs).mapInArrow(
        compare,
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
