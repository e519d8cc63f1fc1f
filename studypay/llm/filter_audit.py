"""What each corpus filter removes, alone and in every order of application.

Five filters judge every document: too few words, too many repeated words, too
many capitals, special characters, and being a copy of an earlier document. Which
documents survive depends only on the set of filters applied, and five filters
have 32 subsets, so each document becomes a 32-bit word: bit ``s`` says whether it
survives subset ``s``. Counting survivors is then counting bits by position, which
carry-save adders do for all 32 subsets at once. From these counts follows the
report for all 120 orders: every step is the difference between two subsets.

Texts are read once. Only small rows (a digest, an id and four flags) are
shuffled: once to find the first document of each text, once by id to meet it and
the labels, so many copies of one text are spread by their ids. Counts are summed
within tasks before they are sent, and a part of any size costs one row per task.

Null texts are empty texts; a null part counts as the empty string. Rows without an
id never count as copies, and rows that share the smallest id of a text all count
as its first. A document labelled more than once has a label if any of them says
so. An empty table gives an empty report.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.llm.batches import map_texts, read_table
from studypay.session import materialize

#: The filters in the order of their bits.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
FEWEST_WORDS = 200
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPECIAL = b"#$%&*|"
#: Survival word by the filters that a document fails: bit s is set if subset s holds none of them.
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not s & fails) for fails in range(SUBSETS)], np.uint32)
#: Documents counted apart: all, those of good quality, toxic ones.
GROUPS = ("all", "good", "toxic")


def failures(text: str) -> int:
    """The filters among A to D that a text fails, as bits."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # on exactly the bytes 0x20 and 0x09 to 0x0D
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    few = len(words) < FEWEST_WORDS
    repeated = 100 * len(set(words)) < 50 * len(words)
    shouted = 100 * capitals > 2 * len(text)
    special = len(raw.translate(None, SPECIAL)) < len(raw)
    return few | repeated << 1 | shouted << 2 | special << 3


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Three words of one weight become a sum of the same weight and a carry of twice
    that weight, for all bit positions at once, until two words a weight are left.
    """
    total, weight = np.zeros(SUBSETS, np.int64), 1
    places = np.arange(SUBSETS, dtype=np.uint32)
    while len(words):
        carried = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third : 2 * third], words[2 * third : 3 * third], words[3 * third :]
            odd = a ^ b
            carried.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, rest])
        total += weight * (words[:, None] >> places & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carried) if carried else words[:0], weight * 2
    return total


def survivors(documents: DataFrame) -> DataFrame:
    """For every part, how many documents survive each subset: ``part`` and one list per group.

    ``documents`` holds part, fails (bits of all five filters), good and toxic.
    """
    columns = ", ".join(f"{g} array<long>" for g in GROUPS)

    def run(batches):
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            words = SURVIVES[batch.column("fails").to_numpy(zero_copy_only=False)]
            good, toxic = (batch.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("good", "toxic"))
            code = parts.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            names, starts = parts.dictionary.to_pylist(), np.searchsorted(code[order], np.arange(len(parts.dictionary) + 1))
            for name, start, end in zip(names, starts[:-1], starts[1:]):
                rows = order[start:end]
                found = np.stack([count_bits(words[rows]), count_bits(words[rows[good[rows]]]), count_bits(words[rows[toxic[rows]]])])
                held[name] = held[name] + found if name in held else found
            if len(held) > 10_000:
                yield counted(held)
                held = {}
        if held:
            yield counted(held)

    def counted(held):
        lists = [pa.array([table[i].tolist() for table in held.values()], pa.list_(pa.int64())) for i in range(len(GROUPS))]
        return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), *lists], names=["part", *GROUPS])

    partial = documents.select("part", "fails", "good", "toxic").mapInArrow(run, f"part string, {columns}")
    sums = [F.sum(F.col(g)[s]).alias(f"{g}{s}") for g in GROUPS for s in range(SUBSETS)]
    joined = [F.array(*[f"{g}{s}" for s in range(SUBSETS)]).alias(g) for g in GROUPS]
    return partial.groupBy("part").agg(*sums).select("part", *joined)


def report(counts: DataFrame) -> DataFrame:
    """Every order and step for every part, from its survivors by subset."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [(o, i + 1, sum(bit[f] for f in o[:i]), bit[o[i]]) for o in orders for i in range(len(FILTERS))]
    before, own = np.array([s[2] for s in steps]), np.array([s[3] for s in steps])
    after, everything = before | own, SUBSETS - 1
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n, good, toxic = (np.array(row[g], np.int64) for g in GROUPS)
                removed = n[before] - n[after]
                values = (
                    n[after], removed, n[0] - n[own] - removed, n[everything ^ own] - n[everything],
                    good[before] - good[after], toxic[before] - toxic[after],
                    np.bincount(own, removed, SUBSETS)[own].astype(np.int64),
                )
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * len(steps), "filter_order": [s[0] for s in steps],
                    "step": pa.array([s[1] for s in steps], pa.int32()), **dict(zip(names, values)),
                })

    columns = "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names)
    return counts.mapInArrow(run, columns)


def audit(
    docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Report what every filter removes at every step of every order, for each part of the documents.

    ``labels`` holds ``id_col``, quality and toxic. Columns: part, filter_order,
    step, kept (after the step), removed (by it), redundant (failing its filter but
    removed before), unique_fails (failing no other filter), good_lost and
    toxic_lost (removed here, by label), and shapley (what the filter removes,
    summed over all orders).
    """

    def judge():
        return lambda texts: [
            [failures(t) for t in texts],
            [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts],
        ]

    key = F.struct(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    source = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    judged = map_texts(source, judge, "fails int, digest binary", "key")
    judged = materialize(judged.select("key.id", "key.part", "fails", "digest"))
    firsts = judged.where("id is not null").groupBy("digest").agg(F.min("id").alias("id"))
    firsts = firsts.select(F.col("id").alias("first_id"), F.col("digest").alias("first_digest"))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("label_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    met = judged.join(firsts, (F.col("id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
    met = met.join(known, F.col("id") == F.col("label_id"), "left")
    copy = F.col("id").isNotNull() & F.col("first_id").isNull()
    flag = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")]
    return report(survivors(met.select("part", (F.col("fails") + F.when(copy, 16).otherwise(0)).alias("fails"), *flag)))


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit the five filters over the stored documents, by source."""
    return audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
