"""Remove passages that an earlier document already holds, exact to the byte.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. Strings are compared on the input, never across
documents, and a document's repeats of its own text stay.

Suffixes are sampled: every string of that length is filed under the smallest
hash of the 24-byte pieces in it, and neighbouring strings filed alike form a
run, some 7 for 100 bytes. Each batch of documents gives sorted arrays of its
runs; in every bucket of hashes each batch is scanned against a family of arrays
whose sizes grow geometrically, which tells for every run whether an earlier
document holds it, and then joins them. A run that an earlier document holds
in full is removed in full. Where only the filing hash is shared, the match may
be partial; the strings of such runs are looked up one by one in the same way.

A text common to many documents of one batch is sent on once per batch, so no
bucket fills up with it. Null and empty texts have nothing to remove. Rows with a
null id come after all others; rows that share an id do not count as earlier
than each other.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.llm.batches import packed_texts, read_table, unpack_text
from studypay.llm.shingles import mix, powers, text_bytes
from studypay.session import materialize

LENGTH, PIECE = 50, 24
#: Bytes of text whose arrays are built together (one document may be longer).
SLICE = 2_000_000
#: What is known of a run or string: passed on to its bucket, held by an earlier document, or perhaps in part.
SENT, EARLIER, PARTLY, STRING = 0, 1, 2, 3
LAST = np.iinfo(np.int64).max
PACKED = "place int, kind int, docs binary, keys binary"
_rng = np.random.Generator(np.random.PCG64(9))
VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)


class Batch:
    """The runs of a few documents and the hash of any part of their text."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.power, self.inverse = powers(max(16, int(len(data)).bit_length()))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUE[data] * self.power[: len(data)], out=self.total[1:])
        self.owner = self.low = self.high = np.zeros(0, np.int64)
        self.keys = np.zeros(0, np.uint64)
        if len(data) < LENGTH:
            return
        least = mix((self.total[PIECE:] - self.total[:-PIECE]) * self.inverse[: len(data) - PIECE + 1])
        span, width = 1, LENGTH - PIECE + 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[: len(data) - LENGTH + 1], least[width - span :])
        valid = np.zeros(len(data) + 1, np.int8)
        long = np.diff(starts) >= LENGTH
        np.add.at(valid, starts[:-1][long], 1)
        np.add.at(valid, starts[1:][long] - LENGTH + 1, -1)
        at = np.flatnonzero(np.cumsum(valid)[: len(least)])
        if not len(at):
            return
        least = least[at]
        new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)]))
        self.low, self.high = at[new], at[np.append(new[1:], len(at)) - 1]
        self.owner = np.searchsorted(starts, self.low, side="right") - 1
        whole = self.hashes(self.low, self.high + LENGTH) >> np.uint64(32)
        self.keys = mix(least[new]) & np.uint64(0xFFFFFFFF00000000) | whole

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each part of the text; equal parts of equal length have equal hashes."""
        return mix((self.total[end] - self.total[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64))

    def strings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and run of every string in the given runs."""
        count = self.high[runs] - self.low[runs] + 1
        run = np.repeat(runs, count)
        return self.low[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count), run


def packed(kind: int, place: np.ndarray, docs: np.ndarray, keys: np.ndarray) -> list[tuple]:
    """Rows of (place, kind, documents with counts, keys), one for each place."""
    order = np.lexsort((docs, place))
    place, docs, keys = place[order], docs[order], keys[order]
    cuts = np.append(np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])), len(place)) if len(place) else [0]
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        own, count = np.unique(docs[a:b], return_counts=True)
        steps = np.diff(own, prepend=0)  # ids of one batch are often close together
        rows.append((int(place[a]), kind, zlib.compress(np.concatenate([steps, count]).astype("<i8").tobytes(), 1), keys[a:b].tobytes()))
    return rows


def unpacked(table: pa.Table, kinds: tuple[int, ...]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(kind, document of each key, keys) for the packed rows of the given kinds."""
    found = []
    for kind, docs, keys in zip(*(table[c].to_pylist() for c in ("kind", "docs", "keys"))):
        if kind in kinds:
            steps, count = np.frombuffer(zlib.decompress(docs), "<i8").reshape(2, -1)
            found.append((kind, np.repeat(np.cumsum(steps), count), np.frombuffer(keys, "<u8")))
    return found


def to_table(rows: list[tuple]) -> pa.Table:
    kinds = {"place": pa.int32(), "kind": pa.int32(), "docs": pa.binary(), "keys": pa.binary()}
    return pa.table({c: pa.array([r[i] for r in rows], t) for i, (c, t) in enumerate(kinds.items())})


def place_of(docs: np.ndarray, places: int) -> np.ndarray:
    """The group of a document's id."""
    return (mix(docs.astype(np.uint64)) % np.uint64(places)).astype(np.int64)


def first_holders(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the smallest document of each."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    return keys[first], docs[first]


class Family:
    """Sorted arrays of keys with the first document of each, no key in two of them.

    Every new batch is scanned against each array. Whoever meets an earlier holder of
    its key has lost it for good and is noted; the keys that no array holds become an
    array of their own. Arrays of similar size are merged, so their number grows with
    the logarithm of the keys.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.later: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, docs: np.ndarray) -> None:
        """Take in sorted distinct keys and a document that holds each."""
        for known, first in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            met = known[at] == keys
            at, own = at[met], docs[met]
            other = first[at]
            differ = own != other
            self.later.append((np.maximum(own, other)[differ], keys[met][differ]))
            first[at] = np.minimum(own, other)
            keys, docs = keys[~met], docs[~met]
        if not len(keys):
            return
        level = (keys, docs.copy())
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self.merged(self.levels.pop(), level)
        self.levels.append(level)

    @staticmethod
    def merged(one, other):
        keys, docs = np.concatenate([one[0], other[0]]), np.concatenate([one[1], other[1]])
        order = np.argsort(keys, kind="stable")  # two sorted runs: a single merge
        return keys[order], docs[order]

    def holders(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in order, with the first document of each."""
        whole = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for level in reversed(self.levels):
            whole = self.merged(whole, level)
        return whole


def sent(keys: np.ndarray, docs: np.ndarray, kind: int, buckets: int, places: int) -> list[tuple]:
    """Packed rows of one batch: first holders go to their bucket; the others already have their answer."""
    if not len(keys):
        return []
    known, first = first_holders(keys, docs)
    later = first[np.searchsorted(known, keys)] < docs
    own = np.unique(np.rec.fromarrays([docs[later], keys[later]], names="doc,key")) if later.any() else None
    rows = packed(SENT, ((known >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), first, known)
    if own is not None:
        # Answers travel with a bucket's rows and pass through it.
        at = place_of(own["doc"], places)
        rows += [(p % buckets, kind, d, k) for p, _, d, k in packed(kind, at, own["doc"], own["key"])]
    return rows


def answers(kind: int, places: int):
    """A function on one bucket: which keys an earlier document holds, by group of documents."""

    def run(table: pa.Table) -> pa.Table:
        family, rows = Family(), []
        for _, docs, keys in unpacked(table, (SENT,)):
            family.add(*first_holders(keys, docs))
        found = {kind: family.later + [(docs, keys) for _, docs, keys in unpacked(table, (kind,))]}
        if kind == EARLIER:
            keys, docs = family.holders()
            seed = keys >> np.uint64(32)
            same = np.concatenate([[False], seed[1:] == seed[:-1], [False]])
            partly = same[1:] | same[:-1] if len(keys) else np.zeros(0, bool)
            found[PARTLY] = [(docs[partly], keys[partly])]
        for state, parts in found.items():
            if parts:
                docs, keys = (np.concatenate(p) for p in zip(*parts))
                rows += packed(state, place_of(docs, places), docs, keys)
        return to_table(rows)

    return run


def batches_of(table: pa.Table):
    """Ids, texts' bytes and starts for a few documents at a time."""
    sizes = table["size"].to_numpy()
    start = 0
    while start < table.num_rows:
        stop = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), SLICE, side="right")))
        part = table.slice(start, stop - start)
        raw = list(map(unpack_text, part["data"].to_pylist(), sizes[start:stop].tolist()))
        yield part, np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum(sizes[start:stop])])
        start = stop


def by_document(table: pa.Table, kinds: tuple[int, ...]) -> dict[int, dict[int, np.ndarray]]:
    """Keys of each kind for each document."""
    out: dict[int, dict[int, np.ndarray]] = {}
    for kind in kinds:
        found = unpacked(table, (kind,))
        if not found:
            continue
        docs, keys = np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])
        order = np.argsort(docs, kind="stable")
        docs, keys = docs[order], keys[order]
        own, first = np.unique(docs, return_index=True)
        for doc, held in zip(own.tolist(), np.split(keys, first[1:])):
            out.setdefault(doc, {})[kind] = held
    return out


def runs_by_document(batch: Batch, n: int) -> np.ndarray:
    """Where each document's runs start."""
    return np.searchsorted(batch.owner, np.arange(n + 1))


def spans(begin: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching intervals joined."""
    order = np.argsort(begin, kind="stable")
    begin, furthest = begin[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], begin[1:] > furthest[:-1]]))
    return list(zip(begin[new].tolist(), furthest[np.append(new[1:], len(begin)) - 1].tolist()))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Every row's id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    With ``keep_text`` the remaining bytes come along as ``kept``; a cut may fall
    inside a character, so they are binary.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    buckets = places = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("id").cast("long"), F.lit(int(LAST)))

    def first_pass(batches):
        for whole in batches:
            sizes = np.cumsum(np.diff(text_bytes(whole.column("text"))[1]))
            start = 0
            while start < whole.num_rows:
                past = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, past + SLICE, side="right")))
                part = whole.slice(start, stop - start)
                batch = Batch(*text_bytes(part.column("text")))
                ids = part.column("order").to_numpy()
                rows = sent(batch.keys, ids[batch.owner], EARLIER, buckets, places)
                yield from to_table(rows).to_batches()
                start = stop

    runs = docs.select(order.alias("order"), "text").mapInArrow(first_pass, PACKED)
    known = materialize(runs.groupBy("place").applyInArrow(answers(EARLIER, places), PACKED))

    stored = packed_texts(docs).withColumn("order", order)
    slot = F.pandas_udf(lambda ids: pd.Series(place_of(ids.to_numpy(), places)), "int")
    stored = stored.withColumn("place", slot("order"))

    def single_strings(texts: pa.Table, found: pa.Table) -> pa.Table:
        rows, asked = [], by_document(found, (PARTLY,))
        held = np.array([o in asked for o in texts["order"].to_pylist()], bool)
        for part, data, starts in batches_of(texts.filter(pa.array(held))):
            batch, ids = Batch(data, starts), part["order"].to_numpy()
            cuts = runs_by_document(batch, len(ids))
            chosen = [
                a + np.flatnonzero(np.isin(batch.keys[a:b], asked[i][PARTLY])) for i, a, b in zip(ids.tolist(), cuts[:-1], cuts[1:])
            ]
            at, run = batch.strings(np.concatenate(chosen))
            rows += sent(batch.hashes(at, at + LENGTH), ids[batch.owner[run]], STRING, buckets, places)
        return to_table(rows)

    partly = known.where(F.col("kind") == PARTLY)
    strings = stored.groupBy("place").cogroup(partly.groupBy("place")).applyInArrow(single_strings, PACKED)
    exact = materialize(strings.groupBy("place").applyInArrow(answers(STRING, places), PACKED))
    columns = f"{id_col} {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * keep_text

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        rows, answered = [], by_document(found, (EARLIER, PARTLY, STRING))
        none = np.zeros(0, np.uint64)
        for part, data, starts in batches_of(texts):
            batch = Batch(data, starts)
            bounds = runs_by_document(batch, part.num_rows)
            for i, (row_id, order) in enumerate(zip(part["id"].to_pylist(), part["order"].to_pylist())):
                first, last = int(starts[i]), int(starts[i + 1])
                mine, gone = answered.get(order), []
                if mine:
                    keys = batch.keys[bounds[i] : bounds[i + 1]]
                    whole = bounds[i] + np.flatnonzero(np.isin(keys, mine.get(EARLIER, none)))
                    begin, end = batch.low[whole], batch.high[whole] + LENGTH
                    if STRING in mine:
                        at, _ = batch.strings(bounds[i] + np.flatnonzero(np.isin(keys, mine.get(PARTLY, none))))
                        at = at[np.isin(batch.hashes(at, at + LENGTH), mine[STRING])]
                        begin, end = np.concatenate([begin, at]), np.concatenate([end, at + LENGTH])
                    gone = spans(begin, end) if len(begin) else []
                edges = [first, *(x for span in gone for x in span), last]
                kept = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
                rows.append((row_id, last - first, last - first - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept)[: len(names)])
        kinds = [texts.schema.field("id").type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.table({n: pa.array([r[i] for r in rows], kinds[i]) for i, n in enumerate(names)})

    told = known.union(exact)
    return stored.groupBy("place").cogroup(told.groupBy("place")).applyInArrow(cut, columns + ", kept binary" * keep_text)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the 50-byte strings of earlier documents."""
    return remove_repeats(read_table(spark, root, "documents"))
