"""Join texts whose shingle sets have a Jaccard similarity of 3/4 or more, with PartEnum signatures.

Two sets that similar differ in at most a seventh of their summed sizes. The
hash domain is cut into partitions, a fixed number for each band of set sizes,
and each partition that holds any of a set's shingles gives one signature: the
hash of the shingles in it. Every difference spoils one partition at most, so
similar sets of one band agree on all signatures but a known number; that number
is the filter for candidates. A set near the edge of its band also gets the
signatures of the next band.

Signatures that many sets share (common passages, large groups of near copies)
are put aside, and the filter allows for them. Sets may also be similar through
common signatures alone, since all others may hold words of their own. For sets with
enough common signatures for that, each of these signatures has a leader, the same
one for as many as possible, and every set meets the leaders of its signatures first.
Those similar to a leader are linked through it. All others meet every set with the
same leader, many at a time in one task, which returns only the links that join
what was apart. So no cap drops a link, and the pairs of a large group are not stored.

Sets are known by a 64-bit hash of their content, so equal sets are one node
from the start and exact copies are never compared. Every candidate is verified
on its shingles.

Null texts and texts without words have no shingles and stay alone, as do rows
whose id is null. Repeated rows share a component;
rows that share an id but not the text are told apart by a hash of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypay.llm.batches import packed_texts, read_table, unpack_text
from studypay.llm.shingles import mix, shingle_sets
from studypay.operators.components import connected_components
from studypay.session import materialize

#: Shingles per partition for the largest set of a band.
FILL = 2.0
#: A signature of more sets than this is common.
COMMON = 16
#: Rows of a batch whose arrays are built together.
ROWS = 500
#: Bands above this hold single shingles instead of partitions.
SINGLES = 64
#: Shingles of the sets that one task compares with as many others.
SHINGLES = 200_000
#: Partners that one task compares with one set.
CHUNK = 256

MEMBERS = np.dtype([("node", "<u8"), ("size", "<u4"), ("parts", "<u4"), ("band", "u1"), ("count", "<u4")])


def set_node(shingles: np.ndarray) -> int:
    """A hash of a whole set, as a signed 64-bit integer."""
    both = mix(shingles).sum(dtype=np.uint64) ^ mix(np.array([len(shingles)], np.uint64))[0]
    return int(mix(np.array([both]))[0].astype(np.int64))


def signatures(shingles: np.ndarray):
    """(band, hashes) for each band that a set takes part in.

    A set whose partitions are too few to promise an agreement, however its
    partner looks, adds single shingles: two such sets share one of their first.
    """
    size = len(shingles)
    sure = True
    for band in sorted({size.bit_length(), (size * 4 // 3).bit_length()}):
        count = np.uint64(max(1, int((1 << band) / FILL)))
        part = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        yield band, mix(np.add.reduceat(mix(shingles), first) + np.uint64(band))
        sure &= len(first) > size // 3
    if not sure:
        yield SINGLES, mix(shingles[: size - (3 * size + 3) // 4 + 1] + np.uint64(SINGLES))


def content(text_col: str):
    """A hash of a text, to tell rows with the same id apart."""
    return F.xxhash64(F.col(text_col).cast("string"))


def set_nodes(docs: DataFrame) -> DataFrame:
    """Every row's id and ``content`` with the size and the node of its shingle set.

    The node is null where the set is empty.
    """

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                sizes, nodes = zip(*((len(s), set_node(s) if len(s) else None) for s in shingle_sets(part.column("text"))))
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "content": part.column("content"),
                    "size": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()),
                })

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, content long, size long, node long")


def packed_signatures(docs: DataFrame, buckets: int) -> DataFrame:
    """Each bucket's share of the signatures of a batch of documents.

    Signatures travel as packed arrays: 4 bytes each beside the bucket, since a
    rare false agreement only costs a comparison. A set met again in the same
    task is not packed again.
    """

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                hashes, members = [], []
                for shingles in shingle_sets(part.column("text")):
                    node = set_node(shingles) if len(shingles) else None
                    if node is not None and node not in seen:
                        seen.add(node)
                        for band, found in signatures(shingles):
                            members.append((node % 2**64, len(shingles), len(found), band, 0))
                            hashes.append(found)
                if len(seen) > 2_000_000:
                    seen.clear()
                if not members:
                    continue
                table = np.array(members, MEMBERS)
                owner = np.repeat(np.arange(len(table)), list(map(len, hashes)))
                every = np.concatenate(hashes)
                bucket = (every >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                owner, every, bucket = owner[order], every[order].astype("<u4"), bucket[order]
                cuts = np.append(np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])), len(bucket))
                packed = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    own, count = np.unique(owner[a:b], return_counts=True)
                    rows = table[own]
                    rows["count"] = count
                    packed.append((int(bucket[a]), rows.tobytes(), every[a:b].tobytes()))
                numbers, held, parts = zip(*packed)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(numbers, pa.int32()), "members": pa.array(held, pa.binary()), "hashes": pa.array(parts, pa.binary()),
                })

    return docs.select("text").mapInArrow(run, "bucket int, members binary, hashes binary")


AGREED = "signature long, band int, a long, b long, size_a int, size_b int, parts_a int, parts_b int, agreed int"


def agreements(table: pa.Table) -> pa.Table:
    """Within one bucket: pairs of sets with the number of rare signatures they share, and members of common ones."""
    members = np.concatenate([np.frombuffer(m, MEMBERS) for m in table["members"].to_pylist()])
    owner = np.repeat(np.arange(len(members)), members["count"])
    hashes = np.concatenate([np.frombuffer(h, "<u4") for h in table["hashes"].to_pylist()])
    key = hashes.astype(np.uint64) << np.uint64(8) | members["band"][owner].astype(np.uint64)
    order = np.lexsort((members["node"][owner], key))
    key, owner = key[order], owner[order]
    node = members["node"][owner]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])  # a set may come from several tasks
    key, owner = key[new], owner[new]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    count = np.diff(np.append(first, len(key)))
    lefts, rights = [], []
    for n in range(2, COMMON + 1):
        at = first[count == n]
        i, j = np.triu_indices(n, 1)
        lefts.append((at[:, None] + i).ravel())
        rights.append((at[:, None] + j).ravel())
    left, right = owner[np.concatenate(lefts)], owner[np.concatenate(rights)]
    a, b = members[left], members[right]
    near = 4 * np.minimum(a["size"], b["size"]).astype(np.int64) >= 3 * np.maximum(a["size"], b["size"]).astype(np.int64)
    a, b = a[near], b[near]
    pair = np.zeros(len(a), [("a", "<i8"), ("b", "<i8"), ("band", "u1")])
    pair["a"], pair["b"], pair["band"] = a["node"].view("<i8") if a["node"].flags.contiguous else a["node"].astype("<i8"), b["node"].astype("<i8"), a["band"]
    _, at, agreed = np.unique(pair, return_index=True, return_counts=True)
    common = np.repeat(count > COMMON, count)
    rows, bucket = members[owner[common]], np.int64(table["bucket"][0].as_py())
    none = np.zeros(len(rows), np.int32)
    columns = {
        "signature": (np.full(len(at), -1), (key[common] >> np.uint64(8)).astype(np.int64) | bucket << 32),
        "band": (pair["band"][at], rows["band"]), "a": (pair["a"][at], rows["node"].astype("<i8")),
        "b": (pair["b"][at], none), "size_a": (a["size"][at], rows["size"]), "size_b": (b["size"][at], none),
        "parts_a": (a["parts"][at], rows["parts"]), "parts_b": (b["parts"][at], none), "agreed": (agreed, none),
    }
    wide = {"signature", "a", "b"}
    return pa.table({
        c: pa.array(np.concatenate([x.astype(np.int64) for x in v]), pa.int64()).cast(pa.int64() if c in wide else pa.int32())
        for c, v in columns.items()
    })


def needed(sizes, parts):
    """Signatures on which two sets of these sizes must agree."""
    return parts - F.floor(sizes / 7)


def packed_sets(rows: pa.RecordBatch | pa.Table):
    """The shingle sets of packed texts (``data`` and ``size``)."""
    texts = map(unpack_text, rows.column("data").to_pylist(), rows.column("size").to_pylist())
    return shingle_sets(pa.array(list(texts), pa.large_binary()).cast(pa.large_string()))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) whose shingle sets are similar; ``texts`` has one packed text for each node.

    A set with many partners is copied to several tasks, each with some of them.
    """
    chunks = pairs.groupBy("a").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    pairs = materialize(pairs.join(chunks, "a").withColumn("chunk", F.pmod(F.xxhash64("b"), "chunks")))
    own = pairs.select("a", "chunk", F.lit(None).cast("long").alias("b"), F.col("a").alias("node")).distinct()
    rows = own.union(pairs.select("a", "chunk", "b", F.col("b").alias("node"))).join(texts, "node").drop("node")

    def compare(batches):
        last, own = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                found = []
                keys = zip(*(part.column(c).to_pylist() for c in ("a", "chunk", "b")))
                for (a, chunk, b), shingles in zip(keys, packed_sets(part), strict=True):
                    if b is None:
                        last, own = (a, chunk), shingles
                    elif last == (a, chunk):
                        both = len(np.intersect1d(own, shingles, assume_unique=True))
                        if 4 * both >= 3 * (len(own) + len(shingles) - both):
                            found.append((a, b))
                if found:
                    yield pa.RecordBatch.from_pydict(dict(zip("ab", map(list, zip(*found)))))

    dealt = rows.repartition("a", "chunk").sortWithinPartitions("a", "chunk", F.col("b").asc_nulls_first())
    return materialize(dealt.mapInArrow(compare, "a long, b long"))


def joining_links(table: pa.Table) -> pa.Table:
    """Similar pairs (``a``, ``b``) among some sets, as few as join all that are similar. Sets marked ``near`` are joined already."""
    sets = [s for start in range(0, table.num_rows, ROWS) for s in packed_sets(table.slice(start, ROWS))]
    sizes = np.array(list(map(len, sets)))
    order = np.argsort(sizes, kind="stable")
    sizes, node = sizes[order], table["a"].to_numpy()[order]
    shingle = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    held = np.zeros(shingle.max() + 1, np.int32)
    label = np.where(table["near"].to_numpy()[order], -1, np.arange(len(order)))
    found = []
    for i, size in enumerate(sizes):
        last = np.searchsorted(sizes, size * 4 // 3, side="right")  # larger sets are not similar
        others = label[i + 1 : last]
        if (others == label[i]).all():
            continue
        own = shingle[starts[i] : ends[i]]
        held[own] = 1
        both = np.add.reduceat(held[shingle[ends[i] : ends[last - 1]]], starts[i + 1 : last] - ends[i])
        held[own] = 0
        similar = np.flatnonzero((4 * both >= 3 * (size + sizes[i + 1 : last] - both)) & (others != label[i]))
        joined, at = np.unique(others[similar], return_index=True)
        found += [(node[i], node[i + 1 + j]) for j in similar[at]]
        label[np.isin(label, joined)] = label[i]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def led_links(led: DataFrame, links: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between sets with the same leader (``leader``, ``a``, ``shingles``), for those that ``links`` do not join to it.

    The sets of a leader are dealt into parts of bounded size. Each part of sets
    apart from it meets every other part in a task of its own; parts of sets
    similar to it need not meet each other.
    """
    near = links.select(F.col("a").alias("leader"), F.col("b").alias("a"), F.lit(True).alias("near"))
    led = led.join(near, ["leader", "a"], "left").withColumn("near", F.coalesce("near", F.col("leader") == F.col("a")))
    parts = lambda which: F.ceil(F.sum(F.when(which, F.col("shingles"))) / SHINGLES)
    dealt = led.groupBy("leader").agg(parts(~F.col("near")).alias("far_parts"), parts(F.col("near")).alias("near_parts"))
    led = led.join(dealt.where("far_parts > 0"), "leader")
    part = F.when(F.col("near"), F.col("far_parts") + F.pmod(F.xxhash64("a"), "near_parts")).otherwise(F.pmod(F.xxhash64("a"), "far_parts"))
    met = F.col("far_parts") + F.when(F.col("near"), 0).otherwise(F.col("near_parts"))
    rows = led.withColumn("part", part).withColumn("met", met).join(texts.withColumnRenamed("node", "a"), "a")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("met") - 1))).where("other != part")
    rows = rows.select("leader", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "a", "near", "size", "data")
    return rows.groupBy("leader", "one", "two").applyInArrow(joining_links, "a long, b long")


def row_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id``, ``content`` and ``size`` with the ``first`` row (id, content) reachable over links.

    ``first`` is null for rows without an id or without shingles.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), content(text_col).alias("content"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = materialize(set_nodes(docs))
    packed = packed_signatures(docs, buckets)
    met = materialize(packed.groupBy("bucket").applyInArrow(agreements, AGREED))

    common = met.where("signature >= 0").select("signature", "band", "a", "size_a", "parts_a")
    counts = materialize(common.groupBy("a", "band").agg(F.count("*").alias("common"), F.first("size_a").alias("size"), F.first("parts_a").alias("parts")))
    pairs = met.where("signature < 0").groupBy("a", "b", "band").agg(
        F.sum("agreed").alias("agreed"), *[F.first(c).alias(c) for c in ("size_a", "size_b", "parts_a", "parts_b")]
    )
    for side in ("a", "b"):
        own = counts.select(F.col("a").alias(side), "band", F.col("common").alias(f"common_{side}"))
        pairs = pairs.join(own, [side, "band"], "left")
    allowed = F.least(F.coalesce("common_a", F.lit(0)), F.coalesce("common_b", F.lit(0)))
    enough = F.col("agreed") + allowed >= needed(F.col("size_a") + F.col("size_b"), F.greatest("parts_a", "parts_b"))
    pairs = pairs.where(enough | (F.col("band") == SINGLES)).select("a", "b")

    # A link that rests on common signatures alone needs a larger set with so many of them (``sure``) and a smaller
    # one with nearly as many. The set with the most common signatures leads each signature.
    single = F.col("band") == SINGLES
    many = counts.select(
        "a", "band", "common", (single | (F.col("common") >= F.col("parts") - F.floor(F.col("size") / 3))).alias("some"),
        (single | (F.col("common") >= F.col("parts") - F.floor(F.col("size") * 2 / 7))).alias("sure"),
    )
    hidden = common.join(many.where("some").drop("some"), ["a", "band"])
    leaders = hidden.groupBy("signature", "band").agg(F.min(F.struct(-F.col("common"), "a")).alias("least"), F.max("sure").alias("any"))
    leaders = leaders.where("any").select("signature", "band", F.col("least.a").alias("leader"))
    led = hidden.join(leaders, ["signature", "band"]).select("leader", "a", F.col("size_a").alias("shingles"))
    led = materialize(led.distinct())
    stars = led.where("a != leader").select(F.col("leader").alias("a"), F.col("a").alias("b"))
    pairs = materialize(pairs.union(stars).distinct())

    named = nodes.where("node is not null and id is not null")
    chosen = materialize(named.groupBy("node").agg(F.min(F.struct("id", "content")).alias("row")))
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    packed = packed_texts(docs.select(F.struct("id", "content").alias("row"), "text"), "row").withColumnRenamed("id", "row")
    texts = packed.join(chosen.join(wanted, "node"), "row").dropDuplicates(["row"])  # dealt by row already
    texts = materialize(texts.select("node", "size", "data"))
    links = verified(pairs, texts)
    groups = materialize(connected_components(links.union(led_links(led, links, texts))))

    grouped = chosen.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("row").alias("first"))
    labels = grouped.join(least, "component").select("node", "first")
    first = F.when(F.col("id").isNotNull(), F.col("first")).alias("first")
    return nodes.join(labels, "node", "left").select("id", "content", "size", first)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``n_shingles`` and ``component_id``: the smallest id reachable over links, its own included."""
    return row_groups(docs, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("first.id", "id").alias("component_id")
    )


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_groups(read_table(spark, root, "documents"))
