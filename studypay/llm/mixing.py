"""Mix sources to target token weights by entropy balancing.

Every source gets a target number of words. Within a source, documents start at
a rate of one copy each, and the rates closest to that start (in the entropy of
rates between 0 and ``most_copies``) that meet the target are exponential tilts
of the document's size, with one multiplier per source. The multipliers are the
minimum of a convex dual, found by Newton steps; each step is one aggregation
over (source, size) counts. Rates are then rounded to whole copies: a hash of
the document decides, and a threshold per source, read off a histogram, moves
the total to the target.

All work is DataFrame expressions. A source may hold any share of the rows:
everything per source is a partially aggregated sum. Null is a source of its
own, ordered last; null and empty texts have size 0 and take part with 0 words;
repeated rows are treated alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypay.llm.batches import read_table
from studypay.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
BINS = 1 << 12
STEPS_PER_JOB, MAX_JOBS, TOLERANCE = 4, 25, 1e-7
#: Tables with one row per source are sent to all tasks up to this many sources, so that documents stay where they are.
FEW_SOURCES = 100_000


def number_in_order(df: DataFrame, order, name: str) -> DataFrame:
    """Number rows from 0 in a sorted table without a single-task window.

    Rows are numbered inside each sorted partition; the offsets joined back are
    one row per partition.
    """
    at = F.monotonically_increasing_id()
    rows = materialize(df.orderBy(order).withColumn("_at", at).withColumn("_part", F.shiftright("_at", 33)))
    parts = rows.groupBy("_part").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_part", before.alias("_before"))
    inside = F.col("_at") - F.shiftleft(F.col("_part"), 33)
    return rows.join(F.broadcast(parts), "_part").withColumn(name, inside + F.col("_before")).drop("_at", "_part", "_before")


def targets(sources: DataFrame, share: float, most_copies: int, weights=WEIGHTS) -> DataFrame:
    """Add each source's ``target``: ``share`` of all words by weight, at most ``most_copies`` times its size.

    What a full source cannot take is shared among the others again. Every round
    needs only two sums, so the level (words per unit of weight) is all that
    returns from the cluster.
    """
    ranked = number_in_order(sources, F.col("source").asc_nulls_last(), "rank")
    cycle = F.array(*[F.lit(w) for w in weights])
    ranked = materialize(ranked.withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int"))))
    most = F.col("source_size") * most_copies
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while total:
        full = most <= F.col("weight") * level
        held, open_weight = ranked.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        higher = (total * share - (held or 0)) / open_weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.withColumn("target", F.least(most.cast("double"), F.col("weight") * level)).drop("rank", "weight")


def newton_step(cells: DataFrame, state: DataFrame, most_copies: int) -> DataFrame:
    """One Newton step on every source's multiplier, kept inside the interval known to hold the root."""
    rate = most_copies / (1 + F.exp(-F.col("tilt") * F.col("x")))
    words = F.col("n") * F.col("size")
    sums = (
        cells.join(state, "sid")
        .groupBy("sid")
        .agg(
            *[F.first(c).alias(c) for c in ("tilt", "low", "high", "target")],
            F.sum(words * rate).alias("taken"),
            F.sum(words * F.col("x") * rate * (1 - rate / most_copies)).alias("slope"),
        )
    )
    short = F.col("taken") < F.col("target")
    low, high = F.when(short, F.col("tilt")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("tilt"))
    step = F.col("tilt") + (F.col("target") - F.col("taken")) / F.greatest("slope", F.lit(1e-300))
    # Outside the interval: halve it, or go twice as far where it is still open.
    middle = F.when(low.isNull(), high * 2 - 1).when(high.isNull(), low * 2 + 1).otherwise((low + high) / 2)
    inside = (step > F.coalesce(low, middle - 1)) & (step < F.coalesce(high, middle + 1))
    return sums.select(
        "sid", "target", low.alias("low"), high.alias("high"), F.when(inside, step).otherwise(middle).alias("tilt"),
        (F.abs(F.col("taken") - F.col("target")) / F.col("target")).alias("off"),
    )


def tilts(cells: DataFrame, sources: DataFrame, most_copies: int) -> DataFrame:
    """The multiplier of every source whose target lies below its limit."""
    reachable = (F.col("target") > 0) & (F.col("target") < F.col("source_size") * most_copies * (1 - 1e-9))
    none = F.lit(None).cast("double")
    state = sources.where(reachable).select(
        "sid", "target", none.alias("low"), none.alias("high"), F.lit(0.0).alias("tilt"), F.lit(1.0).alias("off")
    )
    for _ in range(MAX_JOBS):
        for _ in range(STEPS_PER_JOB):
            state = newton_step(cells, state, most_copies)
        state = materialize(state)
        if (state.agg(F.max("off")).first()[0] or 0.0) < TOLERANCE:
            break
    return state.select("sid", F.round("tilt", 9).alias("tilt"))


def thresholds(rated: DataFrame, near=lambda table: table) -> DataFrame:
    """Per source, the place in hash order up to which documents get one more copy.

    Two histograms of at most ``BINS`` bins each find the place: the bin where
    the running total passes the target, then the bins inside it. ``near`` is
    applied to the per-source table that documents are joined with.
    """
    running = Window.partitionBy("sid").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)

    def passed(bins: DataFrame, wanted: str) -> DataFrame:
        total = bins.withColumn("upto", F.sum("words").over(running)).where(F.col("upto") <= F.col(wanted))
        return total.groupBy("sid").agg(F.max("upto").alias("upto"), F.max("bin").alias("bin"))

    wanted = rated.groupBy("sid").agg((F.first("target") - F.sum(F.col("size") * F.col("whole"))).alias("wanted"))
    coarse = rated.groupBy("sid", F.shiftright("place", 12).alias("bin")).agg(F.sum("size").alias("words"))
    first = passed(coarse.join(wanted, "sid"), "wanted")
    first = materialize(
        wanted.join(first, "sid", "left").select(
            "sid",
            (F.col("wanted") - F.coalesce("upto", F.lit(0))).alias("left"),
            (F.coalesce(F.col("bin"), F.lit(-1)) + 1).alias("coarse"),
        )
    )
    inside = rated.join(near(first), "sid").where(F.shiftright("place", 12) == F.col("coarse"))
    fine = inside.groupBy("sid", F.col("place").alias("bin")).agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    # Half a document past the target is as near as half a document short of it.
    fine = fine.withColumn("left", F.col("left") + F.col("words") / 2)
    second = passed(fine, "left").select("sid", (F.col("bin") + 1).alias("fine"))
    place = F.coalesce("fine", F.shiftleft("coarse", 12))
    return first.join(second, "sid", "left").select("sid", place.alias("threshold"))


def plan_copies(
    docs: DataFrame,
    share: float = 1.5,
    most_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every row's id, ``size`` (words), ``source_size``, ``target`` of its source and ``copies`` (0 to ``most_copies``)."""
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    cells = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    per_source = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("rows"))
    sources = number_in_order(targets(per_source, share, most_copies), F.col("source").asc_nulls_last(), "sid")
    sources = materialize(sources.withColumn("scale", F.greatest(F.col("source_size") / F.col("rows"), F.lit(1.0))))
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    x = F.col("size") / F.col("scale")
    numbered = materialize(cells.alias("a").join(sources.alias("b"), same).select("sid", "size", "n", x.alias("x")))
    solved = materialize(sources.join(tilts(numbered, sources, most_copies), "sid", "left"))

    # A source may hold any share of the documents; beyond the bound, adaptive execution splits such a join.
    near = F.broadcast if solved.count() <= FEW_SOURCES else lambda table: table
    known = sized.alias("a").join(near(solved).alias("b"), same).drop(F.col("b.source"))
    rate = F.when(F.col("tilt").isNotNull(), most_copies / (1 + F.exp(-F.col("tilt") * x)))
    rate = F.coalesce(rate, F.when(F.col("target") > 0, F.lit(float(most_copies))).otherwise(F.lit(1.0)))
    span = BINS * BINS // 2
    luck = F.pmod(F.xxhash64("id", "size"), F.lit(span))
    whole = F.floor("rate")
    rated = materialize(
        known.withColumn("rate", rate)
        .withColumn("whole", whole)
        .withColumn("place", luck + span - F.floor((F.col("rate") - whole) * span))
        .select("id", "size", "source_size", "target", "sid", "whole", "place")
    )
    more = (F.col("place") < F.col("threshold")).cast("long")
    copies = F.least(F.col("whole") + more, F.lit(most_copies)).cast("int")
    return rated.join(near(thresholds(rated, near)), "sid").select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to 150% of their words: size, source size, source target and words taken of each."""
    plan = plan_copies(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
