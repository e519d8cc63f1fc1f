"""Connected components of an undirected graph, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studypay.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge to another.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node it sees, so that long chains shrink by a factor each time
    and the number of rounds grows with the logarithm of their length. Rounds
    repeat until no edge changes, however many that takes. A hub's edges are
    only ever summed up (``min``) and joined, never gathered in one task.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    links = materialize(edges.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct())
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Larger neighbours of u move to the smallest node seen from u.
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Then u and its smaller neighbours move to the smallest of these.
        lowest = wide.groupBy("u").agg(F.min("v").alias("m"))
        down = wide.join(lowest, "u")
        small = down.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = materialize(small.union(lowest.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        same = after.count() == links.count() and not after.exceptAll(links).take(1)
        links = after
        if same:
            break
    tops = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops.select("node", "node"))
