"""Chains and trade-offs within groups, also when groups are cut into ranges."""

import random

import pytest
from pyspark.sql import functions as F

from studypay.operators.ranges import best_trade_offs, chain_by_gap


@pytest.mark.parametrize("rows_per_bucket", [4, 200_000])
def test_trade_offs_equal_brute_force(spark, rows_per_bucket):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", None, "b"] + ["hot"] * 5), float(rng.randint(0, 40)), float(rng.randint(0, 40))) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, grp string, cost double, pay double")
    kept = {r["id"] for r in best_trade_offs(df, ["grp"], "cost", "pay", rows_per_bucket).collect()}
    want = {
        i for i, g, c, p in rows
        if not any(g2 == g and c2 <= c and p2 >= p and (c2, p2) != (c, p) for _, g2, c2, p2 in rows)
    }
    assert kept == want and len(want) > 4


@pytest.mark.parametrize("rows_per_bucket", [5, 200_000])
def test_chains_equal_a_loop(spark, rows_per_bucket):
    rng = random.Random(8)
    rows = []
    for i in range(500):
        start = rng.randint(0, 3000)
        # A few long intervals outlive many later ones.
        rows.append((i, rng.choice(["a", None] + ["hot"] * 6), start, start + rng.choice([0, 1, 5, 5, 400])))
    df = spark.createDataFrame(rows, "id int, grp string, s int, e int")
    got = chain_by_gap(df, ["grp"], "s", "e", F.lit(3), "id", ["id"], rows_per_bucket)
    want, state = set(), {}
    for i, g, s, e in sorted(rows, key=lambda r: (r[2], r[0])):
        latest, first, place = state.get(g, (None, None, 0))
        if latest is None or s > latest + 3:
            first, place = i, 0
        state[g] = (e if latest is None else max(latest, e), first, place + 1)
        want.add((i, first, place + 1))
    assert {(r["id"], r["chain_first"], r["chain_position"]) for r in got.collect()} == want
