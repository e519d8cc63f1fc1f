import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from studypay.operators import assign_keys, dense_rank_within, running_count


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(2000):
        # One hot group holding most rows, some null groups, some null orders.
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        o = None if rnd.random() < 0.02 else rnd.randint(-50, 5000) + rnd.random()
        data.append((i, g, o, rnd.randint(0, 3)))
    return spark.createDataFrame(data, "id long, g string, o double, w int")


@pytest.mark.parametrize("buckets,per_bucket", [(1, 200_000), (3, 100), (16, 100)])
def test_global_numbering_matches_window(spark, rows, buckets, per_bucket):
    got = assign_keys(rows, "k", "o", tiebreak=["id"], buckets=buckets, rows_per_bucket=per_bucket)
    want = rows.withColumn("k2", F.row_number().over(Window.orderBy(F.col("o").asc_nulls_first(), "id")))
    bad = got.join(want, "id").where(F.col("k") != F.col("k2")).count()
    assert bad == 0 and got.count() == rows.count()


@pytest.mark.parametrize("per_bucket", [1, 50, 10_000])
def test_grouped_running_sum_matches_window(spark, rows, per_bucket):
    got = running_count(rows, "o", by=["g"], tiebreak=["id"], weight=F.col("w"), out="s", buckets=8,
                        rows_per_bucket=per_bucket)
    w = Window.partitionBy("g").orderBy(F.col("o").asc_nulls_first(), "id").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.withColumn("s2", F.sum("w").over(w))
    assert got.join(want, "id").where(F.col("s") != F.col("s2")).count() == 0


def test_dense_rank_within_matches_window(spark, rows):
    r = rows.withColumn("v", F.round("o", -2))
    got = dense_rank_within(r, ["g"], "v", "dr", buckets=4, rows_per_bucket=3)
    want = r.withColumn("dr2", F.when(F.col("v").isNotNull(), F.dense_rank().over(Window.partitionBy("g").orderBy(
        F.col("v").asc_nulls_last()))))
    assert got.join(want, "id").where(~F.col("dr").eqNullSafe(F.col("dr2"))).count() == 0


def test_clustered_hot_group_is_cut_into_even_ranges(spark):
    from studypay.operators import BUCKET, range_buckets

    rng = random.Random(11)
    # Nine in ten values of the hot group lie within a millionth of its span.
    values = [("hot", rng.random() if rng.random() < 0.9 else rng.uniform(0, 1e6)) for _ in range(20_000)]
    df = spark.createDataFrame([*values, ("hot", None), ("hot", float("nan")), ("cold", 5.0), (None, 1.0)], "g string, o double")
    cut = range_buckets(df, "o", by=["g"], rows_per_bucket=1000)
    sizes = {r[BUCKET]: r["count"] for r in cut.where("g = 'hot'").groupBy(BUCKET).count().collect()}
    assert len(sizes) >= 20 and max(sizes.values()) < 1500
    ends = cut.where("g = 'hot' and o is not null").groupBy(BUCKET).agg(F.min("o").alias("low"), F.max("o").alias("high"))
    ends = [(r["low"], r["high"]) for r in ends.orderBy(BUCKET).collect()]
    assert all(a[1] < b[0] for a, b in zip(ends, ends[1:-1])), "ranges follow one another"


@pytest.mark.parametrize("per_bucket", [7, 200_000])
def test_medians_equal_sorted_ones(spark, rows, per_bucket):
    import statistics

    from studypay.operators import medians_within

    groups = {}
    for r in rows.where("o is not null").collect():
        groups.setdefault(r["g"], []).append(r["o"])
    got = {r["g"]: r["median"] for r in medians_within(rows, ["g"], "o", rows_per_bucket=per_bucket).collect()}
    assert got == pytest.approx({g: statistics.median(v) for g, v in groups.items()})
    assert medians_within(rows.where("o is null"), ["g"], "o").count() == 0
