import os
import time

from studypay.session import checkpoint_root, fresh_dir, materialize, run_concurrently


def test_checkpoint_folder_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert os.path.isdir(root.replace("file:", ""))
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_materialize_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    m = materialize(df)
    assert sorted(r[0] for r in m.collect()) == list(range(0, 20, 2))
    assert m._jdf.queryExecution().optimizedPlan().toString().count("Range") == 0


def test_concurrent_tasks_keep_their_order():
    def task(i):
        return lambda: (time.sleep(0.05 * (3 - i)), i)[1]

    assert run_concurrently([task(i) for i in range(3)]) == [0, 1, 2]
