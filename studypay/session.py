"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job in this package assumes: AQE re-plans joins at run time
#: (broadcast only after measuring a side, skew splitting for hot keys),
#: timestamps render in UTC, and streaming state lives in RocksDB (on local
#: disk, checkpointed to the shared folder) instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "studypay") -> SparkSession:
    """Create (or reuse) a local session with the recommended settings.

    Meant for tests and single-machine runs. On a cluster, build the session
    with the cluster's own settings and pass it to the jobs.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting names storage every executor can reach, and all
    intermediate tables, stream checkpoints and default job outputs go below
    it. Only when the setting is absent and the master is local does this
    create a private folder, so single-machine runs and tests still work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            # The context's folder is a random child of the configured one.
            root = os.path.dirname(sc_dir.rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="studypay-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/studypay/{purpose}/{uuid.uuid4().hex}"


def materialize(df):
    """Checkpoint a DataFrame into the shared checkpoint folder and return it.

    Cuts the lineage, so later stages read the stored rows instead of
    recomputing them, and a lost executor costs a re-read, not a recompute.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks, max_workers: int = 8):
    """Run independent Spark actions from several threads and return their results in order.

    Small jobs (checkpointing dimensions, writing small tables) then share the
    cluster instead of waiting for one another. Exceptions propagate.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
