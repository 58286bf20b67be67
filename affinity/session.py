"""Session construction and the shared work folder.

Intermediate tables, streaming checkpoints and sink outputs of the named queries
live under the folder the cluster names in ``spark.checkpoint.dir``: a shared
file system path that every executor can reach. It is read from the session;
only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session key recording the work folder chosen for a local session.
WORK_DIR_KEY = "affinity.work.dir"

# Largest number of rows a computed side table may have to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(app_name: str = "affinity", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and a RocksDB state store."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (a launch-time setting). A local-mode
    session without it gets a fresh temporary folder, recorded in the session
    under ``affinity.work.dir`` so later calls agree; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(WORK_DIR_KEY, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="affinity-work-")
        spark.conf.set(WORK_DIR_KEY, path)
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(path.rstrip("/") + "/rdd")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the work folder; returns the table as written."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used between the levels of iterative algorithms so that a lost executor
    recomputes from the last level, not from the input.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_enough_to_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows. This computes it: persist it before."""
    return df.count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df``, persisted, and marked for broadcast when its row count is proven small.

    The count fills the cache that the join then reads, so ``df`` is computed once.
    Beyond the bound the frame is returned unmarked, so the join planner falls
    back to a shuffle join (with adaptive skew splitting).
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(kept) if small_enough_to_broadcast(kept, max_rows) else kept
