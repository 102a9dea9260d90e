"""Session settings and the shared work folder.

Jobs that must fix an intermediate result (range bounds that are sampled,
labels of an iterative algorithm) cut lineage with a reliable
``DataFrame.checkpoint``, which writes to the cluster's checkpoint folder
(``spark.checkpoint.dir``). Jobs that write tables as a side product use a
fresh folder under the same shared location. A folder is chosen here only
when the session names none and runs in local mode, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "starlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and shuffle partitions sized for the cores."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a fresh local one only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="starlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Unlike ``cache``, a reliable checkpoint survives the loss of an executor,
    so every later use sees exactly the same rows in the same partitions.
    The rows are persisted while the checkpoint is written, because writing
    it is a second job that would otherwise compute them again.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def run_together(spark: SparkSession, *jobs: Callable) -> list:
    """The results of ``jobs`` that don't need each other, run at the same time.

    Small jobs leave most of a cluster idle, so a load waits for the longest of them and not for their sum.
    All have ended when this returns or raises what one of them raised.
    """
    as_here = inheritable_thread_target(spark)  # keeps the caller's job group, so that cancelling it ends these jobs too
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(as_here(job)) for job in jobs]
    return [job.result() for job in running]


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder beside the checkpoints, for tables a job writes as a side product."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"{label}-{uuid.uuid4().hex}")


