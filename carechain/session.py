"""Spark session settings and the shared folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# coalescing of shuffle partitions and skew-join splitting), and Arrow for the
# few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "carechain", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a directory already given to the
    SparkContext).  When neither is set, a local session gets a fresh
    temporary folder; a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="carechain-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, the same for every session; else the session's own."""
    root = checkpoint_root(spark)
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or root).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/carechain/{label}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the shared folder and continue from it.

    Used between the rounds of iterative jobs: the lineage stays short and a
    lost executor costs at most the current round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def at_once(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that don't need each other side by side, up to four at a time; what they return, in order.

    Short jobs leave most cores idle, so one after the other they take far longer.
    """
    with ThreadPoolExecutor(4) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in started]
