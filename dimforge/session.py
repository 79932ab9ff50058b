"""Spark session defaults and the shared work folder.

Every operator in this package is a lazy ``DataFrame -> DataFrame`` function, so
nothing here is required to use them.  The helpers below only give jobs a sane
session (UTC, adaptive execution, skew-join splitting) and a place to write
intermediate tables that survives the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  All of them can be changed on a running
# session, so a session built elsewhere can be brought in line with
# ``apply_defaults``.
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.bucketing.coalesceBucketsInJoin.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    for key, value in RUNTIME_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app: str = "dimforge", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None
                  ) -> SparkSession:
    """Local or cluster session with the package defaults.

    ``master`` is left to the launcher when ``None`` (spark-submit sets it).
    ``shuffle_partitions`` is the initial shuffle width: on a local master it
    defaults to twice the cores; on a cluster Spark's own setting is kept
    (size it so a shuffle partition is ~100-200 MB at the largest stage) and
    adaptive execution coalesces small partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions is None and master and master.startswith("local"):
        cores = master[len("local["):-1] if master.startswith("local[") else "1"
        shuffle_partitions = 2 * (os.cpu_count() if cores in ("*", "") else int(cores))
    conf = {
        "spark.ui.enabled": "false",
        **RUNTIME_DEFAULTS,
        **(extra or {}),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return apply_defaults(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is read as is.
    Only when it is unset (a laptop or a test) a fresh local folder is taken
    and registered, so that ``DataFrame.checkpoint`` works everywhere.
    """
    try:
        context = spark.sparkContext
    except Exception:  # a remote session: only the setting is visible
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if context is None:
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return configured
    if not configured:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("on a cluster, spark.checkpoint.dir must name a shared folder")
        configured = tempfile.mkdtemp(prefix="dimforge-ckpt-")
    context.setCheckpointDir(configured)
    return context.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run.

    Nothing is created: Spark's writers create the folder on first write, so
    a job can still tell an empty new table from one it has written.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
