"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app: str = "tablewarden") -> SparkSession:
    """A session with the settings every job of the library assumes.

    ``master=None`` keeps the master chosen by ``spark-submit`` (or Spark's
    default).

    * ANSI SQL and a UTC session zone, so that text and time semantics do not
      depend on the host.
    * Adaptive query execution with skew-join splitting and partition
      coalescing, so that hot keys (a contract holding a tenth of all
      receipts) are split at run time.
    * The RocksDB state store, so that streaming state (one row per report
      run or hour window) lives on disk rather than in executor memory.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    return (
        builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``; a session without that setting
    cannot run jobs that write, because a folder local to one machine would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/tablewarden/{label}-{uuid.uuid4().hex[:12]}"
