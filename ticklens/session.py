"""Session helpers: a well-configured SparkSession and a shared work folder."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "ticklens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured for this library.

    All times are UTC, adaptive execution is on (runtime broadcast of small
    join sides, partition coalescing and skew-join splitting), and the web UI
    is off for batch jobs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove reliable checkpoint files once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every time in this library is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming checkpoints write below this
    folder, which a cluster must place on shared storage. When the setting is
    missing and Spark runs in local mode (tests, a laptop), a fresh folder is
    created and registered; on a cluster a missing setting is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    root = tempfile.mkdtemp(prefix="ticklens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once with a reliable checkpoint and return a DataFrame reading it.

    The rows are kept in memory (spilling to disk) only while the checkpoint
    is written, so the checkpoint job does not recompute them; afterwards the
    data lives in files below ``spark.checkpoint.dir``, survives executor
    loss, and keeps the partitioning it was written with.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, also returning the row count.

    One action counts the rows (filling the cache) and the reliable
    checkpoint is then written from the cached rows.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint(eager=False)
    rows = written.count()
    cached.unpersist()
    return written, rows


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    import uuid
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
