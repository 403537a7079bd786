"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hustings") -> SparkSession:
    """Create (or reuse) a session configured for this library.

    On a cluster pass the cluster's master and size ``shuffle_partitions`` to
    the data (AQE coalesces small partitions at run time anyway).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # result pages are tens of kB each: keep Arrow batches for the HTML walk small
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All jobs read and write times in UTC; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local temporary folder: on a cluster
    such a folder is not visible to other executors and is lost with them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), "hustings", *parts, run_id()])


def as_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back. Spark then knows
    its true size, not an estimate from the query, and joins it accordingly."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_id() -> str:
    """Sortable, unique name for one run's output folder."""
    return datetime.now(timezone.utc).strftime("run-%Y%m%dT%H%M%S%f-") + uuid.uuid4().hex[:12]


def run_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new folder for one run's outputs: inside ``base`` when given, else
    under the shared checkpoint root. Jobs write complete results into a new
    folder each run (the newest run supersedes older ones) and never delete
    or overwrite files they did not create in the same run."""
    if base:
        return f"{base.rstrip('/')}/{run_id()}"
    return work_path(spark, name)
