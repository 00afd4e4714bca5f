"""Session settings the jobs rely on, and the shared folder for job state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "dropwatch", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    On a cluster, pass no ``master`` override from code; use spark-submit and let the
    cluster's ``spark.checkpoint.dir`` name the shared state folder.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Landed timestamps are UTC instants and the zone conversions in
    ``dropwatch.functions.dates`` assume a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    A local session that names none uses a folder inside its warehouse. On a cluster that
    folder may lie on one machine alone, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/dropwatch-state"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared state root, unique to this call."""
    return f"{state_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
