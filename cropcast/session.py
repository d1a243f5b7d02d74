"""Spark session settings and the shared working folder.

Every job in this package is a plain DataFrame plan; the session only needs
settings that keep those plans efficient on a cluster: adaptive query
execution (runtime coalescing, skew splitting and broadcast conversion from
measured sizes), UTC as the session time zone, and Arrow for the few
pandas-backed steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Lets the limit of live rows per request apply before they are shuffled.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cropcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with this package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Streaming checkpoints, lineage cuts and intermediate tables live where any
    executor (and a restarted driver) can reach them: the folder named by
    ``spark.checkpoint.dir``, else the SparkContext's checkpoint folder, else
    a folder under the session's warehouse directory (shared storage on a
    cluster).  No machine-local temporary folder is ever invented here: on a
    cluster with a local warehouse the folder must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = warehouse.rstrip("/") + "/_cropcast_checkpoints"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"



def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a table to a fresh path under the shared checkpoint folder and read it back.

    Used for small per-key decision tables that many branches of a plan
    reference (crop selections, scope counts), and for cleaned inputs that a
    multi-branch job reads several times.  Reading the written table keeps
    the plan linear instead of inlining the same subtree into every branch,
    prunes columns per branch, and survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
