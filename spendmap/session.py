"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or materialised
lookup tables place them under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared, reliable file
system. The library never picks a machine-local folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    return root.rstrip("/") if root else None


def application_id(spark: SparkSession) -> str:
    """Identifier of the running application."""
    return spark.conf.get("spark.app.id", None) or spark.conf.get("spark.app.name", "app")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for work files: the checkpoint folder, else the warehouse folder."""
    root = configured_checkpoint_dir(spark)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for work files")
    return warehouse.rstrip("/") + "/_spendmap_work"


def work_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for ``name``; a new one per call when ``fresh``."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{checkpoint_root(spark)}/spendmap/{name}{suffix}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution, skew-join splitting and UTC session time."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
