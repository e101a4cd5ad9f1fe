"""Session helpers: recommended settings and the shared scratch folder.

Jobs that cut lineage or keep intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session; a
machine-local default is set only when the setting is absent (local runs and
tests), never overriding what a cluster configured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at scale: adaptive execution re-plans
# joins and coalesces small shuffle partitions, and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "segmenta",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Return the shared checkpoint folder, setting ``default`` only if none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if default is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    sc.setCheckpointDir(default)
    return default


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/segmenta/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"
