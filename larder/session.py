"""Session settings the jobs are designed for.

The jobs never change a running session's settings themselves; callers that
build their own session can start from :func:`recommended_conf`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffle sizes at runtime: it splits
# partitions of hot keys (one product sits on ~10% of all lines, one account
# places ~4% of orders), turns joins into broadcasts only when the measured
# side is small, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for a session running the larder jobs."""
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(master: str, app_name: str = "larder", extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``extra``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir`` when set, else Spark's own
    warehouse folder (``spark.sql.warehouse.dir``), which on a cluster is
    shared storage as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = shared_dir(spark) + "/larder-checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
