"""Session helpers: a local session for tests and scripts, and the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Timestamps are UTC instants, so the session time
# zone is pinned; adaptive execution re-plans joins and shuffles at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    # A response with a repeated member is read, with the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chartkeep") -> SparkSession:
    """A local session configured like the production one (tests, scripts)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Set the session-level options the jobs need on an existing session,
    and resolve the checkpoint folder (see ``checkpoint_root``)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    On a cluster this must be named by ``spark.checkpoint.dir`` (a folder every
    executor can reach).  Only a local session without the setting gets a
    private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="chartkeep-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    import uuid

    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
