"""Session helpers: a local session for development and the shared folders jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Session setting naming the folder that holds stored builds; defaults to a
# sub-folder of the cluster's checkpoint folder.
WAREHOUSE_CONF = "spark.salesmart.warehouse.dir"

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(
    app_name: str = "salesmart",
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A single-machine session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and session_checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def session_checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder configured for this session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, failing clearly when a cluster session has none.

    A single-machine (``local[...]``) session without one gets a fresh folder of
    its own, since all its tasks share that machine's disk.
    """
    folder = session_checkpoint_dir(spark)
    if folder is not None:
        return folder
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the "
        "cluster (jobs cut lineage and store builds there)"
    )


def warehouse_root(spark: SparkSession) -> str:
    """Folder of the stored warehouse builds for this session."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return require_checkpoint_dir(spark).rstrip("/") + "/salesmart-warehouse"
