"""Session helpers: building a session, and the shared folders jobs write to.

Jobs that cut lineage or write tables use the folder the cluster names in
``spark.checkpoint.dir``. It must be on storage every executor can reach, so a
job never invents a machine-local folder on a cluster; only a local-mode
session without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.cinerank.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cinerank", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new temporary folder; a cluster
    session without one is an error, because a machine-local folder would be
    lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage reachable by all executors")
        configured = tempfile.mkdtemp(prefix="cinerank-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given.

    ``spark.cinerank.output.dir`` when set, else a folder beside the session's
    checkpoints. Spark keeps those in a subfolder with a new name in every
    session; the folder above it stays, so a later session finds the tables.
    """
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    return checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/cinerank-tables"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for a table this run writes."""
    return f"{output_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """The stable path of a named output table (rewritten on each run)."""
    return f"{output_root(spark).rstrip('/')}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lives in the shared checkpoint folder, so a lost executor
    does not force the whole upstream plan to be recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

