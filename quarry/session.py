"""Spark session and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins (runtime
# broadcast of small sides, skew splitting) and coalesces small partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(spark)
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's reliable checkpoints at ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder.  Only a local-mode
    session without the setting gets a fresh folder of its own, since there
    every task runs on this machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is not None:
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(root)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/quarry/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used between long chains of joins and before tables that several jobs
    reuse: a lost executor re-reads the written files instead of recomputing
    the whole plan, and later reads prune columns and push filters into the
    scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "lineage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
