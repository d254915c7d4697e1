"""Session helpers: the checkpoint folder and the output root.

Long lineages are cut with ``DataFrame.checkpoint()`` into the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must name a shared folder;
only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.scorewright.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="scorewright-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written(df: DataFrame) -> DataFrame:
    """``df`` written beside the checkpoints and read back.

    Unlike a checkpoint, the files give Catalyst the table's size, so it broadcasts
    the table in later joins only when it is small.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables (``spark.scorewright.outputDir``).

    Defaults to an ``outputs`` folder beside the checkpoints, which is shared on a
    cluster for the same reason the checkpoints are.
    """
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    return f"{base.rstrip('/')}/scorewright-outputs"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below ``name`` in the output root, and read back."""
    path = f"{output_root(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(app_name: str = "scorewright", master: str | None = None) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    checkpoint_dir(spark)
    return spark
