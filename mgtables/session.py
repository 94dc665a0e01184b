"""Session helpers: sensible defaults for local runs and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "mgtables", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI, AQE on, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when the
    session has none (local runs and tests) is a private folder created and set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to storage that all executors of {master} share")
        # The setting cannot change once the session runs; the context's checkpoint
        # folder is set instead and found by the lookup above on the next call.
        root = tempfile.mkdtemp(prefix="mgtables-ckpt-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "outputs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Run ``df`` once, store it in a fresh folder under the shared checkpoint folder, and read it back.

    Later steps read the stored rows instead of running the plan again, and the
    lineage is cut there; a step that writes files therefore runs exactly once.
    """
    path = fresh_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
