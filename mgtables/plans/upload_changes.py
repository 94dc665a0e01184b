"""Checks prepared runs against the data store, so that only new and changed files are uploaded again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import checksums as C
from ..operators.completeness import PREPARED_ROOT
from ..session import fresh_output_dir
from ..sources.tables import Inputs


def compare_with_store(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Status of every file that is stored or current, judged by content and never by time.

    Both sides have ``rel_path`` (once each), ``size`` and ``md5``, where either of the last two may be null. The first
    folder is the run. A file that is only current counts as ``moved`` if a file gone from the same run had its content.
    """
    sides = [side.select("rel_path", F.struct(F.lit(True).alias("there"), "size", "md5").alias(name)) for name, side in (("now", current), ("old", stored))]
    run_id = F.when(F.col("rel_path").contains("/"), F.substring_index("rel_path", "/", 1))
    both = sides[0].join(sides[1], "rel_path", "full").withColumn("run_id", run_id)
    gone = both.where("now is null").groupBy("run_id", F.col("old.md5").alias("md5")).agg(F.min("rel_path").alias("source"))
    differs = F.coalesce(F.col("now.size") != F.col("old.size"), F.lit(False)) | F.coalesce(F.col("now.md5") != F.col("old.md5"), F.lit(False))
    only_now = both.withColumn("md5", F.when(F.col("old").isNull(), F.col("now.md5")))
    status = (
        F.when(F.col("now").isNull(), "gone").when(F.col("source").isNotNull(), "moved").when(F.col("old").isNull(), "new")
        .when(differs, "changed").when(F.col("now.md5").isNull(), "unknown").otherwise("unchanged")
    )
    return only_now.join(gone, ["run_id", "md5"], "left").select("rel_path", "run_id", status.alias("status"), F.col("source").alias("moved_from"))


def run_upload_changes(spark: SparkSession, data_dir: str, output_dir: str | None = None, root: str = PREPARED_ROOT) -> DataFrame:
    """Compare the prepared runs with the store and return each file's status.

    Writes ``changes.parquet`` (the returned rows) and ``uploads.parquet`` (``run_id, path`` of new and changed files, the
    rows of a run together) under ``output_dir``, by default a fresh folder under the shared checkpoint folder.
    """
    inp, out = Inputs(spark, data_dir), output_dir or fresh_output_dir(spark, "upload-changes")
    last = Window.partitionBy("rel_path").orderBy(F.desc("mtime"), F.desc("file_id"))
    listed = inp.tree_files.where((F.col("root") == root) & ~F.col("is_dir")).withColumn("n", F.row_number().over(last)).where("n = 1")
    content = C.content_md5(inp.file_contents, root).groupBy("rel_path").agg(F.max("md5").alias("md5"))
    stored = C.stored_files(inp.checksum_sidecars, root).groupBy("rel_path").agg(F.max(F.struct("md5", "size")).alias("s"))
    found = compare_with_store(listed.select("rel_path", "size").join(content, "rel_path", "left"), stored.select("rel_path", "s.size", "s.md5"))
    whole = lambda path: F.concat(F.lit(root + "/"), path)
    found = found.select(whole(F.col("rel_path")).alias("path"), "run_id", "status", whole(F.col("moved_from")).alias("moved_from"))
    found.write.mode("overwrite").parquet(os.path.join(out, "changes.parquet"))
    changes = spark.read.parquet(os.path.join(out, "changes.parquet"))
    uploads = changes.where(F.col("status").isin("new", "changed")).select("run_id", "path")
    uploads.repartitionByRange("run_id", "path").sortWithinPartitions("run_id", "path").write.mode("overwrite").parquet(os.path.join(out, "uploads.parquet"))
    return changes


def upload_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole comparison with default parameters; returns the status of every stored or current file."""
    return run_upload_changes(spark, data_dir)
