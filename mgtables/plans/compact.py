"""Compaction of refreshed tables: many small deliveries become one, while readers go on.

The current rows of a table are written once more as a delivery of their own, which then takes every sample key over by one
record. Until that record appears, readers see the former deliveries; from then on only the new one. A job that stops
midway leaves rows that nobody reads, and can be run again. Former deliveries stay on disk, as somebody may still be reading
them; ``retired_folders`` lists those that can be deleted.

Run one compaction or refresh at a time: a refresh that began before a compaction must have ended before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import KINDS
from .refresh import DELIVERY_SCHEMA, current_deliveries, read_refreshed_table

#: Rows of a compacted file; about 100 to 200 MB. A full combine writes no fewer files.
ROWS_PER_FILE = 10_000_000


def delivery_folder(tables_dir: str, kind: str, delivery: str) -> str:
    return os.path.join(tables_dir, kind, f"delivery={delivery}")


def data_files(spark: SparkSession, tables_dir: str, kind: str) -> list[str]:
    """The files that a reader of the table has to open."""
    deliveries = current_deliveries(spark, tables_dir, kind).select("delivery").distinct().collect()
    return spark.read.parquet(*[delivery_folder(tables_dir, kind, r.delivery) for r in deliveries]).inputFiles() if deliveries else []


def totals_of_rows() -> list[Column]:
    """``n_rows`` and ``abundance`` of a table."""
    return [F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("abundance"), F.lit(0)).cast("double").alias("abundance")]


def compact(spark: SparkSession, tables_dir: str, kind: str, rows_per_file: int = ROWS_PER_FILE) -> tuple[int, int, dict | None]:
    """Merge a table's current deliveries into one, unless it already lies in as few files as that would give.

    Returns the number of files before and after, and ``totals_of_rows`` of the rows if they were written.
    """
    current = current_deliveries(spark, tables_dir, kind)
    total = current.agg(F.sum("n_rows").alias("rows"), F.max("delivery").alias("latest")).first()
    files = max(1, -(-(total.rows or 0) // rows_per_file))
    before = len(data_files(spark, tables_dir, kind))
    if total.latest is None or before <= files:
        return before, before, None
    # Sorts right after the latest delivery merged, and before any that starts later.
    delivery = f"{total.latest}~{uuid.uuid4().hex[:8]}"
    # Each task copies some of the small files into one, so no row is shuffled. Rows are summed up on their way.
    written = Observation()
    rows = read_refreshed_table(spark, tables_dir, kind, current).observe(written, *totals_of_rows())
    rows.coalesce(files).write.parquet(delivery_folder(tables_dir, kind, delivery))
    # One file, so that all keys change over at once.
    record = current.withColumn("delivery", F.lit(delivery)).select([c.split()[0] for c in DELIVERY_SCHEMA.split(", ")])
    record.coalesce(1).write.mode("append").parquet(os.path.join(tables_dir, "deliveries"))
    return before, len(data_files(spark, tables_dir, kind)), written.get


def retired_folders(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """``path`` of each delivery folder that no sample key needs any more."""
    record = spark.read.schema(DELIVERY_SCHEMA).parquet(os.path.join(tables_dir, "deliveries")).where(F.col("kind") == kind)
    old = record.select("delivery").distinct().join(current_deliveries(spark, tables_dir, kind).select("delivery").distinct(), "delivery", "left_anti")
    return old.select(F.concat(F.lit(delivery_folder(tables_dir, kind, "")), F.col("delivery")).alias("path"))


def run_compact(spark: SparkSession, tables_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact all seven tables; returns ``kind, n_rows, abundance, files_before, files_after``."""
    report = []
    for kind in KINDS:
        before, after, totals = compact(spark, tables_dir, kind, rows_per_file)
        if totals is None:
            totals = read_refreshed_table(spark, tables_dir, kind).agg(*totals_of_rows()).first().asDict()
        report.append((kind, totals["n_rows"], totals["abundance"], before, after))
    return spark.createDataFrame(report, "kind string, n_rows bigint, abundance double, files_before bigint, files_after bigint")
