"""The refresh job: seven combined tables kept up to date as samples are delivered again.

A refreshed table is a folder of deliveries. Each run of the job reads only the summary
files that changed, adds their rows as one more delivery, and then records in
``deliveries`` which sample keys it brought. A reader takes each key's rows from the last
delivery that names the key, so new rows stand in place of former ones while the rows of
unchanged samples are neither read nor written. ``compact`` merges what many deliveries have left. A job that stops before its record
leaves rows that no reader sees, and can simply be run again.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KINDS, TAXONOMY_KINDS
from ..operators import inventory, samples, summaries
from ..operators.joins import bounded_broadcast
from ..session import fresh_output_dir
from ..sources.tables import Inputs, Tables
from .combine import all_kinds_parsed, stage_by_kind

# When the tables were last combined, unless the caller says otherwise.
DEFAULT_SINCE = _dt.datetime(2023, 1, 1, tzinfo=_dt.timezone.utc)
DELIVERY_SCHEMA = "run_id string, ref_code string, kind string, root string, mtime timestamp, n_rows bigint, delivery string"


def chosen_files(inp: Inputs | Tables, tree_files: DataFrame) -> DataFrame:
    """Each sample key's chosen summary files in a listing, with the latest ``mtime`` listed for the file."""
    keys = samples.sample_keys(samples.deliverable_samples(inp.run_info, inp.tracker), ordered=False)
    resolution = inventory.table_file_resolution(keys, tree_files).where(F.col("found"))
    times = tree_files.where(~F.col("is_dir")).groupBy("root", "rel_path").agg(F.max("mtime").alias("mtime"))
    return resolution.join(times, ["root", "rel_path"])


def add_delivery(spark: SparkSession, inp: Inputs | Tables, files: DataFrame, tables_dir: str) -> DataFrame:
    """Read ``files`` into the seven tables as one delivery and return its record, one row per key and kind."""
    # Sorts by time, so that the last delivery of a key is the greatest.
    delivery = f"d{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    work = os.path.join(tables_dir, "_work", delivery)
    files.write.parquet(os.path.join(work, "files"))
    files = spark.read.parquet(os.path.join(work, "files"))
    parts = stage_by_kind(spark, *all_kinds_parsed(inp, files), os.path.join(work, "lines"))

    counts = None
    for kind, part in parts.items():
        if kind in TAXONOMY_KINDS:
            rows, bad = summaries.combined_taxonomy(part, ["run_id"]), summaries.taxonomy_quarantine(part)
        else:
            rows, bad = summaries.combined_functional(part, kind, ["run_id"]), summaries.functional_quarantine(part).drop("text")
        rows.write.parquet(os.path.join(tables_dir, kind, f"delivery={delivery}"))
        bad.withColumn("kind", F.lit(kind)).write.mode("append").parquet(os.path.join(tables_dir, "quarantine", f"delivery={delivery}"))
        good = part.where(F.col("reason").isNull()).select("run_id", "kind")
        counts = good if counts is None else counts.unionByName(good)
    n_rows = counts.groupBy("run_id", "kind").agg(F.count(F.lit(1)).alias("n_rows"))
    record = files.join(n_rows, ["run_id", "kind"], "left").select(
        "run_id", "ref_code", "kind", "root", "mtime", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(delivery).alias("delivery"),
    )
    # One file, so that the record appears whole or not at all; it has a row per changed file.
    record.coalesce(1).write.mode("append").parquet(os.path.join(tables_dir, "deliveries"))
    return spark.read.schema(DELIVERY_SCHEMA).parquet(os.path.join(tables_dir, "deliveries")).where(F.col("delivery") == delivery)


def current_deliveries(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """The record of each sample key's last delivery of a kind."""
    record = spark.read.schema(DELIVERY_SCHEMA).parquet(os.path.join(tables_dir, "deliveries")).where(F.col("kind") == kind)
    last = F.max_by(F.struct(*record.columns), "delivery").alias("last")
    return record.groupBy("run_id").agg(last).select("last.*")


def _current_rows(spark: SparkSession, tables_dir: str, kind: str, current: DataFrame) -> DataFrame:
    """Rows of the current deliveries with their ``run_id``; no file of another delivery is read."""
    # One name for each refresh since the last compaction.
    found = current.agg(F.collect_set("delivery").alias("names"), F.count(F.lit(1)).alias("keys")).first()
    rows = spark.read.parquet(os.path.join(tables_dir, kind)).where(F.col("delivery").isin(found.names))
    keys = bounded_broadcast(current.select("run_id", "delivery"), upper_bound=found["keys"])
    return rows.join(keys, ["run_id", "delivery"]).drop("delivery")


def read_refreshed_table(spark: SparkSession, tables_dir: str, kind: str, current: DataFrame | None = None) -> DataFrame:
    """A combined table as it stands: each sample key's rows from the last delivery that names it.

    Given the record of those deliveries as ``current``, the rows keep their ``run_id``.
    """
    if kind not in KINDS:
        raise ValueError(f"not a summary kind: {kind}")
    if current is not None:
        return _current_rows(spark, tables_dir, kind, current)
    return _current_rows(spark, tables_dir, kind, current_deliveries(spark, tables_dir, kind)).drop("run_id")


def run_refresh(
    spark: SparkSession, data_dir: str | Tables, tables_dir: str | None = None, since: _dt.datetime = DEFAULT_SINCE
) -> DataFrame:
    """Bring the tables under ``tables_dir`` up to date with all files changed after ``since``.

    Returns ``run_id, ref_code, kind, root, mtime, n_rows`` per sample key and kind whose
    chosen file changed. Without ``tables_dir`` a new folder is filled first with the
    tables as they stood at ``since``, from the files listed up to then.
    """
    inp = data_dir if isinstance(data_dir, Tables) else Inputs(spark, data_dir)
    tree = inp.tree_files
    if tables_dir is None:
        tables_dir = fresh_output_dir(spark, "refresh")
        add_delivery(spark, inp, chosen_files(inp, tree.where(F.col("mtime") <= F.lit(since))), tables_dir)
    changed = chosen_files(inp, tree).where(F.col("mtime") > F.lit(since))
    return add_delivery(spark, inp, changed, tables_dir).drop("delivery")


def refresh_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh job with default parameters; returns one row per replaced sample and kind."""
    return run_refresh(spark, data_dir)
