"""A combined functional table maintained from a stream of summary lines.

Summary lines arrive as Parquet files in a folder (a file stream). The chosen files
of the kind are a static table, resolved once from the sheets and the storage
listing; each micro-batch is joined to it (stream-static join), parsed, and written
under a folder named by its batch id. A restarted query resumes from its checkpoint
and, should it replay a batch, overwrites that batch's folder, so no row is ever
written twice. The table is the union of the batch folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import FUNCTIONAL_KINDS
from ..operators import inventory, samples, summaries
from ..operators.joins import bounded_broadcast
from ..schemas import INPUT_SCHEMAS
from ..session import fresh_output_dir
from ..sources.tables import Inputs


def chosen_files_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The files chosen for ``kind`` (path, ref_code), from the sheets and storage listing."""
    inp = Inputs(spark, data_dir)
    keys = samples.sample_keys(samples.deliverable_samples(inp.run_info, inp.tracker), ordered=False)
    resolution = inventory.table_file_resolution(keys, inp.tree_files)
    return summaries.chosen_files(resolution, kind).select("path", "ref_code")


def start_incremental_table(
    spark: SparkSession,
    lines_source: str,
    files: DataFrame,
    kind: str,
    output_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
):
    """Start the streaming query; returns the ``StreamingQuery``.

    ``lines_source`` is a folder of Parquet line tables ``(line_id, path, line_no,
    text)``; ``file_glob`` restricts which file names in it are read. Good rows go to ``<output_dir>/table``,
    quarantined lines to ``<output_dir>/quarantine``.
    """
    if kind not in FUNCTIONAL_KINDS:
        raise ValueError(f"not a functional summary kind: {kind}")
    reader = spark.readStream.schema(INPUT_SCHEMAS["summary_lines"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(lines_source)
    chosen = bounded_broadcast(files.select("path", "ref_code"))
    parsed = summaries.parsed_functional(lines, chosen, kind)
    table_dir = os.path.join(output_dir, "table")
    quarantine_dir = os.path.join(output_dir, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = summaries.combined_functional(batch, kind)
            rows.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))
            bad = summaries.functional_quarantine(batch)
            bad.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir or os.path.join(output_dir, "_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_incremental_table(spark: SparkSession, output_dir: str, kind: str) -> DataFrame:
    """The table written so far, without the batch column."""
    cols = summaries.functional_columns(kind)
    path = os.path.join(output_dir, "table")
    return spark.read.parquet(path).select(*cols)


def line_table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder to stream a staged line table from, and the pattern of its file names.

    Spark writes a table as a folder of part files; a single file is picked out of the data folder instead.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    is_folder = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory()
    return (f"{data_dir}/{name}.parquet", "*.parquet") if is_folder else (data_dir, f"{name}*.parquet")


def incremental_combined_ips(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the ips table's stream over all lines present now and return the table."""
    out = output_dir or fresh_output_dir(spark, "incremental-ips")
    files = chosen_files_table(spark, data_dir, "ips")
    source, names = line_table_files(spark, data_dir, "summary_lines")
    query = start_incremental_table(spark, source, files, "ips", out, file_glob=names)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_incremental_table(spark, out, "ips")
