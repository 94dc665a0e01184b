"""The publication job: final crate documents with download links.

A run is published when its folder is prepared, every packaging check passes, each of
its files has a checksum to link to, and no other such run describes the same sample.
Every other run is held back with the reason and never stops the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import completeness as C
from ..operators import crates as K
from ..session import fresh_output_dir
from ..sources.tables import Tables
from ..writers import write_text_files
from .crates import DEFAULT_STORE_URL, DOCUMENT_NAME, Crates, link_nodes, read_checksums, storage_checksums, storage_tables
from .package import issues


def run_publish_crates(
    spark: SparkSession, data_dir: str | Tables, output_dir: str | None = None, with_sequences: bool = True,
    template: str | None = None, today=None, base: str = DEFAULT_STORE_URL, checksums: DataFrame | None = None,
) -> DataFrame:
    """Publish every run that passes and return one status row per configured run.

    Writes under ``output_dir`` (a fresh folder under the shared checkpoint folder by
    default): ``documents/<source_mat_id>/ro-crate-metadata.json`` per published run,
    ``uploads.parquet`` (the storage paths to upload for those runs), ``issues.parquet``
    (every failed check) and ``status.parquet``, the returned rows. Repeating the job
    writes the same files again.

    ``status`` is the first that applies: ``not_prepared``, ``blocked`` (a failed check
    or no sample), ``unlinked`` (a file without a checksum), ``shared_target`` (two runs
    of one sample would write one document), else ``published``. ``checksums`` defaults
    to those that the input tables give (``crates.read_checksums``).
    """
    out = output_dir or fresh_output_dir(spark, "publish")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out, f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    crates = Crates(spark, data_dir, template, today).store(out)
    p = crates.p
    ordered = stored(crates.ordered(), "_nodes")
    linked = stored(link_nodes(ordered, read_checksums(spark, data_dir) if checksums is None else checksums, base), "_links")
    with_links = ordered.drop("json").join(linked.select("run_id", "node_id", "json"), ["run_id", "node_id"])
    documents = stored(K.crate_documents(with_links, crates.parts(), crates.context_json), "_documents")
    problems = stored(issues(p).unionByName(K.document_issues(documents, crates.rendered())), "issues")

    files = linked.where(K.is_crate_file("node_id", "json")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("missing_checksum").alias("n_unlinked")
    )
    # Faults of the document are reported and hold nothing back.
    blocking = problems.where(F.col("check") != "document")
    status = stored(publication_status(p.table("run_settings"), p.runs(), p.resolved(), blocking, files), "status")

    published = status.where(F.col("status") == "published").select("run_id", "source_mat_id")
    uploads = C.upload_manifest(p.manifest(), p.layout(with_sequences), p.resolved())
    stored(uploads.join(published, "run_id", "left_semi"), "uploads")
    target = F.concat_ws("/", F.lit(os.path.join(out, "documents")), F.col("source_mat_id"), F.lit(DOCUMENT_NAME))
    texts = documents.join(published, "run_id").select(target.alias("target"), F.col("document").alias("text"))
    receipts = stored(write_text_files(texts), "document_receipts")
    failed = receipts.where(F.col("error").isNotNull()).select("target", "error").first()
    if failed:
        raise OSError(f"could not write {failed.target}: {failed.error}")
    return status


def run_publish_crates_on_storage(
    spark: SparkSession, prepared_root: str, output_dir: str | None = None, options: dict | None = None, **sources
) -> DataFrame:
    """Run the publication job on prepared folders and raw sheets.

    ``sources`` are the other arguments of ``crates.storage_tables``; ``options`` go to ``run_publish_crates``.
    Checksums come from the sidecars beside the files, or else from the files themselves.
    """
    tables = storage_tables(spark, prepared_root=prepared_root, **sources)
    checksums = storage_checksums(spark, tables.tree_files, prepared_root)
    return run_publish_crates(spark, tables, output_dir, checksums=checksums, **(options or {}))


def publication_status(settings: DataFrame, prepared: DataFrame, resolved: DataFrame, problems: DataFrame, files: DataFrame) -> DataFrame:
    """``run_id, source_mat_id, status, n_files, n_unlinked`` for every configured run.

    ``files`` counts each run's file nodes and those without a checksum. Runs that pass
    all other tests are counted per sample, and a sample with several publishes none.
    """

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("run_id").distinct().withColumn(name, F.lit(True))

    samples = resolved.select("run_id", "source_mat_id").dropDuplicates(["run_id"])
    runs = (
        settings.select("run_id")
        .join(samples, "run_id", "left")
        .join(flag(prepared, "_prepared"), "run_id", "left")
        .join(flag(problems, "_blocked"), "run_id", "left")
        .join(files, "run_id", "left")
    )
    counts = [F.when(F.col("_prepared"), F.col(c)).alias(c) for c in ("n_files", "n_unlinked")]
    first = (
        F.when(F.col("_prepared").isNull(), F.lit("not_prepared"))
        .when(F.col("_blocked") | F.col("source_mat_id").isNull(), F.lit("blocked"))
        .when(F.col("n_unlinked") > 0, F.lit("unlinked"))
    )
    judged = runs.select("run_id", "source_mat_id", first.alias("_status"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n)
                                                                             for c, n in zip(counts, ("n_files", "n_unlinked"))])
    per_sample = judged.where(F.col("_status").isNull()).groupBy("source_mat_id").agg(F.count_distinct("run_id").alias("_runs"))
    last = F.when(F.col("_runs") > 1, F.lit("shared_target")).otherwise(F.lit("published"))
    return judged.join(per_sample, "source_mat_id", "left").select(
        "run_id", "source_mat_id", F.coalesce(F.col("_status"), last).alias("status"), "n_files", "n_unlinked"
    )


def publish_crates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole publication job with default parameters; returns one status row per configured run."""
    return run_publish_crates(spark, data_dir)
