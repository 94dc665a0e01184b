"""The crate-building job: one validated JSON-LD document per prepared run.

Runs are resolved and enriched (provenance, accession, read links), their files
checked and classified, the template rendered with each run's context, generated
nodes placed and part lists rebuilt, and everything assembled per run. Documents,
layout plans, the upload list and the issues table are written together.
"""

from __future__ import annotations

import datetime as _dt
import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checksums as S
from ..operators import crates as K
from ..operators import runs as R
from ..operators import completeness as C
from ..session import fresh_output_dir, materialise
from ..sources.tables import Inputs, Tables
from ..writers import write_text_files
from .package import Packaging, issues, memoized

# Creator codes of the run-track sheets and how they appear in documents.
DEFAULT_CREATORS = (
    ("LABA", "Sequencing laboratory A", "urn:creator:LABA"),
    ("LABB", "Sequencing laboratory B", "urn:creator:LABB"),
)
CONTEXT_FIELDS = (
    "run_id", "ref_code", "source_mat_id", "prefix", "run_parameter", "date_published", "workflow_version",
    "workflow_url", "accession", "accession_url", "forward_reads_link", "reverse_reads_link",
)
WORKFLOW_URL = "urn:workflow-version:"
# File name of a crate's metadata document.
DOCUMENT_NAME = "ro-crate-metadata.json"
# Base of the content-addressed store that download links point into; set per deployment.
DEFAULT_STORE_URL = "https://data.example.org/files/md5"


def default_template() -> str:
    """The crate template shipped with the library."""
    return resources.files("mgtables.plans").joinpath("crate_template.json").read_text(encoding="utf-8")


def run_context(p: Packaging, today: _dt.date | str | None = None, override: bool = False) -> DataFrame:
    """One row per prepared, resolved run with every field the template may use."""
    day = today or _dt.datetime.now(_dt.timezone.utc).date()
    runs = p.runs().where(F.col("prefix").isNotNull()).select("run_id", "prefix", "run_parameter")
    resolved = p.resolved().where(F.col("found")).select("run_id", "ref_code", "source_mat_id")
    dates = R.publication_dates(p.table("run_settings"), day).select("run_id", "date_published")
    prov = p.provenance(override).select("run_id", F.col("version").alias("workflow_version"))
    acc = p.accessions().where(F.col("status") == "ok").select("run_id", "accession")
    links = p.links().where(F.col("status") == "ok").select(
        "accession", F.col("forward_link").alias("forward_reads_link"), F.col("reverse_link").alias("reverse_reads_link")
    )
    ctx = (
        runs.join(resolved, "run_id", "inner")
        .join(dates, "run_id", "left")
        .join(prov, "run_id", "left")
        .join(acc, "run_id", "left")
        .join(links, "accession", "left")
    )
    return ctx.select(
        *[c for c in ctx.columns if c not in ("accession",)], "accession",
        F.concat(F.lit(WORKFLOW_URL), F.col("workflow_version")).alias("workflow_url"),
        R.accession_url("accession").alias("accession_url"),
    )


class Crates:
    """The pieces of the crate documents for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str | Tables, template: str | None = None, today=None, override: bool = False):
        self.spark = spark
        self.p = Packaging(spark, data_dir)
        self.context_json, self.nodes = K.template_nodes(template or default_template())
        self.today = today
        self.override = override
        self._memo = {}

    @memoized
    def context(self) -> DataFrame:
        return run_context(self.p, self.today, self.override)

    @memoized
    def rendered(self) -> DataFrame:
        return K.render_template(self.context(), self.nodes, CONTEXT_FIELDS)

    @memoized
    def creators(self) -> DataFrame:
        return self.spark.createDataFrame(list(DEFAULT_CREATORS), "code string, name string, identifier string")

    @memoized
    def generated(self) -> DataFrame:
        p = self.p
        return K.graph_nodes(p.rna(), p.classified(), p.checked(), p.provenance(self.override), self.creators())

    @memoized
    def ordered(self) -> DataFrame:
        return K.order_nodes(self.rendered(), self.generated())

    @memoized
    def parts(self) -> DataFrame:
        return K.collect_parts(self.generated(), self.rendered())

    def store(self, folder: str) -> "Crates":
        """Store the rendered template and the generated nodes once under ``folder``.

        Node order, part lists and documents then read the stored rows, so the
        enrichment joins behind them run once per job.
        """
        for name in ("rendered", "generated"):
            path = os.path.join(folder, f"_{name}.parquet")
            getattr(self, name)().write.mode("overwrite").parquet(path)
            self._memo[(name, ())] = self.spark.read.parquet(path)
        return self

    @memoized
    def documents(self) -> DataFrame:
        return K.crate_documents(self.ordered(), self.parts(), self.context_json)


def render_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template nodes filled from each run's context, with leftover placeholders flagged."""
    return Crates(spark, data_dir).rendered()


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated JSON nodes: RNA, sequence and eggNOG files, and the creator."""
    return Crates(spark, data_dir).generated()


def order_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nodes of each run's graph with their sort keys."""
    return Crates(spark, data_dir).ordered()


def collect_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hasPart`` lists of the root, functional-annotation and sequence-categorisation nodes."""
    return Crates(spark, data_dir).parts()


def crate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON-LD document per prepared, resolved run."""
    return Crates(spark, data_dir).documents()


def crate_graph_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that a run's root doesn't reach, parts that name no node, and cycles."""
    crates = Crates(spark, data_dir)
    return K.graph_issues(K.finished_nodes(crates.ordered(), crates.parts()))


def read_checksums(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    """MD5 and byte size of every prepared crate file, from its sidecar or its content."""
    inp = data_dir if isinstance(data_dir, Tables) else Inputs(spark, data_dir)
    return S.file_checksums(
        S.crate_files(inp.tree_files), S.sidecar_md5(inp.checksum_sidecars), S.content_md5(inp.file_contents)
    )


def link_nodes(nodes: DataFrame, checksums: DataFrame, base: str = DEFAULT_STORE_URL) -> DataFrame:
    """Graph nodes with download links, from the checksums known."""
    known = checksums.where(F.col("md5").isNotNull()).select("run_id", "node_id", "md5", "size")
    return K.attach_download_links(nodes.select("run_id", "node_id", "json"), known, base)


def attach_download_links(spark: SparkSession, data_dir: str | Tables, base: str = DEFAULT_STORE_URL) -> DataFrame:
    """Every file node of the crates, with ``downloadUrl`` and ``contentSize`` set where its checksum is known.

    Nodes without one are kept unchanged and flagged by ``missing_checksum``.
    """
    nodes = Crates(spark, data_dir).ordered().where(K.is_crate_file("node_id", "json"))
    return link_nodes(nodes, read_checksums(spark, data_dir), base)


def run_build_crates(
    spark: SparkSession, data_dir: str | Tables, output_dir: str | None = None, with_sequences: bool = True,
    template: str | None = None, today=None, override: bool = False,
) -> DataFrame:
    """Run the packaging job and return one summary row per configured run.

    Writes under ``output_dir`` (a fresh folder under the shared checkpoint folder by
    default): ``documents/<source_mat_id>/ro-crate-metadata.json`` (one document per run),
    ``layout.parquet``, ``uploads.parquet`` and ``issues.parquet``. A run with any
    error is reported and gets no document.
    """
    out = output_dir or fresh_output_dir(spark, "crates")
    crates = Crates(spark, data_dir, template, today, override)
    p = crates.p
    samples = p.resolved().select("run_id", "source_mat_id")
    # The graph's nodes and part lists feed both the documents and their checks;
    # they are stored once, so the plan behind them runs once.
    crates.store(out)
    crates.ordered().write.mode("overwrite").parquet(os.path.join(out, "_nodes.parquet"))
    crates.parts().write.mode("overwrite").parquet(os.path.join(out, "_parts.parquet"))
    documents = K.crate_documents(
        spark.read.parquet(os.path.join(out, "_nodes.parquet")),
        spark.read.parquet(os.path.join(out, "_parts.parquet")),
        crates.context_json,
    )
    documents.join(samples, "run_id", "inner").write.mode("overwrite").parquet(os.path.join(out, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(out, "documents.parquet"))

    faults = K.document_issues(docs, crates.rendered())
    issues(p, override).unionByName(faults).write.mode("overwrite").parquet(os.path.join(out, "issues.parquet"))
    problems = spark.read.parquet(os.path.join(out, "issues.parquet"))
    bad = problems.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_issues"))

    layout = p.layout(with_sequences)
    layout.write.mode("overwrite").parquet(os.path.join(out, "layout.parquet"))
    uploads = C.upload_manifest(p.manifest(), spark.read.parquet(os.path.join(out, "layout.parquet")), p.resolved())
    uploads.join(bad, "run_id", "left_anti").write.mode("overwrite").parquet(os.path.join(out, "uploads.parquet"))

    good = docs.join(bad, "run_id", "left_anti")
    target = F.concat_ws("/", F.lit(os.path.join(out, "documents")), F.col("source_mat_id"), F.lit(DOCUMENT_NAME))
    write_text_files(good.select(target.alias("target"), F.col("document").alias("text"))).write.mode("overwrite").parquet(
        os.path.join(out, "document_receipts.parquet")
    )
    prepared = p.runs().select("run_id", F.lit(True).alias("_prepared"))
    summary = (
        p.table("run_settings").select("run_id")
        .join(bad, "run_id", "left")
        .join(good.select("run_id", "n_nodes"), "run_id", "left")
        .join(prepared, "run_id", "left")
    )
    status = (
        F.when(F.col("_prepared").isNull(), F.lit("not_prepared"))
        .when(F.col("n_issues").isNull() & F.col("n_nodes").isNotNull(), F.lit("packaged"))
        .otherwise(F.lit("failed"))
    )
    return summary.select(
        "run_id",
        status.alias("status"),
        F.coalesce(F.col("n_issues"), F.lit(0)).cast("int").alias("n_issues"),
        F.col("n_nodes").cast("int").alias("n_nodes"),
    )


def storage_tables(
    spark: SparkSession,
    run_settings: DataFrame | str | list[str],
    prepared_root: str,
    run_info_sheets: dict[int, str],
    logsheet: str,
    run_track_sheets: dict[str, str],
    accession_sheets: dict[int, str],
    file_reports: str,
) -> Tables:
    """Input tables of the packaging and publication jobs, from live storage and raw sheets.

    ``run_settings`` has ``run_id, run_parameter, date_published, missing_files``
    (one row per configured run), or names the runs' YAML settings files (paths or
    globs, read with ``sources.settings.read_run_settings``); ``prepared_root`` holds the unpacked run folders,
    listed with Spark tasks. Sheets are headed CSV files: run information and
    accessions one per batch, the sampling log, and the run-track sheets by name
    (``filters``, ``sediments``); ``file_reports`` is a folder of
    ``<accession>.json`` reports.
    """
    from ..operators.completeness import PREPARED_ROOT
    from ..sources.files import read_batch_sheets, read_file_reports, read_sheet
    from ..sources.settings import read_run_settings
    from ..sources.storage import list_tree

    if not isinstance(run_settings, DataFrame):
        run_settings = read_run_settings(spark, run_settings)
    track = None
    for name, path in sorted(run_track_sheets.items()):
        sheet = read_sheet(spark, path).withColumn("sheet", F.lit(name))
        track = sheet if track is None else track.unionByName(sheet, allowMissingColumns=True)
    # The operators know the prepared runs' root by its label, whatever its path.
    # Checksum sidecars describe the files beside them and are no part of a crate.
    listing = list_tree(spark, [prepared_root]).where(~F.col("name").endswith(S.SIDECAR_SUFFIX)).withColumn("root", F.lit(PREPARED_ROOT))
    return Tables(
        spark,
        run_settings=run_settings,
        run_info=read_batch_sheets(spark, run_info_sheets),
        logsheet=read_sheet(spark, logsheet),
        run_track=track,
        accessions=read_batch_sheets(spark, accession_sheets),
        file_reports=read_file_reports(spark, file_reports),
        tree_files=listing,
    )


def storage_checksums(spark: SparkSession, tree_files: DataFrame, prepared_root: str) -> DataFrame:
    """MD5 and size of every listed crate file below ``prepared_root``, hashing only files without a sidecar."""
    from ..sources.checksums import read_sidecars_below
    from ..sources.storage import hash_files

    files = S.crate_files(tree_files)
    named = read_sidecars_below(spark, prepared_root)
    unnamed = files.where(F.col("size") > 0).join(named, "rel_path", "left_anti")
    hashed = materialise(spark, hash_files(unnamed, prepared_root), "file-hashes")
    return S.file_checksums(files, named, hashed)


def run_build_crates_on_storage(
    spark: SparkSession,
    run_settings: DataFrame | str | list[str],
    prepared_root: str,
    run_info_sheets: dict[int, str],
    logsheet: str,
    run_track_sheets: dict[str, str],
    accession_sheets: dict[int, str],
    file_reports: str,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Run the packaging job on live storage and raw sheets (see ``storage_tables``); ``options`` go to ``run_build_crates``."""
    tables = storage_tables(
        spark, run_settings, prepared_root, run_info_sheets, logsheet, run_track_sheets, accession_sheets, file_reports
    )
    return run_build_crates(spark, tables, output_dir, **options)


def build_crates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole packaging job with default parameters; returns one row per configured run."""
    return run_build_crates(spark, data_dir)
