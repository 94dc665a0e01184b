"""The packaging job: validate, enrich and lay out every configured run."""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import completeness as C
from ..operators import runs as R
from ..sources.tables import Inputs, Tables


def memoized(method):
    """Build a DataFrame once per object and argument list, so shared pieces are one subtree."""

    @functools.wraps(method)
    def wrapper(self, *args):
        key = (method.__name__, args)
        if key not in self._memo:
            self._memo[key] = method(self, *args)
        return self._memo[key]

    return wrapper


class Packaging:
    """Shared building blocks of the packaging queries over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str | Tables):
        self.spark = spark
        self.inp = data_dir if isinstance(data_dir, Tables) else Inputs(spark, data_dir)
        self._memo = {}
        self._tables = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.inp.table(name)
        return self._tables[name]

    @memoized
    def resolved(self) -> DataFrame:
        return R.resolve_runs(self.table("run_settings"), self.table("run_info"))

    @memoized
    def routed(self) -> DataFrame:
        return R.route_run_track(self.resolved(), self.table("logsheet"), self.table("run_track"))

    @memoized
    def provenance(self, override: bool = False) -> DataFrame:
        return R.attach_provenance(self.routed(), override=override)

    @memoized
    def accessions(self) -> DataFrame:
        return R.attach_accessions(self.resolved(), self.table("accessions"))

    @memoized
    def links(self) -> DataFrame:
        return R.read_links(self.table("accessions"), self.table("file_reports"))

    @memoized
    def runs(self) -> DataFrame:
        return C.prepared_runs(self.table("run_settings"), self.resolved(), self.table("tree_files"))

    @memoized
    def chunk_plan(self) -> DataFrame:
        return C.chunk_merge_plan(self.runs(), self.table("tree_files"))

    @memoized
    def checked(self) -> DataFrame:
        return C.check_required_files(self.runs(), self.table("tree_files"), self.chunk_plan())

    @memoized
    def classified(self) -> DataFrame:
        return C.classify_sequence_files(self.runs(), self.table("tree_files"))

    @memoized
    def rna(self) -> DataFrame:
        return C.rna_labels(self.table("tree_files"))

    @memoized
    def manifest(self) -> DataFrame:
        return C.effective_manifest(self.checked(), self.rna(), self.classified())

    @memoized
    def layout(self, with_sequences: bool = True) -> DataFrame:
        return C.crate_layout_plan(self.runs(), self.table("tree_files"), self.manifest(), with_sequences)


def valid_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each configured run id carries a sequencing index token."""
    return R.valid_run_ids(Inputs(spark, data_dir).run_settings)


def resolve_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample of each configured run."""
    return Packaging(spark, data_dir).resolved()


def settings_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed setting checks per run."""
    return R.settings_violations(Inputs(spark, data_dir).run_settings)


def publication_dates(spark: SparkSession, data_dir: str, today: _dt.date | str | None = None) -> DataFrame:
    """Publication date per run; ``None`` settings become ``today`` (the current UTC day by default)."""
    day = today or _dt.datetime.now(_dt.timezone.utc).date()
    return R.publication_dates(Inputs(spark, data_dir).run_settings, day)


def route_run_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Environment, creator and version of each resolved run."""
    return Packaging(spark, data_dir).routed()


def attach_provenance(spark: SparkSession, data_dir: str, override: bool = False) -> DataFrame:
    """Creator and version codes with unknown values flagged."""
    return Packaging(spark, data_dir).provenance(override)


def attach_accessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run accession of each resolved run."""
    return Packaging(spark, data_dir).accessions()


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-read links of each accession."""
    return Packaging(spark, data_dir).links()


def chunk_merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered I5 chunks to merge per chunked run."""
    return Packaging(spark, data_dir).chunk_plan()


def check_required_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every required path of every prepared run."""
    return Packaging(spark, data_dir).checked().drop("run_yaml")


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared runs lacking required files."""
    return C.incomplete_runs(Packaging(spark, data_dir).checked())


def classify_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and media type of each sequence file."""
    return Packaging(spark, data_dir).classified().drop("rel_path")


def sequence_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each prepared run has exactly eleven sequence files."""
    p = Packaging(spark, data_dir)
    return C.sequence_file_count(p.runs(), p.classified()).drop("n_unclassified")


def rna_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """RNA type and Rfam family of each predicted-RNA file."""
    return C.rna_labels(Inputs(spark, data_dir).tree_files).drop("rel_path")


def effective_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files each run's crate must contain."""
    return Packaging(spark, data_dir).manifest()


def crate_layout_plan(spark: SparkSession, data_dir: str, with_sequences: bool = True) -> DataFrame:
    """Where each entry of a run's results folder goes in the crate."""
    return Packaging(spark, data_dir).layout(with_sequences).select("run_id", "src", "dst", "action")


def upload_manifest(spark: SparkSession, data_dir: str, with_sequences: bool = True) -> DataFrame:
    """Storage paths to upload for each crate."""
    p = Packaging(spark, data_dir)
    return C.upload_manifest(p.manifest(), p.layout(with_sequences), p.resolved())


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop for every file of the prepared crates after upload."""
    return C.retention_plan(Inputs(spark, data_dir).tree_files)


def issues(p: Packaging, override: bool = False) -> DataFrame:
    """Every failed check of every configured run as ``run_id, check, severity, detail``."""
    settings = p.table("run_settings")
    resolved = p.resolved()

    def issue(df, check, detail):
        return df.select("run_id", F.lit(check).alias("check"), F.lit("error").alias("severity"), detail.alias("detail"))

    parts = [
        issue(R.valid_run_ids(settings).where(~F.col("valid")), "run_id", F.lit("run id has no sequencing index token")),
        issue(R.settings_violations(settings).where(~F.col("ok")), "settings",
              F.concat(F.lit("invalid settings: "), F.array_join("violations", ", "))),
        issue(resolved.where(~F.col("found")), "sample", F.lit("no run sheet row names this run")),
        issue(p.provenance(override).where(~F.col("status").isin("ok", "default")), "provenance",
              F.concat(F.lit("provenance: "), F.col("status"))),
        issue(p.accessions().where(F.col("status") != "ok"), "accession", F.concat(F.lit("accession: "), F.col("status"))),
    ]
    acc_ok = p.accessions().where(F.col("status") == "ok").select("run_id", "accession")
    bad_links = acc_ok.join(p.links().where(F.col("status") != "ok"), "accession", "inner")
    parts.append(issue(bad_links, "read_links", F.concat(F.lit("read links: "), F.col("status"))))
    missing = C.incomplete_runs(p.checked())
    parts.append(issue(missing, "required_files", F.concat(F.lit("missing: "), F.array_join("missing", ", "))))
    counts = C.sequence_file_count(p.runs(), p.classified())
    bad_seq = counts.where(~F.col("ok") | (F.col("n_unclassified") > 0))
    parts.append(issue(bad_seq, "sequence_files",
                       F.format_string("%d sequence files, %d unclassified", F.col("n_files"), F.col("n_unclassified"))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One issues table for packaging: every failed check of every configured run."""
    return issues(Packaging(spark, data_dir))
