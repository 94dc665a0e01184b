"""The combine job: deliverable samples to seven combined abundance tables.

Sheets -> sample keys -> expected summary files -> first table root holding each ->
one scan per file family (taxonomy, functional) joined to the small list of chosen
files -> parsed rows and a quarantine -> Parquet and CSV per kind.

Every function here takes a session and the folder holding the input tables.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import FUNCTIONAL_KINDS, KINDS, TAXONOMY_KINDS
from ..operators import inventory, samples, summaries
from ..session import fresh_output_dir
from ..sinks import write_csv, write_parquet, write_parquet_by
from ..sources.tables import Inputs, Tables

# Number of sample keys the sheets are expected to give (the size of the delivery).
DEFAULT_EXPECTED_KEYS = 181
DEFAULT_STEM = "analyses"


def _deliverable(inp: Inputs) -> DataFrame:
    return samples.deliverable_samples(inp.run_info, inp.tracker)


def _keys(inp: Inputs, ordered: bool = False) -> DataFrame:
    return samples.sample_keys(_deliverable(inp), ordered=ordered)


def _resolution(inp: Inputs, ordered: bool = False) -> DataFrame:
    return inventory.table_file_resolution(_keys(inp, ordered), inp.tree_files)


# ----------------------------------------------------------- sample sheets ---


def deliverable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequenced filter and sediment samples of batches 001 and 002."""
    return _deliverable(Inputs(spark, data_dir))


def discarded_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows of batches 001 and 002 that were never sequenced."""
    inp = Inputs(spark, data_dir)
    return samples.discarded_samples(inp.run_info, inp.tracker)


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One key row per run id of the deliverable samples."""
    return _keys(Inputs(spark, data_dir), ordered=True)


def duplicate_sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ids and sample codes on more than one deliverable row."""
    return samples.duplicate_sample_keys(_deliverable(Inputs(spark, data_dir)))


def lost_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliverable rows whose sample code is absent from the keys."""
    inp = Inputs(spark, data_dir)
    deliverable = _deliverable(inp)
    return samples.lost_samples(deliverable, samples.sample_keys(deliverable, ordered=False))


def sample_key_count_check(spark: SparkSession, data_dir: str, expected: int = DEFAULT_EXPECTED_KEYS) -> DataFrame:
    """Number of sample keys against the expected number."""
    return samples.key_count_check(_keys(Inputs(spark, data_dir)), expected)


def reads_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run id and prefix of every run-sheet row."""
    return samples.reads_name_parts(Inputs(spark, data_dir).run_info)


# ------------------------------------------------------------- file lookup ---


def table_file_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root supplying each key's file of each kind, if any."""
    return _resolution(Inputs(spark, data_dir)).select(*inventory.RESOLUTION_COLUMNS)


def missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected summary files that no root holds."""
    return inventory.missing_tables(_resolution(Inputs(spark, data_dir)))


def samples_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples found and missing per kind."""
    return inventory.samples_per_kind(_resolution(Inputs(spark, data_dir)))


def shadowed_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in both table roots, where the second copy is ignored."""
    return inventory.shadowed_table_files(Inputs(spark, data_dir).tree_files)


# --------------------------------------------------------- combined tables ---


def _file_bound(inp: Inputs, n_kinds: int) -> int:
    """Upper bound on chosen files: each sample key comes from its own run-sheet row,
    and a key has at most one file per kind. Parquet counts rows from file metadata."""
    return n_kinds * inp.run_info.count()


def _parsed(inp: Inputs, kind: str, ordered: bool = False) -> DataFrame:
    files = summaries.chosen_files(_resolution(inp, ordered), kind)
    bound = _file_bound(inp, 1)
    if kind in TAXONOMY_KINDS:
        return summaries.parsed_taxonomy(inp.taxonomy_lines, files, max_files=bound)
    return summaries.parsed_functional(inp.summary_lines, files, kind, max_files=bound)


def combined_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The combined table of one kind."""
    parsed = _parsed(Inputs(spark, data_dir), kind)
    if kind in TAXONOMY_KINDS:
        return summaries.combined_taxonomy(parsed)
    return summaries.combined_functional(parsed, kind)


def quarantine(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Lines of the chosen files of one kind that could not become a row."""
    parsed = _parsed(Inputs(spark, data_dir), kind)
    if kind in TAXONOMY_KINDS:
        return summaries.taxonomy_quarantine(parsed)
    return summaries.functional_quarantine(parsed)


def combined_lsu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined LSU taxonomy table."""
    return combined_table(spark, data_dir, "LSU")


def combined_ssu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined SSU taxonomy table."""
    return combined_table(spark, data_dir, "SSU")


def combined_go(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined GO table."""
    return combined_table(spark, data_dir, "go")


def combined_go_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined GO slim table."""
    return combined_table(spark, data_dir, "go_slim")


def combined_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined InterPro table."""
    return combined_table(spark, data_dir, "ips")


def combined_ko(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined KEGG ortholog table."""
    return combined_table(spark, data_dir, "ko")


def combined_pfam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined Pfam table."""
    return combined_table(spark, data_dir, "pfam")


def ordered_combined_ssu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined SSU rows sorted by sample (sheet order), then by line within the file."""
    parsed = _parsed(Inputs(spark, data_dir), "SSU", ordered=True)
    good = parsed.where(F.col("reason").isNull())
    return good.select("sample_ord", "line_no", *summaries.TAXONOMY_COLUMNS).orderBy("sample_ord", "line_no")


def all_kinds_parsed(inp: Inputs, resolution: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed taxonomy and functional lines of every kind, one scan per family."""
    found = resolution.where(F.col("found")).select(
        F.concat(F.col("root"), F.lit("/"), F.col("rel_path")).alias("path"), "run_id", "ref_code", "sample_ord", "kind"
    )
    tax = summaries.parsed_taxonomy(
        inp.taxonomy_lines, found.where(F.col("kind").isin(*TAXONOMY_KINDS)), max_files=_file_bound(inp, len(TAXONOMY_KINDS))
    )
    fun = summaries.parsed_functional(
        inp.summary_lines, found.where(F.col("kind").isin(*FUNCTIONAL_KINDS)),
        max_files=_file_bound(inp, len(FUNCTIONAL_KINDS)),
    )
    return tax, fun


def rows_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and quarantined lines of each combined table."""
    inp = Inputs(spark, data_dir)
    tax, fun = all_kinds_parsed(inp, _resolution(inp))
    counts = tax.select("kind", "reason").unionByName(fun.select("kind", "reason")).groupBy("kind").agg(
        F.count_if(F.col("reason").isNull()).alias("n_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
    )
    out = inventory.kinds_frame(spark).join(counts, "kind", "left")
    return out.select(
        "kind", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_quarantined")]
    )


def sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and kind: rows, total abundance and distinct features, a first quality check of each sample."""
    inp = Inputs(spark, data_dir)
    tax, fun = all_kinds_parsed(inp, _resolution(inp))
    return summaries.sample_totals(tax, fun)


# ------------------------------------------------------- lines and headers ---


def lineage_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct lineage text split into ranks, flagged when invalid."""
    return summaries.lineage_ranks(Inputs(spark, data_dir).taxonomy_lines)


def taxonomy_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header binding and size of every taxonomy file."""
    return summaries.taxonomy_file_headers(Inputs(spark, data_dir).taxonomy_lines)


def malformed_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functional summary lines that cannot become a combined row."""
    return summaries.malformed_summary_lines(Inputs(spark, data_dir).summary_lines)


def malformed_taxonomy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy data lines that cannot become a combined row."""
    return summaries.malformed_taxonomy_lines(Inputs(spark, data_dir).taxonomy_lines)


# ------------------------------------------------------------- the job ---


def stage_by_kind(spark: SparkSession, taxonomy: DataFrame, functional: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the parsed lines of both families once, partitioned by kind, and return each kind's part."""
    shared = ["kind", "line_id", "path", "line_no", "run_id", "sample_ord", "reason"]
    parts = {}
    for family, kinds, parsed, cols in (
        ("taxonomy", TAXONOMY_KINDS, taxonomy, summaries.TAXONOMY_COLUMNS),
        ("functional", FUNCTIONAL_KINDS, functional, ("ref_code", "_fields", "abundance", "text")),
    ):
        staged = parsed.select(*shared, *cols)
        if "text" in cols:  # only kept where the line is quarantined
            staged = staged.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text")))
        target = os.path.join(folder, family)
        write_parquet_by(staged, "kind", target, len(kinds))
        rows = spark.read.schema(staged.schema).parquet(target)
        parts.update({kind: rows.where(F.col("kind") == kind) for kind in kinds})
    return parts


def write_tables(
    spark: SparkSession, parts: dict[str, DataFrame], out: str, stem: str, ordered: bool = False
) -> tuple[list[tuple[str, int, int]], DataFrame]:
    """Write each kind's staged lines as Parquet and CSV; returns the rows written of both, and the quarantined lines."""
    quarantined = []
    written = []
    for kind in KINDS:
        part = parts[kind]
        if ordered:
            part = part.orderBy("sample_ord", "line_no")
        if kind in TAXONOMY_KINDS:
            table = summaries.combined_taxonomy(part)
            quarantined.append(summaries.taxonomy_quarantine(part).withColumn("kind", F.lit(kind)))
        else:
            table = summaries.combined_functional(part, kind)
            quarantined.append(
                summaries.functional_quarantine(part).drop("text").withColumn("kind", F.lit(kind))
            )
        pq = os.path.join(out, f"{stem}.{kind}.parquet")
        n_parquet = write_parquet(table, pq)
        # The CSV copy is read from the written Parquet; an ordered table is written
        # from its sorted plan instead, since reading files back does not keep order.
        n_csv = write_csv(table if ordered else spark.read.parquet(pq), os.path.join(out, f"{stem}.{kind}.csv"))
        written.append((kind, n_parquet, n_csv))

    q = quarantined[0]
    for other in quarantined[1:]:
        q = q.unionByName(other)
    return written, q


def run_combine(
    spark: SparkSession,
    data_dir: str | Tables,
    output_dir: str | None = None,
    stem: str = DEFAULT_STEM,
    expected_keys: int = DEFAULT_EXPECTED_KEYS,
    ordered: bool = False,
    roots: Sequence[str] = inventory.DEFAULT_TABLE_ROOTS,
) -> DataFrame:
    """Run the whole combine job and return its per-kind report.

    ``data_dir`` is a folder of staged input tables or a ``Tables`` of DataFrames
    (see ``run_combine_on_storage``); ``roots`` are the table roots in search order.

    With ``ordered`` the rows of each table are written grouped by sample in sheet
    order, then in line order within the file (a sort per table); by default they are
    written in whatever order the scan gives, which needs no sort.

    Writes under ``output_dir`` (a fresh folder under the shared checkpoint folder
    by default):

    * ``<stem>.<kind>.parquet`` and ``<stem>.<kind>.csv`` for the seven kinds;
    * ``reports/table_files.parquet`` (which root supplied each file, and which are
      missing), ``reports/quarantine.parquet`` and ``reports/issues.parquet``
      (key count and lost samples).

    The chosen-file table is written first and read back, which cuts the lineage of
    everything after it; the parsed lines of each family are staged once,
    partitioned by kind, so each input line table is scanned once.
    """
    inp = data_dir if isinstance(data_dir, Tables) else Inputs(spark, data_dir)
    out = output_dir or fresh_output_dir(spark, "combine")
    reports = os.path.join(out, "reports")
    staging = os.path.join(out, "_staging")

    deliverable = samples.deliverable_samples(inp.run_info, inp.tracker)
    keys = samples.sample_keys(deliverable, ordered=ordered)
    resolution = inventory.table_file_resolution(keys, inp.tree_files, roots)
    resolution.write.mode("overwrite").parquet(os.path.join(reports, "table_files.parquet"))
    resolution = spark.read.parquet(os.path.join(reports, "table_files.parquet"))

    issues = _combine_issues(deliverable, keys, expected_keys)
    issues.write.mode("overwrite").parquet(os.path.join(reports, "issues.parquet"))

    parts = stage_by_kind(spark, *all_kinds_parsed(inp, resolution), staging)

    written, quarantined = write_tables(spark, parts, out, stem, ordered)
    quarantined.write.mode("overwrite").parquet(os.path.join(reports, "quarantine.parquet"))

    rows = spark.createDataFrame(written, "kind string, rows_written bigint, rows_csv bigint")
    coverage = inventory.samples_per_kind(resolution)
    report = coverage.join(rows, "kind", "left").select(
        "kind",
        F.col("n_found").alias("samples_found"),
        F.col("n_missing").alias("samples_missing"),
        "rows_written",
        (F.col("rows_written") == F.col("rows_csv")).alias("_same"),
    )
    mismatch = report.where(~F.col("_same")).select(
        F.lit("csv_parquet_rows").alias("check"), F.col("kind").alias("key"), F.lit("error").alias("severity"),
        F.lit("CSV and Parquet row counts differ").alias("detail"),
    )
    mismatch.write.mode("append").parquet(os.path.join(reports, "issues.parquet"))
    return report.drop("_same")


def _combine_issues(deliverable: DataFrame, keys: DataFrame, expected: int) -> DataFrame:
    """Key-count and lost-sample problems as ``(check, key, severity, detail)`` rows."""
    count = samples.key_count_check(keys, expected).where(~F.col("ok")).select(
        F.lit("key_count").alias("check"),
        F.lit(None).cast("string").alias("key"),
        F.lit("error").alias("severity"),
        F.format_string("%d sample keys, expected %d", F.col("n_keys"), F.col("expected")).alias("detail"),
    )
    lost = samples.lost_samples(deliverable, keys).select(
        F.lit("lost_sample").alias("check"),
        F.col("ref_code").alias("key"),
        F.lit("error").alias("severity"),
        F.concat(F.lit("deliverable row lost: "), F.col("reason")).alias("detail"),
    )
    return count.unionByName(lost)


def run_combine_on_storage(
    spark: SparkSession,
    run_info_sheets: dict[int, str],
    tracker_sheet: str,
    roots: Sequence[str],
    output_dir: str | None = None,
    stem: str = DEFAULT_STEM,
    expected_keys: int = DEFAULT_EXPECTED_KEYS,
    ordered: bool = False,
) -> DataFrame:
    """Run the combine job on raw inputs: CSV sheets and folders of per-sample summary files.

    ``run_info_sheets`` maps a batch number to its run-information sheet;
    ``tracker_sheet`` is the sample tracker (its first column, an index, is dropped);
    ``roots`` are the table roots in search order, each holding
    ``<source_mat_id>-tables/`` folders. The roots are listed with Spark tasks and
    the summary files read with a glob per root and family, so no file list passes
    through the driver. Returns the per-kind report of ``run_combine``.
    """
    from ..sources.files import read_batch_sheets, read_sheet, read_text_lines
    from ..sources.storage import list_tree

    roots = [r.rstrip("/") for r in roots]
    listing = list_tree(spark, roots)
    files = listing.where(~F.col("is_dir") & F.col("rel_path").rlike(r"^[^/]+-tables/[^/]+$"))

    def lines_of(pattern: str, name_regex: str) -> DataFrame:
        present = files.where(F.col("name").rlike(name_regex)).select("root").distinct().collect()
        globs = [f"{r.root}/*-tables/{pattern}" for r in present]
        if not globs:
            return spark.createDataFrame([], "line_id bigint, path string, line_no bigint, text string")
        return read_text_lines(spark, globs)

    tables = Tables(
        spark,
        run_info=read_batch_sheets(spark, run_info_sheets),
        tracker=read_sheet(spark, tracker_sheet, drop_index=True),
        tree_files=listing,
        taxonomy_lines=lines_of("*.merged_*.fasta.mseq.tsv", r"\.merged_[^.]+\.fasta\.mseq\.tsv$"),
        summary_lines=lines_of("*.merged.summary.*", r"\.merged\.summary\.[^.]+$"),
    )
    return run_combine(spark, tables, output_dir, stem, expected_keys, ordered, roots)


def combine_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole combine job with default parameters; returns the per-kind report."""
    report = run_combine(spark, data_dir)
    return report
