"""Completeness of prepared run trees, and how they become crates.

A prepared run lives in ``<run_id>/`` with ``config.yml``, the run YAML and a
``results/`` folder. These operators check it against the required file list,
plan the I5 chunk merge, classify sequence and RNA files, and plan the crate's
layout, upload list and clean-up. Nothing is moved or deleted: each plan is a table
that a writer can carry out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import base_name
from .ranking import first_by

PREPARED_ROOT = "/vol/prepared"

# Files every run's results/ folder must hold; '{P}' stands for the run's prefix.
REQUIRED_RESULT_FILES = (
    "fastp.html",
    "RNA-counts",
    "final.contigs.fa.bz2",
    "functional-annotation/stats/go.stats",
    "functional-annotation/stats/interproscan.stats",
    "functional-annotation/stats/ko.stats",
    "functional-annotation/stats/orf.stats",
    "functional-annotation/stats/pfam.stats",
    "taxonomy-summary/LSU/krona.html",
    "taxonomy-summary/SSU/krona.html",
    "functional-annotation/{P}.merged_CDS.I5.tsv.gz",
    "functional-annotation/{P}.merged.hmm.tsv.gz",
    "functional-annotation/{P}.merged.summary.go",
    "functional-annotation/{P}.merged.summary.go_slim",
    "functional-annotation/{P}.merged.summary.ips",
    "functional-annotation/{P}.merged.summary.ko",
    "functional-annotation/{P}.merged.summary.pfam",
    "functional-annotation/{P}.merged.emapper.summary.eggnog",
    "taxonomy-summary/LSU/{P}.merged_LSU.fasta.mseq.gz",
    "taxonomy-summary/LSU/{P}.merged_LSU.fasta.mseq_hdf5.biom",
    "taxonomy-summary/LSU/{P}.merged_LSU.fasta.mseq_json.biom",
    "taxonomy-summary/LSU/{P}.merged_LSU.fasta.mseq.tsv",
    "taxonomy-summary/LSU/{P}.merged_LSU.fasta.mseq.txt",
    "taxonomy-summary/SSU/{P}.merged_SSU.fasta.mseq.gz",
    "taxonomy-summary/SSU/{P}.merged_SSU.fasta.mseq_hdf5.biom",
    "taxonomy-summary/SSU/{P}.merged_SSU.fasta.mseq_json.biom",
    "taxonomy-summary/SSU/{P}.merged_SSU.fasta.mseq.tsv",
    "taxonomy-summary/SSU/{P}.merged_SSU.fasta.mseq.txt",
)
OPTIONAL_RESULT_FILES = ("functional-annotation/{P}.merged.emapper.summary.eggnog",)
I5_FILE = "functional-annotation/{P}.merged_CDS.I5.tsv.gz"
RUN_CONFIG = "config.yml"
PREFIX_TOKEN = "{prefix}"

# Sequence files directly in results/: class and the pattern the name must match
# in full after the prefix, in the order they are tried.
SEQUENCE_FILE_RULES = (
    ("forward_reads", r"_[A-Za-z0-9]+_[0-9]_1_[A-Za-z0-9]+\.[A-Za-z0-9]+_clean\.fastq\.trimmed\.fasta\.bz2"),
    ("forward_qc", r"_[A-Za-z0-9]+_[0-9]_1_[A-Za-z0-9]+\.[A-Za-z0-9]+_clean\.fastq\.trimmed\.qc_summary"),
    ("reverse_reads", r"_[A-Za-z0-9]+_[0-9]_2_[A-Za-z0-9]+\.[A-Za-z0-9]+_clean\.fastq\.trimmed\.fasta\.bz2"),
    ("reverse_qc", r"_[A-Za-z0-9]+_[0-9]_2_[A-Za-z0-9]+\.[A-Za-z0-9]+_clean\.fastq\.trimmed\.qc_summary"),
    ("cds_protein", r"\.merged_CDS\.faa\.bz2"),
    ("cds_nucleotide", r"\.merged_CDS\.ffn\.bz2"),
    ("cmsearch", r"\.merged\.cmsearch\.all\.tblout\.deoverlapped\.bz2"),
    ("merged_reads", r"\.merged\.fasta\.bz2"),
    ("motus", r"\.merged\.motus\.tsv\.bz2"),
    ("merged_qc", r"\.merged\.qc_summary"),
    ("unfiltered_reads", r"\.merged\.unfiltered_fasta\.bz2"),
)
EXPECTED_SEQUENCE_FILES = 11
BZIP2_MEDIA_TYPE = "application/x-bzip2"
TEXT_MEDIA_TYPE = "text/plain"
# Files a crate folder keeps once its data are uploaded.
RETAINED_NAMES = ("ro-crate-metadata.json", ".gitignore")
RETAINED_SUFFIX = ".dvc"
I5_CHUNK_NAME = r"\.merged_CDS\.I5_[0-9]+\.tsv\.gz$"
CHUNK_MARKER_SUFFIX = ".chunks"


def _files(tree_files: DataFrame, root: str = PREPARED_ROOT) -> DataFrame:
    return tree_files.where((F.col("root") == root) & ~F.col("is_dir"))


def prepared_runs(run_settings: DataFrame, resolved: DataFrame, tree_files: DataFrame, root: str = PREPARED_ROOT) -> DataFrame:
    """Configured runs that have a prepared folder, with prefix (null when unresolved) and settings."""
    dirs = tree_files.where((F.col("root") == root) & F.col("is_dir")).select(F.col("rel_path").alias("run_id")).distinct()
    runs = run_settings.join(dirs, "run_id", "inner")
    return runs.join(resolved.select("run_id", F.when(F.col("found"), F.col("prefix")).alias("prefix")), "run_id", "left")


def chunk_merge_plan(runs: DataFrame, tree_files: DataFrame, root: str = PREPARED_ROOT) -> DataFrame:
    """Ordered I5 chunks to concatenate, for each resolved run whose I5 table is split.

    ``runs`` are prepared runs with a prefix. Chunks are ordered by their number,
    not by listing order; a run with no chunks is ``missing``.
    """
    runs = runs.where(F.col("prefix").isNotNull()).select("run_id", "prefix")
    files = _files(tree_files, root).select(
        F.substring_index("rel_path", "/", 1).alias("run_id"), "rel_path", "name",
        F.regexp_extract("rel_path", r"^[^/]+/(.*)/[^/]*$", 1).alias("_dir"),
    ).where(F.col("_dir") == "results/functional-annotation")
    joined = runs.join(files, "run_id", "inner")
    stem = F.concat(F.col("prefix"), F.lit(".merged_CDS.I5_"))
    middle = F.expr("substr(name, length(prefix) + 16, length(name) - length(prefix) - 15 - 7)")
    is_chunk = F.col("name").startswith(stem) & F.col("name").endswith(".tsv.gz") & middle.rlike("^[0-9]+$")
    per_run = joined.groupBy("run_id").agg(
        F.bool_or(F.col("name") == F.concat(F.col("prefix"), F.lit(".merged_CDS.I5.tsv.chunks"))).alias("_marker"),
        F.bool_or(F.col("name") == F.concat(F.col("prefix"), F.lit(".merged_CDS.I5.tsv.gz"))).alias("_merged"),
        F.array_sort(
            F.collect_list(F.when(is_chunk, F.struct(*_number_order(middle), F.col("rel_path").alias("p"))))
        ).alias("_chunks"),
    )
    plan = runs.join(per_run, "run_id", "left")
    chunked = F.coalesce(F.col("_marker"), F.lit(False)) | ~F.coalesce(F.col("_merged"), F.lit(False))
    chunks = F.coalesce(F.transform("_chunks", lambda c: c["p"]), F.array().cast("array<string>"))
    out = plan.where(chunked).select(
        "run_id",
        F.concat(F.col("run_id"), F.lit("/results/functional-annotation/"), F.col("prefix"), F.lit(".merged_CDS.I5.tsv.gz")).alias(
            "target_rel_path"
        ),
        chunks.alias("chunks"),
    )
    return out.select(
        "run_id", "target_rel_path", "chunks", F.size("chunks").cast("int").alias("n_chunks"),
        F.when(F.size("chunks") > 0, F.lit("merge")).otherwise(F.lit("missing")).alias("status"),
    )


def _number_order(digits: F.Column) -> list[F.Column]:
    """Sort keys that order digit strings by numeric value at any length: digit count, then the digits."""
    trimmed = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    return [F.length(trimmed).alias("n_digits"), trimmed.alias("digits")]


def check_required_files(runs: DataFrame, tree_files: DataFrame, chunk_plan: DataFrame) -> DataFrame:
    """Status of every required path of every prepared run.

    ``present``, ``from_chunks`` (I5 table rebuilt from chunks), ``optional_absent``,
    ``waived`` (base name in the run's ``missing_files``, ``{prefix}`` read as the
    prefix; never the run YAML) or ``missing``.
    """
    templates = F.array(
        *[
            F.struct(F.lit(f"results/{t}").alias("t"), F.lit(t in OPTIONAL_RESULT_FILES).alias("optional"),
                     F.lit(t == I5_FILE).alias("i5"), F.lit(False).alias("run_yaml"))
            for t in REQUIRED_RESULT_FILES
        ],
        F.struct(F.lit(RUN_CONFIG).alias("t"), F.lit(False).alias("optional"), F.lit(False).alias("i5"), F.lit(False).alias("run_yaml")),
        F.struct(F.lit("{run_parameter}.yml").alias("t"), F.lit(False).alias("optional"), F.lit(False).alias("i5"), F.lit(True).alias("run_yaml")),
    )
    exploded = runs.select("run_id", "prefix", "run_parameter", "missing_files", F.explode(templates).alias("r"))
    path = F.replace(
        F.replace(F.col("r.t"), F.lit("{P}"), F.coalesce(F.col("prefix"), F.lit("{P}"))),
        F.lit("{run_parameter}"),
        F.coalesce(F.col("run_parameter"), F.lit("")),
    )
    rows = exploded.select(
        "run_id", "prefix", "missing_files", "r.*", F.concat(F.col("run_id"), F.lit("/"), path).alias("rel_path")
    ).where(F.col("prefix").isNotNull() | ~F.col("t").contains("{P}"))
    present = _files(tree_files).select("rel_path", F.lit(True).alias("_present")).distinct()
    merge = chunk_plan.where(F.col("status") == "merge").select("run_id", F.lit(True).alias("_merge"))
    checked = rows.join(present, "rel_path", "left").join(merge, "run_id", "left")
    waivers = F.transform(
        F.coalesce(F.col("missing_files"), F.array().cast("array<string>")),
        lambda x: F.replace(x, F.lit(PREFIX_TOKEN), F.coalesce(F.col("prefix"), F.lit(PREFIX_TOKEN))),
    )
    waived = ~F.col("run_yaml") & F.coalesce(F.array_contains(waivers, base_name("rel_path")), F.lit(False))
    status = (
        F.when(F.col("_present").isNotNull(), F.lit("present"))
        .when(F.col("i5") & F.col("_merge").isNotNull(), F.lit("from_chunks"))
        .when(F.col("optional"), F.lit("optional_absent"))
        .when(waived, F.lit("waived"))
        .otherwise(F.lit("missing"))
    )
    return checked.select("run_id", "rel_path", status.alias("status"), F.col("run_yaml"))


def incomplete_runs(checked: DataFrame) -> DataFrame:
    """Runs with missing required files and the sorted base names of what is missing."""
    missing = checked.where(F.col("status") == "missing").groupBy("run_id").agg(
        F.array_sort(F.collect_list(base_name("rel_path"))).alias("missing")
    )
    return missing.select("run_id", "missing", F.size("missing").cast("int").alias("n_missing"))


def _direct_result_files(runs: DataFrame, tree_files: DataFrame) -> DataFrame:
    files = _files(tree_files).select(
        F.substring_index("rel_path", "/", 1).alias("run_id"), "rel_path", "name"
    ).where(F.col("rel_path") == F.concat(F.col("run_id"), F.lit("/results/"), F.col("name")))
    return runs.where(F.col("prefix").isNotNull()).select("run_id", "prefix").join(files, "run_id", "inner")


def sequence_class(name: F.Column, prefix: F.Column, rules: Sequence[tuple[str, str]] = SEQUENCE_FILE_RULES) -> F.Column:
    """Class of a sequence file name: the first rule whose pattern matches the rest after the prefix."""
    rest = name.substr(F.length(prefix) + 1, F.lit(1 << 30))
    out = None
    for cls, pattern in rules:
        cond = name.startswith(prefix) & rest.rlike(f"^(?:{pattern})$")
        out = F.when(cond, F.lit(cls)) if out is None else out.when(cond, F.lit(cls))
    return out


def classify_sequence_files(runs: DataFrame, tree_files: DataFrame, rules: Sequence[tuple[str, str]] = SEQUENCE_FILE_RULES) -> DataFrame:
    """Class and media type of every file starting with the prefix directly in ``results/``."""
    files = _direct_result_files(runs, tree_files).where(F.col("name").startswith(F.col("prefix")))
    cls = sequence_class(F.col("name"), F.col("prefix"), rules)
    media = F.when(cls.isNull(), F.lit(None)).when(F.col("name").endswith(".bz2"), F.lit(BZIP2_MEDIA_TYPE)).otherwise(
        F.lit(TEXT_MEDIA_TYPE)
    )
    return files.select("run_id", "name", cls.alias("class"), media.cast("string").alias("media_type"), "rel_path")


def sequence_file_count(runs: DataFrame, classified: DataFrame, expected: int = EXPECTED_SEQUENCE_FILES) -> DataFrame:
    """Sequence files per run (runs with none included) and whether there are exactly ``expected``."""
    counts = classified.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("class").isNull()).alias("_unknown"))
    joined = runs.select("run_id").join(counts, "run_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    return joined.select("run_id", n.alias("n_files"), (n == expected).alias("ok"), F.coalesce(F.col("_unknown"), F.lit(0)).alias("n_unclassified"))


def rna_labels(tree_files: DataFrame) -> DataFrame:
    """RNA type and Rfam accession of each predicted-RNA file of a prepared run."""
    files = _files(tree_files).select(F.substring_index("rel_path", "/", 1).alias("run_id"), "rel_path", "name").where(
        F.col("rel_path") == F.concat(F.col("run_id"), F.lit("/results/sequence-categorisation/"), F.col("name"))
    )
    rna_type = F.substring_index("name", ".", 1)
    accession = F.when(rna_type != "5_8S", F.split_part(F.col("name"), F.lit("."), F.lit(2)))
    return files.select("run_id", "name", rna_type.alias("rna_type"), accession.alias("rfam_accession"), "rel_path")


def effective_manifest(checked: DataFrame, rna: DataFrame, classified: DataFrame) -> DataFrame:
    """Files each crate must contain, with the first source that lists them."""
    required = checked.where(F.col("status").isin("present", "from_chunks")).select(
        "run_id", "rel_path", F.when(F.col("run_yaml"), F.lit("run_yaml")).otherwise(F.lit("required")).alias("source"),
        F.lit(1).alias("_p"),
    )
    rnas = rna.select("run_id", "rel_path", F.lit("rna").alias("source"), F.lit(2).alias("_p"))
    seqs = classified.where(F.col("class").isNotNull()).select("run_id", "rel_path", F.lit("sequence").alias("source"), F.lit(3).alias("_p"))
    union = required.unionByName(rnas).unionByName(seqs)
    return first_by(union, ["run_id", "rel_path"], ["_p"], ["source"])


def crate_layout_plan(runs: DataFrame, tree_files: DataFrame, manifest: DataFrame, with_sequences: bool = True) -> DataFrame:
    """Where each entry directly in ``results/`` goes in the crate: ``move``, ``drop`` or ``error``."""
    entries = tree_files.where(F.col("root") == PREPARED_ROOT).select(
        F.substring_index("rel_path", "/", 1).alias("run_id"), "rel_path", "name", "is_dir"
    ).where(F.col("rel_path") == F.concat(F.col("run_id"), F.lit("/results/"), F.col("name")))
    entries = entries.join(runs.select("run_id"), "run_id", "inner")
    listed = manifest.select("run_id", "rel_path", F.lit(True).alias("_listed"))
    joined = entries.join(listed, ["run_id", "rel_path"], "left")
    to_top = F.concat(F.col("run_id"), F.lit("/"), F.col("name"))
    is_file = ~F.col("is_dir")
    action = (
        F.when(F.col("is_dir"), F.lit("move"))
        .when(F.col("name") == "fastp.html", F.lit("move"))
        .when(F.col("name") == "RNA-counts", F.lit("move"))
        .when(F.col("name").endswith(CHUNK_MARKER_SUFFIX), F.lit("drop"))
        .when(F.lit(not with_sequences), F.lit("drop"))
        .when(F.col("_listed").isNotNull(), F.lit("move"))
        .otherwise(F.lit("error"))
    )
    dst = (
        F.when(is_file & (F.col("name") == "RNA-counts"), F.concat(F.col("run_id"), F.lit("/taxonomy-summary/RNA-counts")))
        .when(action == "move", to_top)
    )
    return joined.select("run_id", F.col("rel_path").alias("src"), dst.alias("dst"), action.alias("action"))


def crate_path(rel_path: F.Column, run_id: F.Column) -> F.Column:
    """Path of a prepared file inside its crate: without ``<run_id>/`` and ``results/``;
    ``RNA-counts`` goes to ``taxonomy-summary/``."""
    inner = rel_path.substr(F.length(run_id) + 2, F.lit(1 << 30))
    stripped = F.when(inner.startswith("results/"), inner.substr(F.lit(9), F.lit(1 << 30))).otherwise(inner)
    return F.when(stripped == "RNA-counts", F.lit("taxonomy-summary/RNA-counts")).otherwise(stripped)


def upload_manifest(manifest: DataFrame, layout: DataFrame, resolved: DataFrame) -> DataFrame:
    """Storage paths to upload per crate: ``<source_mat_id>/<crate path>`` of each kept file."""
    moved = layout.where(F.col("action") == "move").select("run_id", F.col("src").alias("rel_path"), F.lit(True).alias("_moved"))
    direct = F.col("rel_path") == F.concat(F.col("run_id"), F.lit("/results/"), base_name("rel_path"))
    kept = manifest.join(moved, ["run_id", "rel_path"], "left").where(~direct | F.col("_moved").isNotNull())
    samples = resolved.where(F.col("found")).select("run_id", "source_mat_id")
    joined = kept.join(samples, "run_id", "inner")
    return joined.select(
        "run_id", F.concat(F.col("source_mat_id"), F.lit("/"), crate_path(F.col("rel_path"), F.col("run_id"))).alias("path")
    ).distinct()


def retention_plan(tree_files: DataFrame) -> DataFrame:
    """Keep or drop for every file of the prepared crates once data are uploaded."""
    files = _files(tree_files)
    chunkish = F.col("name").rlike(I5_CHUNK_NAME) | F.col("name").endswith(CHUNK_MARKER_SUFFIX)
    keep = F.col("name").isin(*RETAINED_NAMES) | F.col("name").endswith(RETAINED_SUFFIX)
    action = F.when(chunkish, F.lit("drop")).when(keep, F.lit("keep")).otherwise(F.lit("drop"))
    return files.select("file_id", "rel_path", action.alias("action"))
