"""Validating and enriching configured runs before they are packaged.

Each configured run (``run_settings``) is checked (run id, settings), resolved to its
sample through the run sheets, routed to the run-track sheet of its environment for
creator and workflow version, and given its sequence-archive accession and raw-read
links. Every step returns a status column instead of stopping at the first problem,
so one pass reports on all runs.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_setting_is_valid, publication_date
from ..functions.names import is_run_id, prefix_of, run_id_of_reads_name
from .ranking import first_by

# Environment packages of the sampling log and the run-track sheet each one uses.
ENV_SHEETS = {"water_column": "filters", "soft_sediment": "sediments"}
# Creator codes and workflow versions that may appear in the run-track sheets.
KNOWN_CREATORS = ("LABA", "LABB")
KNOWN_VERSIONS = ("1.0", "develop (5e1b0aa)")
DEFAULT_CREATOR = "LABA"
DEFAULT_VERSION = "develop (5e1b0aa)"
# Raw-read links are served over https from the archive's ftp paths.
LINK_SCHEME = "https://"


def valid_run_ids(run_settings: DataFrame) -> DataFrame:
    """``valid`` when the run id's last ``.`` token holds the sequencing index (``UDI``)."""
    return run_settings.select("run_id", is_run_id("run_id").alias("valid"))


def resolve_run_ids(run_ids: DataFrame, run_info: DataFrame) -> DataFrame:
    """Sample of each run id: the first run-sheet row (batch, row order) whose
    sequencing name ends with exactly that run id.

    ``run_ids`` has a ``run_id`` column; returns ``run_id, ref_code, prefix,
    batch_number, source_mat_id, found``. An equi-join on the extracted run id, so
    ``FC1.UDI20`` never matches ``..._FC1.UDI205``.
    """
    named = run_info.where(F.col("reads_name").isNotNull()).select(
        run_id_of_reads_name("reads_name").alias("run_id"),
        "ref_code",
        prefix_of("reads_name").alias("prefix"),
        "batch_number",
        "source_mat_id",
        "row_ord",
    )
    firsts = first_by(named, ["run_id"], ["batch_number", "row_ord"], ["ref_code", "prefix", "batch_number", "source_mat_id"])
    joined = run_ids.select("run_id").join(firsts.withColumn("_hit", F.lit(True)), "run_id", "left")
    return joined.select(
        "run_id", "ref_code", "prefix", "batch_number", "source_mat_id", F.coalesce("_hit", F.lit(False)).alias("found")
    )


def resolve_runs(run_settings: DataFrame, run_info: DataFrame) -> DataFrame:
    """``resolve_run_ids`` for every configured run."""
    return resolve_run_ids(run_settings.select("run_id"), run_info)


def settings_violations(run_settings: DataFrame) -> DataFrame:
    """Sorted list of failed setting checks per run, and ``ok`` when there is none."""
    checks = F.array(
        F.when(F.coalesce(F.col("run_parameter"), F.lit("")) == "", F.lit("run_parameter")),
        F.when(F.coalesce(F.exists("missing_files", lambda x: x.isNull()), F.lit(False)), F.lit("missing_files")),
        F.when(~date_setting_is_valid("date_published"), F.lit("date_published")),
    )
    violations = F.array_sort(F.array_compact(checks))
    return run_settings.select("run_id", violations.alias("violations"), (F.size(violations) == 0).alias("ok"))


def publication_dates(run_settings: DataFrame, today: _dt.date | str) -> DataFrame:
    """Date to publish each run under: the configured date, or ``today`` for ``None``."""
    return run_settings.select(
        "run_id",
        publication_date("date_published", today).alias("date_published"),
        date_setting_is_valid("date_published").alias("valid"),
    )


def route_run_track(resolved: DataFrame, logsheet: DataFrame, run_track: DataFrame) -> DataFrame:
    """Environment, run-track sheet, creator and version of each resolved run.

    The first logsheet row of the sample gives the environment, which picks the
    sheet; the first row of that sheet for the sample gives creator and version.
    """
    runs = resolved.where(F.col("found")).select("run_id", "ref_code")
    env = first_by(logsheet.where(F.col("ref_code").isNotNull()), ["ref_code"], ["row_ord"], ["env_package"]).withColumn(
        "_logged", F.lit(True)
    )
    track = first_by(
        run_track.where(F.col("ref_code").isNotNull()), ["sheet", "ref_code"], ["row_ord"], ["who", "version"]
    ).withColumn("_tracked", F.lit(True))
    sheet = None
    for pkg, name in ENV_SHEETS.items():
        cond = F.col("env_package") == F.lit(pkg)
        sheet = F.when(cond, F.lit(name)) if sheet is None else sheet.when(cond, F.lit(name))
    routed = runs.join(env, "ref_code", "left").withColumn("sheet", sheet)
    tracked = routed.join(track, ["sheet", "ref_code"], "left")
    status = (
        F.when(F.col("_logged").isNull(), F.lit("no_logsheet"))
        .when(F.col("sheet").isNull(), F.lit("bad_env_package"))
        .when(F.col("_tracked").isNull(), F.lit("no_run_track"))
        .otherwise(F.lit("ok"))
    )
    return tracked.select("run_id", "ref_code", "env_package", "sheet", "who", "version", status.alias("status"))


def attach_provenance(
    routed: DataFrame,
    override: bool = False,
    creators: Sequence[str] = KNOWN_CREATORS,
    versions: Sequence[str] = KNOWN_VERSIONS,
    default_creator: str = DEFAULT_CREATOR,
    default_version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Creator and version codes of each routed run.

    An unknown code (a missing one included) is always an error; a run without a
    run-track row takes the defaults only under ``override``. A plain ``coalesce``
    would hide unknown codes, so known values are tested explicitly.
    """
    known_who = F.coalesce(F.col("who").isin(*creators), F.lit(False))
    known_version = F.coalesce(F.col("version").isin(*versions), F.lit(False))
    tracked = F.col("status") == "ok"
    no_track = F.col("status") == "no_run_track"
    status = (
        F.when(tracked & ~known_who, F.lit("unknown_creator"))
        .when(tracked & ~known_version, F.lit("unknown_version"))
        .when(tracked, F.lit("ok"))
        .when(no_track & F.lit(override), F.lit("default"))
        .otherwise(F.col("status"))
    )
    creator = F.when(tracked, F.col("who")).when(no_track & F.lit(override), F.lit(default_creator))
    version = F.when(tracked, F.col("version")).when(no_track & F.lit(override), F.lit(default_version))
    return routed.select("run_id", creator.alias("creator"), version.alias("version"), status.alias("status"))


def attach_accessions(resolved: DataFrame, accessions: DataFrame) -> DataFrame:
    """Run accession of each resolved run from its own batch's accession sheet."""
    runs = resolved.where(F.col("found")).select("run_id", "ref_code", "batch_number")
    firsts = first_by(
        accessions.where(F.col("ref_code").isNotNull()),
        ["batch_number", "ref_code"],
        ["row_ord"],
        ["ena_accession_number_run_metag"],
    ).withColumn("_row", F.lit(True))
    joined = runs.join(firsts, ["batch_number", "ref_code"], "left")
    acc = F.col("ena_accession_number_run_metag")
    status = F.when(F.col("_row").isNull(), F.lit("no_row")).when(acc.isNull(), F.lit("no_accession")).otherwise(F.lit("ok"))
    return joined.select("run_id", acc.alias("accession"), status.alias("status"))


def accession_url(accession, base: str = "https://www.ebi.ac.uk/ena/browser/view/") -> F.Column:
    """Browser page of a run accession."""
    return F.concat(F.lit(base), F.col(accession) if isinstance(accession, str) else accession)


def read_links(accessions: DataFrame, file_reports: DataFrame) -> DataFrame:
    """Forward and reverse raw-read links of every accession, from its file report.

    The report is a JSON array; the first element's ``submitted_ftp`` must hold
    exactly two ``;``-separated paths.
    """
    accs = accessions.where(F.col("ena_accession_number_run_metag").isNotNull()).select(
        F.col("ena_accession_number_run_metag").alias("accession")
    ).distinct()
    reports = file_reports.select("accession", "body", F.lit(True).alias("_report"))
    joined = accs.join(reports, "accession", "left")
    n_elements = F.json_array_length("body")
    ftp = F.get_json_object("body", "$[0].submitted_ftp")
    parts = F.split(ftp, ";")
    status = (
        F.when(F.col("_report").isNull(), F.lit("no_report"))
        .when(n_elements.isNull(), F.lit("bad_json"))
        .when((n_elements == 0) | ftp.isNull(), F.lit("empty"))
        .when(F.size(parts) != 2, F.lit("link_count"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return joined.select(
        "accession",
        F.when(ok, F.concat(F.lit(LINK_SCHEME), F.get(parts, 0))).alias("forward_link"),
        F.when(ok, F.concat(F.lit(LINK_SCHEME), F.get(parts, 1))).alias("reverse_link"),
        status.alias("status"),
    )
