"""Identifiers encoded in names: run ids, prefixes, archive formats, table paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import TAXONOMY_KINDS


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_token(c, sep: str = "_") -> Column:
    """Text after the last ``sep``; the whole text when there is none; null stays null."""
    return F.substring_index(_c(c), sep, -1)


def first_token(c, sep: str = "_") -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_c(c), sep, 1)


def run_id_of_reads_name(c) -> Column:
    """A sequencing name ``<prefix>_<code>_<lane>_<run_id>`` ends with its run id."""
    return last_token(c, "_")


def prefix_of(c) -> Column:
    """The file-name prefix is the first ``_`` token of a name."""
    return first_token(c, "_")


def archive_format(c) -> Column:
    """``zip`` or ``tar`` (bzip2 tar) from the archive name, else null."""
    c = _c(c)
    return F.when(c.endswith(".zip"), F.lit("zip")).when(c.endswith(".tar.bz2"), F.lit("tar"))


def archive_run_id(c) -> Column:
    """Run id in an archive name.

    ``<prefix>_<code>_<lane>_<run_id>.zip`` gives the last ``_`` token without the
    extension; ``<run_id>.tar.bz2`` gives the name without the two extensions.
    Other names have no run id.
    """
    c = _c(c)
    stem_zip = c.substr(F.lit(1), F.length(c) - 4)
    stem_tar = c.substr(F.lit(1), F.length(c) - 8)
    return F.when(c.endswith(".zip"), last_token(stem_zip, "_")).when(c.endswith(".tar.bz2"), stem_tar)


def is_run_id(c) -> Column:
    """A run id's last ``.`` token carries the sequencing index, which contains ``UDI``."""
    return last_token(c, ".").contains("UDI")


def table_file_name(prefix, kind: str) -> Column:
    """File name of a per-sample summary of ``kind``."""
    if kind in TAXONOMY_KINDS:
        return F.concat(_c(prefix), F.lit(f".merged_{kind}.fasta.mseq.tsv"))
    return F.concat(_c(prefix), F.lit(f".merged.summary.{kind}"))


def table_file_name_by_kind(prefix, kind) -> Column:
    """As ``table_file_name`` with the kind given as a column."""
    kind = _c(kind)
    return F.when(
        kind.isin(*TAXONOMY_KINDS), F.concat(_c(prefix), F.lit(".merged_"), kind, F.lit(".fasta.mseq.tsv"))
    ).otherwise(F.concat(_c(prefix), F.lit(".merged.summary."), kind))


def table_rel_path(source_mat_id, prefix, kind) -> Column:
    """``<source_mat_id>-tables/<file name>``, the place of a summary in a table root."""
    return F.concat(_c(source_mat_id), F.lit("-tables/"), table_file_name_by_kind(prefix, kind))


def result_member_path(prefix, kind) -> Column:
    """Path of a summary inside a run's ``results/`` folder."""
    kind = _c(kind)
    return F.when(
        kind.isin(*TAXONOMY_KINDS),
        F.concat(F.lit("taxonomy-summary/"), kind, F.lit("/"), table_file_name_by_kind(prefix, kind)),
    ).otherwise(F.concat(F.lit("functional-annotation/"), table_file_name_by_kind(prefix, kind)))


def base_name(c) -> Column:
    """Last ``/`` part of a path."""
    return last_token(c, "/")
