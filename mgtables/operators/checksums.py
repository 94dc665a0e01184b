"""MD5 and byte size of every file of the prepared crates.

A crate file's checksum comes, in this order of preference, from its ``.dvc``
sidecar (the ``md5:`` of its first output), from hashing its content, or, for an
empty file, from the MD5 of no bytes. Size always comes from the storage listing.
Files are keyed by run and by their id inside the crate (``./<path>``), so the two
``krona.html`` files of a run never share a checksum.

A sidecar comes first because downloads are served from the store it describes.

Sidecar texts and content hashes are optional inputs (see ``sources.checksums``):
without them only empty files get an MD5, and the rest are reported with a null
``md5`` and ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .completeness import PREPARED_ROOT, crate_path

SIDECAR_SUFFIX = ".dvc"
# The ``md5`` of the first entry under ``outs``; checksums of other sections or later entries don't count.
SIDECAR_MD5 = (
    r"(?m)^outs:[ \t]*\r?\n[ \t]*-[ \t]++(?:(?!-|md5:)[^\n]*+\n[ \t]++)*+"
    r"md5:[ \t]*['\"]?([0-9a-fA-F]{32})['\"]?[ \t]*\r?$"
)
# The whole first entry under ``outs``, and the byte size that it names.
SIDECAR_ENTRY = r"(?m)^outs:[ \t]*\r?\n([ \t]*-[ \t][^\n]*+(?:\n[ \t]++(?!-)[^\n]*+)*+)"
ENTRY_SIZE = r"(?m)^[ \t]*(?:-[ \t]+)?size:[ \t]*([0-9]+)[ \t]*\r?$"
# MD5 of zero bytes: the checksum of every empty file.
EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def crate_files(tree_files: DataFrame, root: str = PREPARED_ROOT) -> DataFrame:
    """Data files of the prepared runs: ``run_id, rel_path, node_id, size`` (sidecars left out)."""
    files = tree_files.where(
        (F.col("root") == root) & ~F.col("is_dir") & F.col("rel_path").contains("/")
        & ~F.col("rel_path").endswith(SIDECAR_SUFFIX)
    )
    run_id = F.substring_index("rel_path", "/", 1)
    return files.select(
        run_id.alias("run_id"),
        "rel_path",
        F.concat(F.lit("./"), crate_path(F.col("rel_path"), run_id)).alias("node_id"),
        "size",
    )


def sidecar_paths(tree_files: DataFrame, root: str = PREPARED_ROOT) -> DataFrame:
    """Listed ``.dvc`` sidecars of prepared files: ``rel_path`` of the data file and ``path`` of the sidecar."""
    cars = tree_files.where((F.col("root") == root) & ~F.col("is_dir") & F.col("rel_path").endswith(SIDECAR_SUFFIX))
    data_rel = F.expr(f"substring(rel_path, 1, length(rel_path) - {len(SIDECAR_SUFFIX)})")
    return cars.select(data_rel.alias("rel_path"), F.concat(F.col("root"), F.lit("/"), F.col("rel_path")).alias("path"))


def md5_of_sidecar(text: F.Column) -> F.Column:
    """Checksum that a sidecar text names for its file; null when the text is cut short or lists no output."""
    md5 = F.lower(F.regexp_extract(text, SIDECAR_MD5, 1))
    return F.when(md5 != "", md5)


def _below(path: F.Column, root: str) -> F.Column:
    return F.when(path.startswith(root + "/"), path.substr(F.lit(len(root) + 2), F.length(path)))


def stored_files(sidecars: DataFrame, root: str = PREPARED_ROOT) -> DataFrame:
    """``rel_path, md5, size`` of every file whose sidecar (``path, text``) names a checksum; the size may be null."""
    data_path = F.regexp_replace("path", r"\.dvc$", "")
    size = F.regexp_extract(F.regexp_extract("text", SIDECAR_ENTRY, 1), ENTRY_SIZE, 1).try_cast("bigint")
    named = sidecars.select(_below(data_path, root).alias("rel_path"), md5_of_sidecar(F.col("text")).alias("md5"), size.alias("size"))
    return named.where(F.col("rel_path").isNotNull() & F.col("md5").isNotNull())


def sidecar_md5(sidecars: DataFrame, root: str = PREPARED_ROOT) -> DataFrame:
    """``rel_path, md5`` of every file whose sidecar (``path, text``) names a checksum."""
    return stored_files(sidecars, root).select("rel_path", "md5")


def content_md5(contents: DataFrame, root: str = PREPARED_ROOT) -> DataFrame:
    """``rel_path, md5`` of every file whose content (``path, content``) is at hand."""
    hashed = contents.select(_below(F.col("path"), root).alias("rel_path"), F.md5(F.col("content").cast("binary")).alias("md5"))
    return hashed.where(F.col("rel_path").isNotNull() & F.col("md5").isNotNull())


def file_checksums(
    files: DataFrame,
    sidecar_md5: DataFrame | None = None,
    content_md5: DataFrame | None = None,
) -> DataFrame:
    """``run_id, rel_path, node_id, size, md5, source`` for every crate file.

    ``sidecar_md5`` and ``content_md5`` have ``rel_path, md5``; both are joined on the
    full relative path (one row per file, so the joins multiply nothing).
    ``source`` is ``sidecar``, ``content``, ``empty`` or null when no MD5 is known.
    """
    out = files
    cols = []
    for name, table in (("sidecar", sidecar_md5), ("content", content_md5)):
        if table is not None:
            one = table.select("rel_path", F.col("md5").alias(f"_{name}")).dropDuplicates(["rel_path"])
            out = out.join(one, "rel_path", "left")
            cols.append(name)
    empty = F.when(F.col("size") == 0, F.lit(EMPTY_MD5))
    picks = [(F.col(f"_{c}"), c) for c in cols] + [(empty, "empty")]
    md5 = F.coalesce(*[p for p, _ in picks])
    source = F.coalesce(*[F.when(p.isNotNull(), F.lit(s)) for p, s in picks])
    return out.select("run_id", "rel_path", "node_id", "size", md5.alias("md5"), source.alias("source"))
