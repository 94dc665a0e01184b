"""Finding each sample's summary files in the table roots.

A sample's seven summaries sit in ``<source_mat_id>-tables/`` under one of several
table roots. Roots are searched in order and the first holding a file wins, decided
per file, so one sample may draw on two roots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KINDS
from ..functions.names import table_rel_path

DEFAULT_TABLE_ROOTS = ("/vol/tables_v1", "/vol/tables_v2")


def root_rank(roots: Sequence[str]) -> F.Column:
    """1-based position of ``root`` in the search order."""
    expr = None
    for i, r in enumerate(roots, start=1):
        expr = F.when(F.col("root") == F.lit(r), F.lit(i)) if expr is None else expr.when(F.col("root") == F.lit(r), F.lit(i))
    return expr


def best_root_per_file(tree_files: DataFrame, roots: Sequence[str] = DEFAULT_TABLE_ROOTS) -> DataFrame:
    """For every non-directory ``rel_path`` in the roots, the first root listing it.

    Aggregated before any join, so a file listed in several roots is one row.
    """
    files = tree_files.where(~F.col("is_dir") & F.col("root").isin(*roots)).select("rel_path", root_rank(roots).alias("_rank"))
    best = files.groupBy("rel_path").agg(F.min("_rank").alias("_rank"))
    name = None
    for i, r in enumerate(roots, start=1):
        name = F.when(F.col("_rank") == i, F.lit(r)) if name is None else name.when(F.col("_rank") == i, F.lit(r))
    return best.select("rel_path", name.alias("root"))


def expected_table_files(keys: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """One row per sample key and kind with the expected ``rel_path``."""
    exploded = keys.select("*", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"))
    return exploded.withColumn("rel_path", table_rel_path("source_mat_id", "prefix", "kind"))


def table_file_resolution(keys: DataFrame, tree_files: DataFrame, roots: Sequence[str] = DEFAULT_TABLE_ROOTS, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Per key and kind: the root that supplies the file, or null, and ``found``.

    Carries ``prefix``, ``source_mat_id`` and ``sample_ord`` along for the readers.
    """
    expected = expected_table_files(keys, kinds)
    best = best_root_per_file(tree_files, roots)
    joined = expected.join(best, "rel_path", "left")
    return joined.select(
        "run_id", "ref_code", "kind", "rel_path", "root", F.col("root").isNotNull().alias("found"),
        "prefix", "source_mat_id", "sample_ord",
    )


RESOLUTION_COLUMNS = ("run_id", "ref_code", "kind", "rel_path", "root", "found")


def missing_tables(resolution: DataFrame) -> DataFrame:
    """Expected files that no root holds; reported, never fatal."""
    return resolution.where(~F.col("found")).select("run_id", "ref_code", "kind", "rel_path")


def samples_per_kind(resolution: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Per kind: keys with a file, keys without, all keys; all kinds listed."""
    spark = resolution.sparkSession
    counts = resolution.groupBy("kind").agg(
        F.count_if(F.col("found")).alias("n_found"),
        F.count_if(~F.col("found")).alias("n_missing"),
        F.count(F.lit(1)).alias("n_keys"),
    )
    return kinds_frame(spark, kinds).join(counts, "kind", "left").select(
        "kind", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_found", "n_missing", "n_keys")]
    )


def kinds_frame(spark: SparkSession, kinds: Sequence[str] = KINDS) -> DataFrame:
    """The kinds as a one-column frame, in their usual order."""
    return spark.createDataFrame([(k, i) for i, k in enumerate(kinds)], "kind string, kind_ord int")


def shadowed_table_files(tree_files: DataFrame, roots: Sequence[str] = DEFAULT_TABLE_ROOTS) -> DataFrame:
    """Summary files listed in both the first and the second root; the first one is used."""
    first, second = roots[0], roots[1]
    files = tree_files.where(
        ~F.col("is_dir") & F.col("root").isin(first, second) & F.col("rel_path").rlike(r"^[^/]+-tables/[^/]+$")
    )
    both = files.groupBy("rel_path").agg(
        F.min_by(F.col("mtime"), F.when(F.col("root") == first, F.col("file_id"))).alias("mtime_first"),
        F.min_by(F.col("mtime"), F.when(F.col("root") == second, F.col("file_id"))).alias("mtime_second"),
        F.min_by(F.col("size"), F.when(F.col("root") == first, F.col("file_id"))).alias("size_first"),
        F.min_by(F.col("size"), F.when(F.col("root") == second, F.col("file_id"))).alias("size_second"),
        F.count_if(F.col("root") == first).alias("_n1"),
        F.count_if(F.col("root") == second).alias("_n2"),
    )
    return both.where((F.col("_n1") > 0) & (F.col("_n2") > 0)).select(
        "rel_path", "mtime_first", "mtime_second", "size_first", "size_second",
        (F.col("mtime_second") > F.col("mtime_first")).alias("newer_in_second"),
    )
