"""Reading checksums of stored files: ``.dvc`` sidecar texts and hashed content.

Both readers take storage paths and a root that is cut off the front, and return
``rel_path, md5`` rows that ``operators.checksums.file_checksums`` joins to the
listing. Hashing runs in the JVM (``md5`` over ``binaryFile`` content), one file per
row; ``binaryFile`` holds a whole file in memory and stops at 2 GB, so for very large
files use ``sources.storage.hash_files``, which reads them block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checksums import md5_of_sidecar


def _relative(path: F.Column, root: str) -> F.Column:
    plain = F.url_decode(F.regexp_replace(path, r"^file:", ""))
    prefix = root.rstrip("/") + "/"
    return F.when(plain.startswith(prefix), plain.substr(F.lit(len(prefix) + 1), F.lit(1 << 30)))


def read_sidecar_md5(spark: SparkSession, paths: list[str], root: str) -> DataFrame:
    """MD5 named by each sidecar, keyed by the data file's path relative to ``root``."""
    if not paths:
        return spark.createDataFrame([], "rel_path string, md5 string")
    return _named(spark.read.text(paths, wholetext=True), root)


def read_sidecars_below(spark: SparkSession, root: str) -> DataFrame:
    """MD5 named by every sidecar in ``root`` and its folders, keyed by the data file's path relative to ``root``."""
    return _named(spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.dvc"), root)


def _named(texts: DataFrame, root: str) -> DataFrame:
    texts = texts.select(F.col("_metadata.file_path").alias("_p"), "value")
    rel = _relative(F.col("_p"), root)
    data_rel = F.regexp_replace(rel, r"\.dvc$", "")
    return texts.select(data_rel.alias("rel_path"), md5_of_sidecar(F.col("value")).alias("md5")).where(F.col("md5").isNotNull())


def read_content_md5(spark: SparkSession, paths: list[str], root: str) -> DataFrame:
    """MD5 of each file's content, keyed by its path relative to ``root``.

    ``binaryFile`` skips empty files; their MD5 is known without reading them.
    """
    if not paths:
        return spark.createDataFrame([], "rel_path string, md5 string")
    files = spark.read.format("binaryFile").load(paths)
    return files.select(_relative(F.col("path"), root).alias("rel_path"), F.md5("content").alias("md5"))
