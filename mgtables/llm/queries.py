"""The text operators, each applied to its whole table. Every function takes a session and the folder of the tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mgtables.llm import (
    decontamination, embedding_whitening, license_scan, line_dedup, merkle_manifest, packing, quality_rules, secret_scan,
    setsketch_dedup, simhash_dedup, substring_dedup, url_filters,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary that training sequences use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents that people labelled as good and not toxic."""
    return _table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, language-model score and verdict of every document."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every tokenised document with their place in training sequences."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file())


#: Which hosts and paths are known to be wanted or not.
URL_RULES = [
    url_filters.Rule("allow", "org", "/"),
    url_filters.Rule("block", "example.org", "/es/"),
    url_filters.Rule("block", "example.org", "/en/1"),
    url_filters.Rule("allow", "com", "/fr/"),
    url_filters.Rule("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    judged = url_filters.judge(_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = secret_scan.scan(_table(spark, data_dir, "documents"))
    counts = [secret_scan.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select(
        "row.doc_id", *counts, F.sha2(secret_scan.as_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    grouped = simhash_dedup.groups(_table(spark, data_dir, "documents"))
    # Two's complement digits: a negative fingerprint prints as its unsigned value.
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.find(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of any document, with the line that stays."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.find_notices(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat an earlier one, with the documents that keep it."""
    return substring_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked on copies of which some have lost their capital letters."""
    docs = _table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, merkle_manifest.leaf_digest(*map(F.col, fields), lowered))
    digest = merkle_manifest.leaf_digest(*map(F.col, fields), F.col("text"))
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), digest.alias("digest"), altered.alias("altered"))
    checked = merkle_manifest.audit(leaves.select("part", "key", "digest", F.coalesce("altered", "digest").alias("shown")))
    return checked.select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), "verified",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 leading components of all of them, scaled to variance one."""
    lines = embedding_whitening.whitened_components(_table(spark, data_dir, "embeddings"), "embedding")
    return lines.select("row.vec_id", *[c for c in lines.columns if c != "row"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of documents with mostly the same word shingles, for every document."""
    return setsketch_dedup.groups(_table(spark, data_dir, "documents"))
