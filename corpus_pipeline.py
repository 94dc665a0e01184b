"""Cleans a corpus and packs it into training sequences, one stored stage after the other.

Each stage takes a session, the documents that the stage before kept, and the folder of the tables. All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mgtables.llm import decontamination, line_dedup, packing, quality_rules, simhash_dedup
from mgtables.llm.queries import tokenizer_file, trusted_documents
from mgtables.session import materialise


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, trusted_documents(spark, data_dir))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly the same SimHash fingerprint."""
    return simhash_dedup.keep_one(docs, shingle_words=3, max_bits=2)


def benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: their token ids, and which document starts where in them."""
    return packing.sequences(packing.pack(docs, tokenizer_file(), with_ids=True))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the whole documents table; each result is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
