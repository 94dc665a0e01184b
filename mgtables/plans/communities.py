"""Comparisons between samples: how alike their communities are, and how rich any set of them is."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lineage import RANK_COLUMNS
from ..operators import samples
from ..session import materialise
from ..sources.tables import Inputs
from .profiles import function_rows, lineage_text, taxa_of, taxon_rows

# Functions below run in tasks; their code is sent along, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Samples that one task compares with as many others.
BLOCK_SAMPLES = 64
#: Taxa whose shares a task holds for all its samples at once.
TAXA_AT_ONCE = 4096
#: Each stored summary has 2 to this power registers, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def _shares(rows: pd.DataFrame, taxa: np.ndarray) -> np.ndarray:
    """Share of each of the taxa in each sample."""
    out = np.zeros((len(rows), len(taxa)))
    for line, own, sums in zip(out, rows.taxa, rows.sums):
        at = np.minimum(np.searchsorted(own, taxa), len(own) - 1)
        np.copyto(line, sums[at] / sums.sum(), where=own[at] == taxa)
    return out


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Every pair between two blocks of samples, or within one."""
    kind, a, b = key
    left, right = rows[rows.block == a], rows[rows.block == b]
    similarity, shared = np.zeros((len(left), len(right))), np.zeros((len(left), len(right)), "int64")
    if len(left) and len(right):
        taxa = np.intersect1d(np.concatenate(left.taxa.to_list()), np.concatenate(right.taxa.to_list()))
        for start in range(0, len(taxa), TAXA_AT_ONCE):
            x, y = (_shares(side, taxa[start : start + TAXA_AT_ONCE]) for side in (left, right))
            for i, line in enumerate(x):
                smaller = np.minimum(line, y)
                similarity[i] += smaller.sum(1)
                shared[i] += (smaller > 0).sum(1)
    pairs = [
        (kind, min(p, q), max(p, q), similarity[i, j], shared[i, j])
        for i, p in enumerate(left.ref_code) for j, q in enumerate(right.ref_code) if a != b or p < q
    ]
    return pd.DataFrame(pairs, columns=["kind", "ref_code_a", "ref_code_b", "similarity", "n_shared"])


def compare_samples(taxa: DataFrame, block_samples: int = BLOCK_SAMPLES) -> DataFrame:
    """Bray-Curtis similarity and number of common taxa for every two samples of a kind.

    ``taxa`` has ``kind, ref_code, lineage, abundance``, one row per taxon with an abundance above zero. The result has a
    row for every pair, so samples are dealt into blocks and each pair of blocks is one group: what a task holds doesn't
    grow with the number of samples, and a sample is sent once per block rather than once per pair. Taxa are known by a
    64-bit hash of their lineage.
    """
    taxon = F.struct(F.xxhash64("lineage").alias("taxon"), "abundance")
    lists = taxa.groupBy("kind", "ref_code").agg(F.sort_array(F.collect_list(taxon)).alias("t"))
    stored = materialise(taxa.sparkSession, lists.select("kind", "ref_code", F.col("t.taxon").alias("taxa"), F.col("t.abundance").alias("sums")), "communities")
    n_blocks = -(-stored.count() // block_samples) or 1
    blocks = stored.withColumn("block", F.pmod(F.xxhash64("ref_code"), F.lit(n_blocks)).cast("int"))
    dealt = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    keys = ["kind", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")]
    return dealt.groupBy(*keys).applyInPandas(
        _compare, "kind string, ref_code_a string, ref_code_b string, similarity double, n_shared bigint"
    )


def sample_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the communities of every two samples are, for both marker genes."""
    inp = Inputs(spark, data_dir)
    return compare_samples(taxa_of(taxon_rows(inp, samples.deliverable_samples(inp.run_info, inp.tracker))))


def richness_summaries(inp: Inputs, deliverable: DataFrame) -> DataFrame:
    """kind, ref_code and a mergeable summary of the distinct taxa or functions with an abundance above zero.

    Stored, these answer ``richness`` for any sets of samples without reading the tables again.
    """
    taxa = taxon_rows(inp, deliverable).select("kind", "ref_code", "abundance", lineage_text(len(RANK_COLUMNS)).alias("feature"))
    rows = taxa.unionByName(function_rows(inp, deliverable).drop("label")).where("abundance > 0 and feature is not null")
    # Sketches pass over empty texts, so each feature gets a first character.
    return rows.groupBy("kind", "ref_code").agg(F.hll_sketch_agg(F.concat(F.lit("="), "feature"), SKETCH_BITS).alias("summary"))


def richness(summaries: DataFrame, groups: DataFrame) -> DataFrame:
    """Samples and distinct features per kind and group; ``groups`` has ``group_type, group_name, ref_code``."""
    return summaries.join(groups.distinct(), "ref_code").groupBy("kind", "group_type", "group_name").agg(
        F.count(F.lit(1)).alias("n_samples"), F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double").alias("n_features")
    )


def regional_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct taxa and gene functions of each station, each sample type and all samples."""
    inp = Inputs(spark, data_dir)
    deliverable = samples.deliverable_samples(inp.run_info, inp.tracker)
    stored = materialise(spark, richness_summaries(inp, deliverable), "richness-summaries")
    keys = samples.sample_keys(deliverable, ordered=False)
    parts = F.split("source_mat_id", "_")
    group = lambda rows, kind, name: rows.select(F.lit(kind).alias("group_type"), name.alias("group_name"), "ref_code")
    groups = group(keys.where(F.size(parts) > 2), "station", parts[1])
    groups = groups.unionByName(group(deliverable, "sample_type", F.col("sample_type"))).unionByName(group(keys, "all", F.lit("all")))
    return richness(stored, groups)
