"""Summaries of the combined tables that analysts start from: community profiles, diversity, contamination, functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import FUNCTIONAL_KINDS, TAXONOMY_KINDS
from ..functions.lineage import RANK_COLUMNS
from ..operators import inventory, samples, summaries
from ..operators.statistics import adjusted, rank_sum_test
from ..sources.tables import Inputs
from . import combine

#: Columns that identify and describe a feature in each functional table.
FEATURES = {
    "go": ("id", "name"),
    "go_slim": ("id", "name"),
    "ips": ("accession", "description"),
    "ko": ("entry", "name"),
    "pfam": ("entry", "name"),
}


def taxon_rows(inp: Inputs, deliverable: DataFrame) -> DataFrame:
    """kind, ref_code, abundance and the eight rank names of every row of the samples' taxonomy files."""
    keys = samples.sample_keys(deliverable, ordered=False)
    resolution = inventory.table_file_resolution(keys, inp.tree_files)
    parts = []
    for kind in TAXONOMY_KINDS:
        parsed = summaries.parsed_taxonomy(inp.taxonomy_lines, summaries.chosen_files(resolution, kind), max_files=inp.run_info.count())
        abundance = F.coalesce(F.col("abundance").cast("double"), F.lit(0.0)).alias("abundance")
        parts.append(summaries.combined_taxonomy(parsed).select(F.lit(kind).alias("kind"), "ref_code", abundance, *[F.col(f"`{r}`") for r in RANK_COLUMNS]))
    return reduce(DataFrame.unionByName, parts)


def lineage_text(n_ranks: int) -> Column:
    """The names of the first ranks joined by ';', null as ''."""
    return F.concat_ws(";", *[F.coalesce(F.col(f"`{r}`"), F.lit("")) for r in RANK_COLUMNS[:n_ranks]])


def taxa_of(rows: DataFrame) -> DataFrame:
    """Abundance of each taxon (all eight names) present in each sample."""
    sums = rows.groupBy("kind", "ref_code", lineage_text(len(RANK_COLUMNS)).alias("lineage")).agg(F.sum("abundance").alias("abundance"))
    return sums.where("abundance > 0")


def taxon_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abundance and share of each taxon at each rank in every sample.

    A row without a name at a rank gives no taxon there but counts in its sample's total.
    """
    inp = Inputs(spark, data_dir)
    rows = taxon_rows(inp, samples.deliverable_samples(inp.run_info, inp.tracker))
    named = [
        F.when(F.coalesce(F.col(f"`{rank}`"), F.lit("")) != "", F.struct(F.lit(rank).alias("rank"), lineage_text(i + 1).alias("lineage")))
        for i, rank in enumerate(RANK_COLUMNS)
    ]
    # One more entry without a rank sums up the sample, so the lines are parsed once.
    whole = F.struct(F.lit("").alias("rank"), F.lit("").alias("lineage"))
    sums = (
        rows.select("kind", "ref_code", "abundance", F.explode(F.array_compact(F.array(whole, *named))).alias("t"))
        .groupBy("kind", "ref_code", "t.rank", "t.lineage").agg(F.sum("abundance").alias("abundance"))
    )
    total = F.max(F.when(F.col("rank") == "", F.col("abundance"))).over(Window.partitionBy("kind", "ref_code"))
    shares = sums.withColumn("total", total).where("rank <> ''")
    return shares.select("kind", "ref_code", "rank", "lineage", "abundance", F.when(F.col("total") != 0, F.col("abundance") / F.col("total")).alias("share"))


def sample_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of taxa, Shannon index and evenness of every sample and marker gene."""
    inp = Inputs(spark, data_dir)
    taxa = taxa_of(taxon_rows(inp, samples.deliverable_samples(inp.run_info, inp.tracker)))
    part = F.col("abundance") / F.sum("abundance").over(Window.partitionBy("kind", "ref_code"))
    found = taxa.withColumn("p", part).groupBy("kind", "ref_code").agg(
        F.count(F.lit(1)).alias("n_taxa"), F.sum("abundance").alias("total_abundance"), F.sum(-F.col("p") * F.log("p")).alias("shannon")
    )
    return found.withColumn("evenness", F.when(F.col("n_taxa") > 1, F.col("shannon") / F.log(F.col("n_taxa").cast("double"))))


def blank_contaminants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxa of sequenced blanks, with the part of the blanks and of the delivered samples that hold them."""
    inp = Inputs(spark, data_dir)
    # Blanks pass the same selection as samples once their type is one that is delivered.
    blanks = inp.tracker.where("sample_type = 'blank'").withColumn("sample_type", F.lit("filters"))
    present = None
    for name, tracker in (("blanks", blanks), ("samples", inp.tracker)):
        taxa = taxa_of(taxon_rows(inp, samples.deliverable_samples(inp.run_info, tracker))).select("kind", "ref_code", "lineage", F.lit(name).alias("of"))
        present = taxa if present is None else present.unionByName(taxa)
    count = lambda name: F.count_distinct(F.when(F.col("of") == name, F.col("ref_code")))
    per_kind = present.groupBy("kind").agg(count("blanks").alias("all_blanks"), count("samples").alias("all_samples"))
    per_taxon = present.groupBy("kind", "lineage").agg(count("blanks").alias("n_blanks"), count("samples").alias("n_samples")).where("n_blanks > 0")
    share = lambda n, of: F.when(F.col(of) > 0, F.col(n) / F.col(of)).otherwise(0.0)
    return per_taxon.join(per_kind, "kind").select(
        "kind", "lineage", "n_blanks", "n_samples", share("n_blanks", "all_blanks").alias("blank_share"), share("n_samples", "all_samples").alias("sample_share")
    )


def _field(column: int) -> Column:
    """The field of a parsed functional line that ``FEATURES`` names at ``column`` for the line's kind."""
    places = {kind: summaries.FUNCTIONAL_LAYOUTS[kind][0].index(FEATURES[kind][column]) + 1 for kind in FUNCTIONAL_KINDS}
    return F.try_element_at("_fields", F.create_map(*[F.lit(x) for place in places.items() for x in place])[F.col("kind")])


def function_rows(inp: Inputs, deliverable: DataFrame) -> DataFrame:
    """kind, ref_code, feature, label and abundance of every row of the samples' functional tables, from one scan."""
    resolution = inventory.table_file_resolution(samples.sample_keys(deliverable, ordered=False), inp.tree_files)
    _, lines = combine.all_kinds_parsed(inp, resolution)
    return lines.where(F.col("reason").isNull()).select(
        "kind", "ref_code", _field(0).alias("feature"), _field(1).alias("label"), F.col("abundance").cast("double").alias("abundance")
    )


def _function_shares(inp: Inputs) -> DataFrame:
    """Share of each feature in every sample that holds it, once for each type that the sample has."""
    deliverable = samples.deliverable_samples(inp.run_info, inp.tracker)
    sums = function_rows(inp, deliverable).groupBy("kind", "ref_code", "feature").agg(
        F.coalesce(F.sum("abundance"), F.lit(0.0)).alias("abundance"), F.max("label").alias("label")
    )
    total = F.sum("abundance").over(Window.partitionBy("kind", "ref_code"))
    shares = sums.withColumn("total", total).where("total > 0 and abundance > 0")
    types = deliverable.select("ref_code", "sample_type").distinct()
    return shares.join(types, "ref_code").select("kind", "ref_code", "sample_type", "feature", "label", (F.col("abundance") / F.col("total")).alias("share"))


def function_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many samples of each type hold each gene function, and its mean share of their abundance."""
    shares = _function_shares(Inputs(spark, data_dir))
    counted = shares.groupBy("kind", "sample_type").agg(F.count_distinct("ref_code").alias("counted"))
    found = shares.groupBy("kind", "feature", "sample_type").agg(
        F.max("label").alias("label"), F.count(F.lit(1)).alias("n_samples"), F.sum("share").alias("shares")
    )
    return found.join(counted, ["kind", "sample_type"]).select(
        "kind", "feature", "sample_type", "label", "n_samples", (F.col("n_samples") / F.col("counted")).alias("prevalence"), (F.col("shares") / F.col("counted")).alias("mean_share")
    )


def habitat_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene functions whose shares differ between filter and sediment samples, with effect size and significance."""
    shares = _function_shares(Inputs(spark, data_dir))
    is_filter, is_sediment = F.col("sample_type") == "filters", F.col("sample_type") == "sediment"
    counted = shares.groupBy("kind").agg(
        F.count_distinct(F.when(is_filter, F.col("ref_code"))).alias("n_first"), F.count_distinct(F.when(is_sediment, F.col("ref_code"))).alias("n_second")
    )
    values = shares.groupBy("kind", "feature", F.col("share").alias("value")).agg(F.count_if(is_filter).alias("first"), F.count_if(is_sediment).alias("second"))
    tested = rank_sum_test(values, ["kind", "feature"], counted.where("n_first > 0 and n_second > 0"), "kind")
    return adjusted(tested, "kind").select("kind", "feature", F.col("first_higher").alias("filters_higher"), "p_value", "q_value")
