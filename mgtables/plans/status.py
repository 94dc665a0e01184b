"""How far every sample has come, from the sheets over its summary tables to published crates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KINDS
from ..operators import inventory, runs, samples
from ..session import materialise
from ..sources.tables import Inputs
from .publish import run_publish_crates


def sample_status(inp: Inputs, published: DataFrame) -> DataFrame:
    """One row for each sample code of the run sheets or the tracker; ``published`` has ``run_id, status`` of each run.

    ``status`` names the first step that the sample did not pass, or ``complete``. Repeated sheet rows change nothing.
    """
    deliverable = samples.deliverable_samples(inp.run_info, inp.tracker)
    keys = samples.sample_keys(deliverable, ordered=False)
    tables = inventory.table_file_resolution(keys, inp.tree_files).where("found")
    steps = {"listed": inp.run_info, "tracked": inp.tracker, "discarded": samples.discarded_samples(inp.run_info, inp.tracker),
             "deliverable": deliverable, "keyed": keys}
    seen = None
    for step, rows in steps.items():
        part = rows.select("ref_code", F.lit(step).alias("step"))
        seen = part if seen is None else seen.unionByName(part)
    seen = seen.unionByName(tables.select("ref_code", F.concat(F.lit("table "), "kind").alias("step")))
    passed = seen.where(F.col("ref_code").isNotNull()).groupBy("ref_code").agg(F.collect_set("step").alias("steps"))

    has = lambda step: F.array_contains("steps", step)
    n_tables = F.size(F.filter("steps", lambda s: s.startswith("table ")))
    status = (
        F.when(~has("listed"), "not_listed").when(~has("tracked"), "not_tracked")
        .when(has("discarded") & ~has("deliverable"), "not_sequenced").when(~has("deliverable"), "excluded")
        .when(~has("keyed"), "lost").when(n_tables == 0, "no_tables").when(n_tables < len(KINDS), "incomplete").otherwise("complete")
    )
    done = published.groupBy("run_id").agg(F.bool_or(F.col("status") == "published").alias("done"))
    per_sample = (
        runs.resolve_runs(inp.run_settings, inp.run_info).select("run_id", "ref_code").distinct().join(done, "run_id", "left")
        .groupBy("ref_code").agg(F.count(F.lit(1)).alias("n_runs"), F.count_if("done").alias("n_published"))
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_runs", "n_published")]
    return passed.join(per_sample, "ref_code", "left").select("ref_code", status.alias("status"), n_tables.alias("n_tables"), *counts)


def sample_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the crates that pass and returns the status of every sample."""
    return materialise(spark, sample_status(Inputs(spark, data_dir), run_publish_crates(spark, data_dir)), "sample-status")
