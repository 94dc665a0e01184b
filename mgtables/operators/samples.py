"""Choosing the deliverable samples from the run sheets and the sample tracker.

The run-information sheets (one per sequencing batch) are joined to the tracker on
the sample code. Tracker rows of the wanted shipment batches are kept; a run whose
read count is missing was never sequenced and is set aside; of the sequenced rows
only filter and sediment samples are delivered. Each delivered run is then keyed by
its run id, the last ``_`` token of its sequencing name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import prefix_of, run_id_of_reads_name
from .ranking import sequence

DEFAULT_BATCHES = ("001", "002")
DEFAULT_SAMPLE_TYPES = ("filters", "sediment")
# Read-count text that marks a run that was never sequenced.
NOT_SEQUENCED = "NA"

JOINED_COLUMNS = (
    "run_info_row_ord",
    "tracker_row_ord",
    "ref_code",
    "batch_number",
    "batch",
    "reads_name",
    "source_mat_id",
    "ref_code_seq",
    "lib_reads_seqd",
    "sample_type",
)


def join_tracker(run_info: DataFrame, tracker: DataFrame, batches: Sequence[str] = DEFAULT_BATCHES) -> DataFrame:
    """Run-sheet rows joined to tracker rows of the given batches on ``ref_code``.

    Null codes never match and repeated codes multiply. Where both sheets carry a
    sequencing name, the run sheet's is kept.
    """
    ri = run_info.select(
        F.col("row_ord").alias("run_info_row_ord"),
        "ref_code",
        "batch_number",
        "reads_name",
        "source_mat_id",
        "ref_code_seq",
        "lib_reads_seqd",
    )
    tr = tracker.where(F.col("batch").isin(*batches)).select(
        F.col("row_ord").alias("tracker_row_ord"), "ref_code", "batch", "sample_type"
    )
    return ri.join(tr, "ref_code", "inner").select(*JOINED_COLUMNS)


def _sequenced() -> F.Column:
    return F.col("lib_reads_seqd").isNotNull() & (F.col("lib_reads_seqd") != F.lit(NOT_SEQUENCED))


def deliverable_samples(
    run_info: DataFrame,
    tracker: DataFrame,
    batches: Sequence[str] = DEFAULT_BATCHES,
    sample_types: Sequence[str] = DEFAULT_SAMPLE_TYPES,
) -> DataFrame:
    """Sequenced samples of the wanted types, one row per joined pair of sheet rows."""
    joined = join_tracker(run_info, tracker, batches)
    return joined.where(_sequenced() & F.col("sample_type").isin(*sample_types))


def discarded_samples(run_info: DataFrame, tracker: DataFrame, batches: Sequence[str] = DEFAULT_BATCHES) -> DataFrame:
    """Joined rows that were never sequenced, whatever their sample type."""
    joined = join_tracker(run_info, tracker, batches)
    return joined.where(~F.coalesce(_sequenced(), F.lit(False)))


def _keyed(deliverable: DataFrame) -> DataFrame:
    return deliverable.where(F.col("reads_name").isNotNull()).select(
        run_id_of_reads_name("reads_name").alias("run_id"),
        "ref_code",
        prefix_of("ref_code_seq").alias("prefix"),
        "source_mat_id",
        F.struct("batch_number", "run_info_row_ord", "tracker_row_ord").alias("_ord"),
    )


def sample_keys(deliverable: DataFrame, ordered: bool = True) -> DataFrame:
    """One key per run id: ``run_id, ref_code, prefix, source_mat_id`` and ``sample_ord``.

    A later deliverable row with the same run id overwrites an earlier one, but the
    run keeps the position of its first row: ``sample_ord`` ranks runs by their
    first row in (batch, run sheet row, tracker row) order. Ranking needs a global
    order, so it is only computed when ``ordered``; otherwise ``sample_ord`` is null.
    """
    keyed = _keyed(deliverable)
    per_run = keyed.groupBy("run_id").agg(
        F.max_by(F.struct("ref_code", "prefix", "source_mat_id"), F.col("_ord")).alias("_last"),
        F.min("_ord").alias("_first"),
    )
    flat = per_run.select(
        "run_id",
        "_last.ref_code",
        "_last.prefix",
        "_last.source_mat_id",
        F.col("_first.batch_number").alias("_b"),
        F.col("_first.run_info_row_ord").alias("_r"),
        F.col("_first.tracker_row_ord").alias("_t"),
    )
    if not ordered:
        return flat.select("run_id", "ref_code", "prefix", "source_mat_id", F.lit(None).cast("bigint").alias("sample_ord"))
    ranked = sequence(flat, ["_b", "_r", "_t"], name="sample_ord")
    return ranked.select("run_id", "ref_code", "prefix", "source_mat_id", "sample_ord")


def duplicate_sample_keys(deliverable: DataFrame) -> DataFrame:
    """Run ids and sample codes found on more than one deliverable row."""
    by_run = deliverable.where(F.col("reads_name").isNotNull()).select(
        F.lit("run_id").alias("key_kind"), run_id_of_reads_name("reads_name").alias("key_value")
    )
    by_code = deliverable.select(F.lit("ref_code").alias("key_kind"), F.col("ref_code").alias("key_value"))
    counts = by_run.unionByName(by_code).groupBy("key_kind", "key_value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > 1)


def lost_samples(deliverable: DataFrame, keys: DataFrame) -> DataFrame:
    """Deliverable rows whose sample code did not survive keying; must be empty."""
    lost = deliverable.join(keys.select("ref_code"), "ref_code", "left_anti")
    reason = F.when(F.col("reads_name").isNull(), F.lit("no_reads_name")).otherwise(F.lit("overwritten"))
    return lost.select("run_info_row_ord", "tracker_row_ord", "ref_code", reason.alias("reason"))


def key_count_check(keys: DataFrame, expected: int) -> DataFrame:
    """One row comparing the number of sample keys with the expected number."""
    return keys.agg(F.count(F.lit(1)).alias("n_keys")).select(
        "n_keys", F.lit(expected).cast("bigint").alias("expected"), (F.col("n_keys") == F.lit(expected)).alias("ok")
    )


def reads_name_parts(run_info: DataFrame) -> DataFrame:
    """Run id and prefix of each run-sheet row's sequencing name."""
    return run_info.select(
        "row_ord", run_id_of_reads_name("reads_name").alias("run_id"), prefix_of("reads_name").alias("prefix")
    )
