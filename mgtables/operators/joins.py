"""Join and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast to every task: a
# chosen-file row is about 150 bytes, so the bound keeps a broadcast under ~100 MB.
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, upper_bound: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``upper_bound`` is a row bound the caller has proven from its inputs (for
    example, at most one chosen file per sheet row and kind); when it is within
    ``max_rows`` no rows need counting. Otherwise the lookup side is counted first,
    which is cheap next to the large side that then streams through a hash join
    without a shuffle. Beyond the bound the planner falls back to a shuffled join,
    where adaptive execution still splits skewed partitions.
    """
    if df.isStreaming:
        return df
    if upper_bound is not None and upper_bound <= max_rows:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


#: Session setting that turns on ``spread_thin_scan``.
SPREAD_CONF = "spark.mgtables.spreadThinScans"


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Spread rows over every core when the scan arrives in fewer splits than there are cores.

    Off unless the session sets ``spark.mgtables.spreadThinScans`` to ``true``: it suits
    small tables on one machine, where the shuffle costs less than idle cores.

    A Parquet file is split by row group, so a small table written as one row group
    is read by one task, and all per-line parsing after it would run on one core. A
    round-robin repartition then costs one shuffle of the input. Streaming inputs are
    left alone.
    """
    if df.isStreaming or df.sparkSession.conf.get(SPREAD_CONF, "false") != "true":
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
