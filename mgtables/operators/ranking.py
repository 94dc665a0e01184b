"""Order-dependent choices: first match, last wins, and global positions.

Sheets decide ties by their order ("the first row naming a run wins", "a later row
overwrites"). These helpers express that with aggregates rather than windows: a
``min_by``/``max_by`` aggregate is combined map-side, so a key holding a large share
of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialise


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that comes first in ``order``."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(winner.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def sequence(df: DataFrame, order: Sequence[str], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` over the whole frame.

    A window without ``partitionBy`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted in place; each row's index inside its
    partition plus the row count of the partitions before it gives the position.
    The partitioned rows are stored once in the shared checkpoint folder: range bounds
    are sampled, so a second run of the same plan could deal the rows out differently.
    Only the per-partition counts (as many rows as partitions) are broadcast.
    ``order`` must be unique for positions to be stable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    tagged = materialise(spark, tagged, "sequence")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop("_pid", "_local", "_offset")
