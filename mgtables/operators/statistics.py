"""Statistical tests over grouped values."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Functions below run in tasks; their code is sent along, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """Chance that a normal variable lies at least ``z`` deviations from its mean."""
    return z.map(lambda x: math.erfc(x / math.sqrt(2)))


def rank_sum_test(values: DataFrame, keys: list[str], sizes: DataFrame, size_key: str) -> DataFrame:
    """Two-sided Mann-Whitney test of two groups of members for each of ``keys``, where most values may be zero.

    ``values`` has a row for each key and value above zero: ``value``, and how many members of each group have it
    (``first``, ``second``). ``sizes`` has ``size_key`` (one of the keys) and the members of each group, ``n_first`` and
    ``n_second``, both above zero; members without a value count as zero, and keys without sizes give no row.

    Returns the keys, ``first_higher`` (part of all pairs in which the first group's member is higher; ties count half)
    and ``p_value``, by normal approximation with tie correction and without continuity correction.
    """
    below = F.sum("second").over(Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tie = lambda n: F.pow(n.cast("double"), F.lit(3.0)) - n
    sums = values.withColumn("below", below).groupBy(*keys).agg(
        F.sum(F.col("first") * (F.col("below") - F.col("second") / 2)).alias("wins"),
        F.sum(tie(F.col("first") + F.col("second"))).alias("ties"), F.sum("first").alias("first"), F.sum("second").alias("second"),
    )
    zeros = [F.col("n_first") - F.col("first"), F.col("n_second") - F.col("second")]
    n, pairs = F.col("n_first") + F.col("n_second"), F.col("n_first").cast("double") * F.col("n_second")
    ranked = sums.join(F.broadcast(sizes), size_key).select(
        *keys, (F.col("wins") + F.col("first") * zeros[1] + zeros[0] * zeros[1] / 2).alias("wins"),
        (F.col("ties") + tie(zeros[0] + zeros[1])).alias("ties"), n.alias("n"), pairs.alias("pairs"),
    )
    variance = F.col("pairs") / 12 * (F.col("n") + 1 - F.col("ties") / (F.col("n").cast("double") * (F.col("n") - 1)))
    z = F.when(F.col("ties") < tie(F.col("n")), F.abs(F.col("wins") - F.col("pairs") / 2) / F.sqrt(variance)).otherwise(0.0)
    return ranked.select(*keys, (F.col("wins") / F.col("pairs")).alias("first_higher"), _two_sided(z).alias("p_value"))


def adjusted(tests: DataFrame, family: str) -> DataFrame:
    """The tests with ``q_value``, their ``p_value`` adjusted by Benjamini-Hochberg within each family."""
    in_family = Window.partitionBy(family)
    rank = F.count(F.lit(1)).over(in_family.orderBy("p_value").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    scaled = tests.withColumn("scaled", F.col("p_value") * F.count(F.lit(1)).over(in_family) / rank)
    q_value = F.min("scaled").over(in_family.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return scaled.withColumn("q_value", F.least(q_value, F.lit(1.0))).drop("scaled")
