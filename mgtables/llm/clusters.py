"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mgtables.session import materialise


def _largest_first(links: DataFrame) -> DataFrame:
    """Links as (high, low) without loops and repeats."""
    a, b = links.columns
    return links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of that node and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    return both.where("other > node").join(least, "node").select("other", "m")


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    return links.join(least, "high").select("low", "m").unionAll(least)


def components(links: DataFrame) -> DataFrame:
    """The root (smallest member) of every linked node that is not a root itself: columns node and root.

    ``links`` has two columns of node ids; loops, repeats and either direction are fine. Each round stores its links
    in the shared checkpoint folder, so a lost executor costs one round. Minima are aggregated within tasks before
    the shuffle, and a node with very many links is split by the skew handling of the joins. The number of rounds
    grows with the logarithm of a component's size.
    """
    spark = links.sparkSession
    state = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    now = materialise(spark, _largest_first(links), "links")
    before, last = None, state(now)
    while last != before:
        large = _largest_first(_large_star(now))
        now = materialise(spark, _largest_first(_small_star(large)), "links")
        before, last = last, state(now)
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
