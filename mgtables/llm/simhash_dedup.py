"""Near-duplicate documents by SimHash fingerprints, joined with a pigeonring filter.

A fingerprint bit is set if more than half of the document's word shingles have it in their hash. Two fingerprints
link if at most ``max_bits`` bits differ. The fingerprint is cut into a ring of 2 * max_bits + 1 segments. If two
fingerprints link, some segment of the ring starts a chain whose every prefix of l segments differs in at most
l * max_bits / segments bits. The first two segments of that chain are thus equal: they are the join key, and the rest
of the chain prunes candidates before all bits are compared.

Defined results: a document without words has the fingerprint zero, which links like any other. Documents with the
same fingerprint form one class whose members are never paired. Null ids never name a group unless it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mgtables.llm.clusters import components
from mgtables.llm.columns import packed
from mgtables.session import materialise

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Keys with more distinct fingerprints than this are linked through shared neighbours instead of pairs.
PAIRED_KEY = 64


def _simhash(text: str | None, size: int) -> int:
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    whole, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: max(len(words) - size, 0)] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(whole[a:b], SEED) for a, b in zip(starts, ends[min(size, len(words)) - 1 :].tolist())], "<u8")
    total = np.zeros(64, "int64")
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        part = hashes[at : at + (1 << 16)].view("uint8").reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text as a signed long."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_simhash(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _ring(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    n = 2 * max_bits + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(segments: list[tuple[int, int]]) -> int:
    """The segments' bits as a signed long."""
    bits = sum(((1 << width) - 1) << first for first, width in segments)
    return bits - (1 << 64) if bits >> 63 else bits


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) that connect all those within ``max_bits`` bits.

    Fingerprints under an ordinary key are compared in pairs. Under a key with very many fingerprints, each instead
    links to the neighbours that halve the distance (all fingerprints within ``max_bits // 2`` bits, or one more on
    one side if the distance is odd): two of them within reach share such a neighbour, and nothing else does. That
    takes a fixed number of rows for each fingerprint however large the group is.
    """
    ring = _ring(max_bits)
    n = len(ring)
    turned = [ring[i:] + ring[:i] for i in range(n)]
    keyed = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("at"), F.col("fp").bitwiseAND(F.lit(_mask(chain[:2]))).alias("key")) for i, chain in enumerate(turned)
    ])).alias("k")).select("fp", "k.*")
    crowded = keyed.groupBy("at", "key").count().where(F.col("count") > PAIRED_KEY).select("at", "key", F.lit(True).alias("crowded"))
    keyed = materialise(prints.sparkSession, keyed.join(crowded, ["at", "key"], "left"), "fingerprint-keys")

    few = keyed.where("crowded is null").select("at", "key", "fp")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    within = F.lit(False)
    for i, chain in enumerate(turned):
        prefixes = F.col("a.at") == i
        for length in range(3, n + 1):
            prefixes &= F.bit_count(differ.bitwiseAND(F.lit(_mask(chain[:length])))) <= length * max_bits // n
        within |= prefixes
    same_key = (F.col("a.at") == F.col("b.at")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
    pairs = few.alias("a").join(few.alias("b"), same_key & within).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
    return pairs.unionAll(_shared_neighbours(keyed.where("crowded").select("fp").distinct(), max_bits))


def _shared_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links each fingerprint to the smallest one with a common neighbour at half the distance."""
    if max_bits != 2:
        raise ValueError("crowded keys are linked for a distance of two bits only")
    flips = F.array(*[F.lit(0), *[F.lit(_mask([(i, 1)])) for i in range(64)]])
    around = prints.select("fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("middle"))
    least = around.groupBy("middle").agg(F.min("fp").alias("a"), F.max("fp").alias("z")).where("a < z")
    return around.join(least, "middle").where("fp > a").select("a", F.col("fp").alias("b")).distinct()


def _plain(docs: DataFrame) -> DataFrame:
    """Each document as a struct with its id and text; exploding makes the text a plain column, as Python UDFs need."""
    return packed(docs, d=docs["doc_id"], t=F.explode(F.array(docs["text"])))


def _rooted(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """doc_id and fp of every document; fp, smallest doc_id and root fingerprint of its group for every fingerprint."""
    spark = docs.sparkSession
    rows = _plain(docs).select(F.col("d").alias("doc_id"), fingerprint(F.col("t"), shingle_words).alias("fp"))
    rows = materialise(spark, rows, "fingerprints")
    classes = materialise(spark, rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    roots = components(near_pairs(classes.select("fp"), max_bits))
    return rows, classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))


def groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp and component_id (smallest doc_id of the group) of every document."""
    rows, rooted = _rooted(docs, shingle_words, max_bits)
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(rooted.join(named, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest id, with the columns it came with."""
    found, rooted = _rooted(docs, shingle_words, max_bits)
    # By root: groups without any id, or with the same smallest id, are still different groups.
    chosen = found.join(rooted.select("fp", "root"), "fp").groupBy("root").agg(F.min(F.struct("doc_id", "fp")).alias("k"))
    rows = _plain(docs).select("row", "d", fingerprint(F.col("t"), shingle_words).alias("f"))
    kept = rows.join(chosen, rows["f"].eqNullSafe(chosen["k.fp"]) & rows["d"].eqNullSafe(chosen["k.doc_id"]))
    first = F.row_number().over(Window.partitionBy("f", "d").orderBy("f"))
    return kept.withColumn("copy", first).where("copy = 1").select("row.*")
