"""Finds passages that repeat within or across documents, by MinHash over content-defined paragraphs.

A passage may be copied into the middle of another text, so line ends do not show where it starts. Texts are therefore
cut into paragraphs at words whose hash is the smallest within ``reach`` words on either side: wherever a passage
stands, it is cut at the same words. Paragraphs (about twice ``reach`` words each) that agree in a band of MinHash values
are compared by the exact Jaccard similarity of their word shingles; linked ones form components. The first occurrence in
a component stays, the others are removed, and neighbouring removed paragraphs join to spans. Only spans of at least
``least_words`` words count, so common phrases stay.

Equal paragraphs are one class before any band is compared. A band with very many different paragraphs is split by their
rarest shingles, of which two similar paragraphs must share one. Where a part is still large (variants of one passage),
its paragraphs are compared with the most frequent one, and only those unlike it with all others. No link is lost by this.

Words are compared without case and punctuation. Defined results: null and empty texts and empty tables have no
paragraphs. Documents are told apart by doc_id and text together, so rows equal in both count as one document, and others
that share an id or have none don't. Null ids come first in the order of occurrences; as kept documents they aren't named.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mgtables.llm.clusters import components
from mgtables.llm.decontamination import tokens
from mgtables.operators.joins import bounded_broadcast
from mgtables.session import materialise


@dataclass(frozen=True)
class PassageSettings:
    reach: int = 6
    shingle_words: int = 5
    least_similarity: float = 0.8
    #: Pairs at the least similarity share one of 4 bands of 2 values with a chance of 98 percent.
    bands: int = 4
    values: int = 2
    least_words: int = 16
    #: Different paragraphs under one band that are compared in all pairs; larger bands are split first.
    paired_band: int = 32


SLICE = 256
#: Wanted paragraphs (8 bytes each) that are sent to every task; beyond, the join shuffles.
SENT_PARAGRAPHS = 2_000_000
_TOP = np.iinfo("uint64").max
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _BASE
    return x ^ (x >> np.uint64(29))


class Cut:
    """The paragraphs of some texts, as arrays over all of them."""

    def __init__(self, texts: list[str | None], settings: PassageSettings):
        from xxhash import xxh3_64_intdigest

        reach, size = settings.reach, settings.shingle_words
        parts = [np.fromiter(map(xxh3_64_intdigest, ws := tokens(t)), "uint64", len(ws)) for t in texts]
        gap = np.full(reach, _TOP, "uint64")  # between texts; never a smallest hash
        words = np.concatenate([gap, *(x for p in parts for x in (p, gap))])
        lengths = np.array([len(p) for p in parts])
        begins = np.cumsum(lengths + reach) - lengths
        smallest = np.ones(len(words), bool)
        for k in range(1, reach + 1):
            smallest[k:] &= words[k:] < words[:-k]
            smallest[:-k] &= words[:-k] < words[k:]
        smallest[begins[lengths > 0]] = True
        gaps = np.ones(len(words), bool)
        for b, n in zip(begins.tolist(), lengths.tolist()):
            gaps[b : b + n] = False
        smallest &= ~gaps
        starts = np.flatnonzero(smallest)
        text_of = np.searchsorted(begins, starts, side="right") - 1
        ends = np.minimum(np.append(starts[1:], len(words)), (begins + lengths)[text_of])
        whole = ends - starts >= size  # a text's last words may be too few for a shingle
        self.starts, self.ends, self.text_of = starts[whole], ends[whole], text_of[whole]
        self.first_word = self.starts - begins[self.text_of]
        n = len(words) - size + 1
        self.shingles = np.zeros(len(words), "uint64")
        for k in range(size):
            self.shingles[:n] = _mixed(self.shingles[:n] + words[k : k + n])
        # A paragraph's text is known by all its words: the sum of each word's hash with its place.
        place = np.arange(len(words)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(words)]])))
        placed = np.where(gaps, np.uint64(0), _mixed(words + place.astype("uint64") * _BASE))
        self.hashes = np.add.reduceat(placed, starts)[whole] if len(starts) else np.array([], "uint64")
        # Shingles that reach over a paragraph's end are no part of it.
        self.inside = np.zeros(len(words), bool)
        edges = np.zeros(len(words) + 1, int)
        np.add.at(edges, self.starts, 1)
        np.add.at(edges, self.ends - size + 1, -1)
        self.inside = np.cumsum(edges[:-1]) > 0
        self._all_starts, self._whole = starts, whole

    def bands(self, settings: PassageSettings) -> np.ndarray:
        """A key for each band of each paragraph."""
        keys = np.zeros((len(self.starts), settings.bands), "uint64")
        multipliers = np.random.default_rng(7).integers(1, 1 << 63, (settings.bands, settings.values), "uint64") * np.uint64(2) + np.uint64(1)
        for band in range(settings.bands if len(self.starts) else 0):
            keys[:, band] = band + 1
            for m in multipliers[band]:
                values = np.where(self.inside, self.shingles * m, _TOP)
                keys[:, band] = _mixed(keys[:, band] + np.minimum.reduceat(values, self._all_starts)[self._whole])
        return keys


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype("int32")), pa.array(values.view("int64")))


def paragraphs(docs: DataFrame, settings: PassageSettings = PassageSettings(), with_shingles: bool = False) -> DataFrame:
    """doc_id, text_hash, first_word, n_words and hash of every paragraph, with its band keys or else its shingles."""
    last = "shingles" if with_shingles else "bands"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                part = whole.slice(at, SLICE)
                cut = Cut(part.column(1).to_pylist(), settings)
                n = cut.ends - cut.starts
                if with_shingles:
                    lists = _lists(cut.shingles[cut.inside], np.cumsum(n - settings.shingle_words + 1))
                else:
                    lists = _lists(cut.bands(settings).reshape(-1), np.arange(1, len(n) + 1) * settings.bands)
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c).take(pa.array(cut.text_of)) for c in (0, 2)), pa.array(cut.first_word.astype("int32")), pa.array(n.astype("int32")),
                    pa.array(cut.hashes.view("int64")), lists,
                ], ["doc_id", "text_hash", "first_word", "n_words", "hash", last])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"doc_id long, text_hash long, first_word int, n_words int, hash long, {last} array<long>"
    )


def _groups(members: DataFrame) -> DataFrame:
    """Members (key, hash, n) of keys that several share, with their number and the most frequent of them."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.max(F.struct("n", "hash")).alias("top")).where("members > 1")
    return members.join(sizes, "key").select("key", "hash", "n", "members", F.col("top.hash").alias("top"))


def _pairs(some: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of different paragraphs under one key, each once."""
    both = some.select("key", F.col("hash").alias("x")).join(others.select("key", F.col("hash").alias("y")), "key").where("x <> y")
    return both.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, settings: PassageSettings) -> DataFrame:
    """The pairs (a, b) whose shingles are similar enough."""
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= settings.least_similarity * (F.size("x") + F.size("y") - common)).select("a", "b")


def _rare_shingles(sets: DataFrame, settings: PassageSettings) -> DataFrame:
    """The rarest shingles of each set, as many as it takes for two similar sets to have one of them in common."""
    held = sets.select("hash", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = held.join(holders, "shingle", "left").groupBy("hash", "size").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)).alias("holders"), "shingle"))).alias("ranked")
    )
    needed = (F.col("size") - F.ceil(settings.least_similarity * F.col("size") - 1e-9) + 1).cast("int")
    return ranked.select("hash", F.explode(F.slice("ranked", 1, needed)).alias("s")).where("s.holders > 1").select("hash", "s.shingle")


def similar_paragraphs(docs: DataFrame, found: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """Links (a, b) between the hashes of different paragraphs that are similar enough.

    Paragraphs under one band that are similar to each other are always connected, if not always by a link of their own.
    """
    spark = docs.sparkSession
    classes = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.first("bands").alias("bands"))
    # Sizes and members read the same shuffle, as both use all of its columns.
    keyed = classes.select("hash", "n", F.explode("bands").alias("key")).repartition("key")
    shared = materialise(spark, _groups(keyed), "shared-bands")
    wanted = shared.select("hash").distinct()
    sets = paragraphs(docs, settings, with_shingles=True).select("hash", "shingles").join(bounded_broadcast(wanted, SENT_PARAGRAPHS), "hash", "left_semi")
    sets = materialise(spark, sets.groupBy("hash").agg(F.array_distinct(F.first("shingles")).alias("shingles")), "passage-shingles")
    is_small = F.col("members") <= settings.paired_band
    small = shared.where(is_small)

    crowded = shared.where(~is_small)
    rare = _rare_shingles(sets.join(crowded.select("hash").distinct(), "hash", "left_semi"), settings)
    split = crowded.join(rare, "hash").select(F.xxhash64("key", "shingle").alias("key"), "hash", "n")
    parts = materialise(spark, _groups(split), "crowded-bands")
    small_parts, large_parts = parts.where(is_small), parts.where(~is_small)
    # What is like the most frequent paragraph is connected through it; only the rest has to meet every member.
    to_top = large_parts.where("hash <> top").select(F.least("hash", "top").alias("a"), F.greatest("hash", "top").alias("b")).distinct()
    near_top = materialise(spark, _similar(to_top, sets, settings), "near-top")
    ends = large_parts.where("hash <> top").withColumn("a", F.least("hash", "top")).withColumn("b", F.greatest("hash", "top"))
    rest = ends.join(near_top, ["a", "b"], "left_anti")

    pairs = _pairs(small, small).union(_pairs(small_parts, small_parts)).union(_pairs(rest, large_parts)).distinct()
    return _similar(pairs, sets, settings).union(near_top)


def repeated_passages(docs: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """Spans that repeat an earlier passage: doc_id, first_word, n_words and the documents where the first ones stand."""
    spark = docs.sparkSession
    found = materialise(spark, paragraphs(docs, settings), "paragraphs")
    roots = components(similar_paragraphs(docs, found, settings))
    # Only classes that occur twice or have a link can repeat anything.
    linked = roots.select("node", "root").union(roots.select("root", "root")).distinct().toDF("hash", "root")
    classes = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_hash", "first_word")).alias("first"))
    classes = classes.join(linked, "hash", "left").where("n > 1 or root is not null").select("hash", "first", F.coalesce("root", "hash").alias("root"))
    classes = materialise(spark, classes, "passage-classes")
    firsts = classes.groupBy("root").agg(F.min("first").alias("kept"))
    known = classes.join(firsts, "root").select("hash", "kept")

    gone = found.select("hash", "doc_id", "text_hash", "first_word", "n_words").join(known, "hash").where(F.struct("doc_id", "text_hash", "first_word") > F.col("kept"))
    gone = gone.select("doc_id", "text_hash", "first_word", "n_words", F.col("kept.doc_id").alias("kept_doc_id")).distinct()
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("first_word")
    starts = F.coalesce(F.lag(F.col("first_word") + F.col("n_words")).over(in_text) < F.col("first_word"), F.lit(True))
    spans = gone.withColumn("starts", starts.cast("int")).withColumn("span", F.sum("starts").over(in_text))
    return (
        spans.groupBy("doc_id", "text_hash", "span")
        .agg(F.min("first_word").alias("first_word"), F.sum("n_words").cast("int").alias("n_words"), F.sort_array(F.collect_set("kept_doc_id")).alias("kept_doc_ids"))
        .where(F.col("n_words") >= settings.least_words).drop("text_hash", "span")
    )
