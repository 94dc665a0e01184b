"""Near-duplicate documents by SetSketch: documents link if their sets of word shingles are similar enough.

A register of a sketch holds, on a scale of powers of ``base`` and truncated to 16 bits, the smallest of exponentially
distributed hashes of a set. Sketches merge by the larger register, and alike sets agree in many of them. Documents that agree
in a band of registers are compared: the likelihood of their registers, given the sizes of both sets, estimates the
similarity, and pairs that may reach the least one are verified on their full sets.

Documents with equal sets are one class from the start. A band's classes first meet only its hub, the class that shares most
bands with others; those found alike are one component and never meet again. What is still apart meets in pairs, or, where a
band is crowded, in blocks of rows that a task compares as matrices. So rows grow with a group's size, not with its square,
and every pair that shares a band is either compared or already connected. A pair at the least similarity shares no band
once in two million cases.

Defined results: letters A-Z count as lower case. A text shorter than a shingle is one shingle of all its words. Texts without
words, null ones included, have an empty set and link to nothing. Equal ids stay separate rows. Null ids name a group
only if it has no other id. Shingles are told apart by 64-bit hashes, and so are sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mgtables.llm.clusters import components
from mgtables.operators.joins import bounded_broadcast
from mgtables.session import materialise


@dataclass(frozen=True)
class SketchSettings:
    shingle_words: int = 5
    #: Least size of the intersection of linked sets, in percent of the union.
    least_percent: int = 85
    bands: int = 20
    values: int = 4
    base: float = 1.001
    rate: float = 20.0
    #: Pairs stay candidates unless the best estimate is this much likelier (as a logarithm) than the least similarity: 5 sigma.
    margin: float = 12.5
    #: Classes under one band that meet in pairs; more meet in blocks of ``block`` classes.
    paired_band: int = 32
    block: int = 256


#: Wanted documents (16 bytes each) that are sent to every task; beyond, the join shuffles.
SENT_DOCUMENTS = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _STEP
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text."""
    from xxhash import xxh3_64_intdigest

    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    hashes = np.fromiter(map(xxh3_64_intdigest, words), "uint64", len(words))
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1 if words else 0, size, "uint64")
    for k in range(size):
        joined = _mixed(joined + hashes[k : k + len(joined)])
    return np.unique(joined)


def registers(hashes: np.ndarray, settings: SketchSettings) -> np.ndarray:
    """The sketch of a set that is not empty."""
    count = settings.bands * settings.values
    seeds = np.random.default_rng(11).integers(1, 1 << 63, (count, 1), "uint64") * np.uint64(2) + np.uint64(1)
    least = np.full(count, np.iinfo("uint64").max)
    for at in range(0, len(hashes), 4096):  # bounded memory for very long texts
        least = np.minimum(least, (hashes[at : at + 4096] * seeds).min(1))
    drawn = -np.log1p(-(least.astype("float64") + 0.5) / 2.0**64 * (1 - 2.0**-52)) / settings.rate
    return np.clip(np.floor(1 - np.log(drawn) / np.log(settings.base)), 0, 65535).astype("uint16")


def _binary(rows: list[np.ndarray | None]) -> pa.Array:
    return pa.array([None if r is None else r.tobytes() for r in rows], "binary")


def sketches(docs: DataFrame, settings: SketchSettings = SketchSettings()) -> DataFrame:
    """doc_id, text_hash, size of the set, its hash ``id`` and its registers; the last two are null for an empty set."""
    from xxhash import xxh3_64_intdigest

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, settings.shingle_words) for t in batch.column(2).cast("binary").to_pylist()]
            ids = np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], "uint64").view("int64")
            sizes = np.array([len(s) for s in sets], "int64")
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(sizes), pa.array(ids, mask=sizes == 0),
                _binary([registers(s, settings) if len(s) else None for s in sets]),
            ], ["doc_id", "text_hash", "size", "id", "registers"])

    rows = docs.select(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]).alias("text_hash"), docs["text"])
    return rows.mapInArrow(run, "doc_id long, text_hash long, size long, id long, registers binary")


def _banded(classes: DataFrame, settings: SketchSettings) -> DataFrame:
    """A row for each class and band: key, id and size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column(2).to_pylist()), "uint16").reshape(-1, settings.bands, settings.values)
                keys = np.tile(np.arange(1, settings.bands + 1, dtype="uint64"), (len(values), 1))
                for k in range(settings.values):
                    keys = _mixed(keys + values[:, :, k].astype("uint64") * _STEP)
                which = pa.array(np.repeat(np.arange(len(values)), settings.bands))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.reshape(-1).view("int64")), batch.column(0).take(which), batch.column(1).take(which)], ["key", "id", "size"]
                )

    return classes.select("id", "size", "registers").mapInArrow(run, "key long, id long, size long")


def _similarity_likelihood(settings: SketchSettings, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray):
    """Log-likelihood of a similarity, as a function, from the registers of pairs and the sizes of their sets."""
    above, below, equal = (a > b).sum(1), (a < b).sum(1), (a == b).sum(1)
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    chance = lambda x: -np.log1p(-np.maximum(x, 1e-12) * (settings.base - 1) / settings.base) / np.log(settings.base)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * similarity), chance(v - u * similarity)
        return above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-12))

    return likelihood


def may_reach(least: float, settings: SketchSettings, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether pairs of sketches can belong to sets of at least this similarity, by the best joint estimate."""
    likelihood = _similarity_likelihood(settings, a, b, size_a, size_b)
    most = np.minimum(size_a / size_b, size_b / size_a)
    low, high = np.zeros(len(most)), most.copy()
    for _ in range(40):  # the likelihood has a single peak
        third = (high - low) / 3
        rises = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rises, low + third, low), np.where(rises, high, high - third)
    best = (low + high) / 2
    at_least = np.minimum(least, most)
    return (most >= least - 1e-9) & ((best >= least) | (likelihood(best) - likelihood(at_least) <= settings.margin))


def _alike(pairs: DataFrame, classes: DataFrame, sets: DataFrame, settings: SketchSettings) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketch = lambda i: np.frombuffer(b"".join(batch.column(i).to_pylist()), "uint16").reshape(batch.num_rows, -1)
                size = lambda i: batch.column(i).to_numpy().astype("float64")
                keep = may_reach(settings.least_percent / 100, settings, sketch(2), sketch(3), size(4), size(5))
                yield batch.select([0, 1]).filter(pa.array(keep))

    side = lambda x: classes.select(F.col("id").alias(x), F.col("registers").alias(f"r{x}"), F.col("size").alias(f"n{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "ra", "rb", "na", "nb")
    likely = both.mapInArrow(run, "a long, b long")
    full = likely.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return full.where(100 * common >= settings.least_percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right one."""
    flat, count = np.concatenate([*left, *right]), len(left) + len(right)
    owner = np.repeat(np.arange(count), [len(s) for s in (*left, *right)])
    _, codes = np.unique(flat, return_inverse=True)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    total, width = np.zeros((len(left), len(right)), "float32"), 4096
    for first in range(0, int(codes[-1]) + 1, width):  # so many shingles at a time
        part = slice(*np.searchsorted(codes, [first, first + width]))
        held = np.zeros((count, width), "float32")
        held[owner[part], codes[part] - first] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total.astype("int64")


def _compared(settings: SketchSettings):
    """Compares two blocks of classes; returns links that connect all those found alike."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        none = pa.table({"a": pa.array([], "int64"), "b": pa.array([], "int64")})
        if not left.num_rows or not right.num_rows:
            return none
        x, y = ([np.array(s, "int64") for s in t["shingles"].to_pylist()] for t in (left, right))
        common, sizes = _common(x, y), np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y])
        linked = 100 * common >= settings.least_percent * (sizes - common)
        ids = np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()])
        _, name = np.unique(ids, return_inverse=True)  # a class may be on both sides
        ends, beyond = (name[: len(x)], name[len(x) :]), len(ids)
        label, before = np.arange(beyond), None
        while before is None or (label != before).any():  # the smallest name spreads along the links
            before = label.copy()
            np.minimum.at(label, ends[0], np.where(linked, label[ends[1]], beyond).min(1))
            np.minimum.at(label, ends[1], np.where(linked, label[ends[0]][:, None], beyond).min(0))
        first = dict(zip(name.tolist(), ids.tolist()))
        links = [(first[n], first[int(label[n])]) for n in first if label[n] != n]
        return pa.table({"a": [a for a, _ in links], "b": [b for _, b in links]}, schema=none.schema) if links else none

    return run


def _links_in_blocks(crowded: DataFrame, sets: DataFrame, settings: SketchSettings) -> DataFrame:
    """Links within crowded bands (key, id, root) between their largest component and the rest, and within the rest."""
    by_root = crowded.groupBy("key", "root").count()
    totals = by_root.groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
    blocks = lambda n: F.ceil(n / settings.block).cast("int")
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    rows = crowded.join(totals, "key").withColumn("lefts", blocks(F.col("all") - F.col("most"))).withColumn("rights", blocks(F.col("all")))
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.where("root <> main").select("key", part(F.col("lefts")).alias("i"), upto("rights").alias("j"), "id")
    right = rows.select("key", upto("lefts").alias("i"), part(F.col("rights")).alias("j"), "id")
    # toDF names the columns anew: both sides come from the same tables.
    left, right = (side.select("id", "key", "i", "j").join(sets, "id").toDF("id", "key", "i", "j", "shingles").groupBy("key", "i", "j") for side in (left, right))
    return left.cogroup(right).applyInArrow(_compared(settings), "a long, b long")


def similar_classes(docs: DataFrame, classes: DataFrame, settings: SketchSettings = SketchSettings()) -> DataFrame:
    """Links (a, b) that connect all classes with similar enough sets."""
    spark = docs.sparkSession
    # Members and their number read the same shuffle.
    banded = _banded(classes, settings).repartition("key")
    members = banded.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialise(spark, banded.join(members, "key"), "shared-bands")

    degrees = shared.groupBy("id").agg(F.sum("members").alias("degree"))
    wanted = degrees.join(classes, "id").select("first.doc_id", "first.text_hash")
    texts = docs.select(docs["doc_id"].cast("long").alias("d"), F.xxhash64(docs["text"]).alias("h"), docs["text"].alias("t"))
    texts = texts.join(bounded_broadcast(wanted, SENT_DOCUMENTS), F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("h") == F.col("text_hash")), "left_semi")

    def full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            sets = [shingles(t, settings.shingle_words) for t in batch.column(0).cast("binary").to_pylist()]
            ids = np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], "uint64").view("int64")
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([s.view("int64") for s in sets], pa.list_(pa.int64()))], ["id", "shingles"])

    sets = texts.select("t").mapInArrow(full, "id long, shingles array<long>").groupBy("id").agg(F.first("shingles").alias("shingles"))
    sets = materialise(spark, sets, "shingle-sets")

    ranked = shared.join(degrees, "id")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("degree", "id")).alias("hub")).select("key", F.col("hub.id").alias("hub"))
    shared = materialise(spark, shared.join(hubs, "key"), "bands-with-hubs")
    near = lambda x, y: 100 * F.least(x, y) >= settings.least_percent * F.greatest(x, y)
    to_hub = shared.where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = materialise(spark, _alike(to_hub, classes, sets, settings), "links-to-hubs")

    roots = components(links).withColumnRenamed("node", "id")
    rooted = shared.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    # The hub has met all others; what else lies in two components has not met yet.
    apart = rooted.groupBy("key").agg(F.count_if(F.col("id") != F.col("hub")).alias("others"), F.min("root").alias("low"), F.max("root").alias("high"))
    rest = materialise(spark, rooted.join(apart.where("others > 1 and low < high").select("key"), "key", "left_semi"), "bands-apart")
    few = rest.where((F.col("members") <= settings.paired_band) & (F.col("id") != F.col("hub")))
    one, other = few.select("key", F.col("id").alias("a"), F.col("size").alias("na"), F.col("root").alias("ra")), few.select("key", F.col("id").alias("b"), F.col("size").alias("nb"), F.col("root").alias("rb"))
    pairs = one.join(other, "key").where((F.col("a") < F.col("b")) & (F.col("ra") != F.col("rb")) & near(F.col("na"), F.col("nb"))).select("a", "b").distinct()
    blocks = _links_in_blocks(rest.where(F.col("members") > settings.paired_band).select("key", "id", "root"), sets, settings)
    return links.unionAll(materialise(spark, _alike(pairs, classes, sets, settings).unionAll(blocks), "other-links"))


def groups(docs: DataFrame, settings: SketchSettings = SketchSettings()) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group) and kept (whether it is that document) of every row."""
    spark = docs.sparkSession
    rows = materialise(spark, sketches(docs, settings), "sketches")
    classes = rows.where("id is not null").groupBy("id").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("size").alias("size"), F.first("registers").alias("registers")
    )
    classes = materialise(spark, classes, "sketch-classes")
    roots = components(similar_classes(docs, classes, settings)).withColumnRenamed("node", "id")
    rooted = classes.select("id", "least").join(roots, "id", "left").select("id", "least", F.coalesce("root", "id").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("name")), "root").select("id", "name")
    found = rows.select("doc_id", F.col("size").alias("n_shingles"), "id").join(named, "id", "left")
    component = F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("name"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
