"""Removes lines that repeat an earlier line, exactly or but for a few edits.

Lines within ``max_edits`` edits are found by a segment-partition join. Each distinct line is cut into max_edits + 1
segments; two near lines share at least one of them, shifted by at most the edits before it. So every line is indexed
by its segments and probes the index, for each shorter length in reach, with just the substrings where that segment can
lie. Candidates are verified with an edit distance that keeps a diagonal band of the table in the bits of one number.

A line goes if an earlier line (by doc_id, then line number) that stays is equal or near. So whatever goes, a line like it is
still there, and no two near lines both stay. Where very many lines share a segment, such as lines that differ in a number,
they are first compared with the earliest of them; only those unlike it meet each other, and their edit distance is taken
within the join. Should that earliest line go itself, the lines that were like it are looked at again. Lines under ``min_chars`` characters
are compared for equality only, as a few edits make another line of them. Lines without a letter or digit stay: they
are blank or shape the text.

Defined results: a null text has no lines and stays null. Rows with equal doc_id and text count as one document and
are treated alike; rows with equal or null ids and different texts are different documents, in the order of their texts'
hashes. Null ids come first in the order. Distinct lines, and texts of one id, are told apart by a 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mgtables.llm.columns import indices, let
from mgtables.operators.joins import bounded_broadcast
from mgtables.session import materialise


#: Letters that are counted together when candidates are compared; eight groups at most.
LETTER_GROUPS = ("ae", "io", "nu", "rt", "sd", "hl", "cmg", "pbwyfk")


@dataclass(frozen=True)
class LineSettings:
    max_edits: int = 2
    #: Shortest line that is compared for near copies; exact ones are found at any length.
    min_chars: int = 30
    #: Lines with a common segment that are compared in pairs; of more, most are compared with the earliest only.
    paired_key: int = 64


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that holds a word, with its place and size."""
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(r"[\p{L}\p{N}]"))
        .select(F.struct("doc_id", "text_hash", "line_no").alias("at"), "line", F.length("line").alias("size"), F.xxhash64("line").alias("line_hash"))
    )


def _segment(line: Column, length: Column, i: int, edits: int, shift: int = 0) -> Column:
    """Key of the substring where a line of this length has its segment i, moved by ``shift`` characters."""
    first = F.floor(length * i / (edits + 1)).cast("int")
    after = F.floor(length * (i + 1) / (edits + 1)).cast("int")
    return F.xxhash64(length, F.lit(i), F.substring(line, first + 1 + shift, after - first))


def _probes(edits: int) -> list[tuple[int, int, int]]:
    """Which substrings to look up, as (characters shorter, segment, shift).

    With i edits at most before the segment and the others after it, the shift is bounded from both ends.
    """
    return [
        (shorter, i, shift)
        for shorter in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1)
    ]


def edit_distance(a: Column, b: Column, band: int) -> Column:
    """Levenshtein distance of two texts, exact up to ``band`` and larger than it beyond.

    Column i of the table is held as the vertical steps of the 2 * band + 1 cells around the diagonal, a bit each,
    and updated with a few operations on whole numbers. Lengths may differ by ``band`` at most.
    """
    width, low = 2 * band + 1, (1 << (2 * band + 1)) - 1
    flip = lambda x: F.bitwise_not(x).bitwiseAND(F.lit(low))
    bit = lambda x, at: F.shiftright(x, at).bitwiseAND(F.lit(1)) if isinstance(at, int) else F.getbit(x, at).cast("int")

    def run(x: Column, y: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            equal = sum(
                (F.when(F.get(x, i + (t - band)) == F.get(y, i), 1 << t).otherwise(0) for t in range(1, width)),
                F.when(F.get(x, i - band) == F.get(y, i), 1).otherwise(0),
            )
            last = F.size(x) - 1 - i + band  # bit of the last row, once the band has reached it

            def move(e: Column) -> Column:
                d0 = (e.bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"]).bitwiseOR(e).bitwiseOR(s["down"]).bitwiseAND(F.lit(low))
                return let(d0, lambda d: let(F.struct(
                    s["down"].bitwiseOR(flip(d.bitwiseOR(s["up"]))).alias("more"), d.bitwiseAND(s["up"]).alias("less"),
                ), lambda h: F.struct(
                    h["less"].bitwiseOR(flip(F.shiftright(d, 1).bitwiseOR(h["more"]))).alias("up"),
                    F.shiftright(d, 1).bitwiseAND(h["more"]).alias("down"),
                    (s["n"] + F.when(last >= 2 * band, 1 - bit(d, 2 * band)).otherwise(
                        bit(h["more"], F.greatest(last, F.lit(0))) - bit(h["less"], F.greatest(last, F.lit(0)))
                    )).alias("n"),
                )))

            return let(equal, move)

        start = F.struct(F.lit(low - (1 << band) + 1).alias("up"), F.lit(0).alias("down"), F.lit(band).alias("n"))
        return F.aggregate(indices(0, F.size(y)), start, step, lambda s: s["n"])

    return let(F.split(a, ""), lambda x: let(F.split(b, ""), lambda y: run(x, y)))


def letter_counts(line: Column) -> Column:
    """How often each group of letters occurs in a line, a byte for each group."""

    def counts(text: Column, i: int) -> Column:
        # Each group is taken out of what the ones before it have left, so the text gets shorter by a byte a letter.
        if i == len(LETTER_GROUPS):
            return F.lit(0).cast("long")
        found = lambda left: F.shiftleft(F.least(F.octet_length(text) - F.octet_length(left), F.lit(255)).cast("long"), 8 * i)
        without = reduce(lambda left, letter: F.replace(left, F.lit(letter), F.lit("")), LETTER_GROUPS[i], text)
        return let(without, lambda left: found(left).bitwiseOR(counts(left, i + 1)))

    return counts(line, 0)


def letters_apart(a: Column, b: Column) -> Column:
    """Sum of the differences of two lines' letter counts; an edit changes it by two at most."""
    part = lambda x, i: F.shiftrightunsigned(x, 8 * i).bitwiseAND(F.lit(255))
    return reduce(Column.__add__, [F.abs(part(a, i) - part(b, i)) for i in range(len(LETTER_GROUPS))])


def distinct_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """Hash, first place and number of each distinct line, with the keys it is indexed by and those it looks up.

    The index keys come first; they also look up lines of the same length with a segment in the same place. Copies of a
    line are merged within tasks before the shuffle, so a very common line is no more work than a rare one. Lines that
    are too short for near copies have no keys.
    """
    k = settings.max_edits
    size = F.col("size")
    own = [_segment(F.col("line"), size, i, k) for i in range(k + 1)]
    others = [_segment(F.col("line"), size - shorter, i, k, shift) for shorter, i, shift in _probes(k) if shorter or shift]
    if_long = lambda value: F.when(size >= settings.min_chars, value)
    lines = _lines(docs).select(
        "line_hash", "at",
        if_long(F.array(*own, *others)).alias("keys"), if_long(letter_counts(F.col("line"))).alias("letters"),
    )
    return lines.groupBy("line_hash").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.first("keys").alias("keys"), F.first("letters").alias("letters")
    )


def _ordered(pairs: DataFrame) -> DataFrame:
    """Pairs of different lines (x, y, each a struct that starts with its first place) as (earlier, later), each once."""
    return pairs.select(F.least("x", "y").alias("earlier"), F.greatest("x", "y").alias("later")).distinct()


def _near(pairs: DataFrame, texts: DataFrame, settings: LineSettings) -> DataFrame:
    """The pairs (earlier, later) within ``max_edits`` edits."""
    both = pairs.withColumn("a", F.col("earlier.line_hash")).withColumn("b", F.col("later.line_hash"))
    both = both.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    return both.where(edit_distance(F.col("line_a"), F.col("line_b"), settings.max_edits) <= settings.max_edits).select("earlier", "later")


def _near_in_crowd(members: DataFrame, texts: DataFrame, settings: LineSettings) -> DataFrame:
    """Links under crowded keys: to the earliest line of each key, and between lines unlike it."""
    edits = settings.max_edits
    leaders = members.groupBy("key").agg(F.min("line").alias("leader"))
    led = members.join(leaders, "key").where("line.line_hash <> leader.line_hash")
    to_leader = led.where(letters_apart(F.col("letters"), F.col("leader.letters")) <= 2 * edits).select(F.col("line").alias("x"), F.col("leader").alias("y"))
    near_leader = materialise(members.sparkSession, _near(_ordered(to_leader), texts, settings), "near-earliest")
    like = near_leader.select(F.col("earlier.line_hash").alias("l"), F.col("later.line_hash").alias("h"))
    rest = led.join(like, (F.col("leader.line_hash") == F.col("l")) & (F.col("line.line_hash") == F.col("h")), "left_anti")
    rest = rest.withColumn("line_hash", F.col("line.line_hash")).join(texts.toDF("line_hash", "t"), "line_hash").select("key", "i", "line", "letters", "t")
    one = rest.where(F.col("i") <= edits).select("key", F.col("line").alias("x"), F.col("letters").alias("u"), F.col("t").alias("s"))
    other = rest.select("key", F.col("line").alias("y"), F.col("letters").alias("v"), "t")
    close = (letters_apart(F.col("u"), F.col("v")) <= 2 * edits) & (edit_distance(F.col("s"), F.col("t"), edits) <= edits)
    return near_leader.union(_ordered(one.join(other, "key").where((F.col("x.line_hash") != F.col("y.line_hash")) & close)))


def _settled(links: DataFrame) -> DataFrame:
    """The lines that go, each with the earliest line like it that stays: columns line_hash and near.

    In each round, lines without an earlier undecided line like them stay, and lines like these go.
    """
    spark = links.sparkSession
    slim = links.select(F.col("earlier.line_hash").alias("e"), F.col("later.line_hash").alias("l"), F.col("earlier.first").alias("at"))
    gone, open_links = None, slim.select("e", "l")
    while not open_links.isEmpty():
        waiting = open_links.select(F.col("l").alias("e")).distinct()
        out = materialise(spark, open_links.join(waiting, "e", "left_anti").select("l").distinct(), "lines-gone")
        gone = out if gone is None else gone.union(out)
        left = open_links.join(out, "l", "left_anti").join(out.select(F.col("l").alias("e")), "e", "left_anti")
        open_links = materialise(spark, left, "lines-open")
    if gone is None:
        return slim.select(F.col("l").alias("line_hash"), F.col("at").alias("near")).where("false")
    stays = slim.join(gone.select(F.col("l").alias("e")), "e", "left_anti")
    return stays.join(gone, "l", "left_semi").groupBy(F.col("l").alias("line_hash")).agg(F.min("at").alias("near"))


def near_lines(docs: DataFrame, distinct: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """The distinct lines that go for a near one: line_hash, and the first place ``near`` of the earliest such line that stays."""
    spark, edits = docs.sparkSession, settings.max_edits
    # Dealt out by key once; all that follows reads the same shuffle. Copies of a text with other words in them share many
    # segments; their letters tell them apart within the join.
    line = F.struct("first", "line_hash", "letters").alias("line")
    keys = distinct.select("line_hash", "letters", F.posexplode("keys").alias("i", "key")).repartition("key")
    crowded = keys.where(F.col("i") <= edits).groupBy("key").count().where(F.col("count") > settings.paired_key).select("key")
    crowded = bounded_broadcast(materialise(spark, crowded, "crowded-keys"))
    few = keys.join(crowded, "key", "left_anti")
    found = (
        few.where(F.col("i") <= edits).select("key", F.col("line_hash").alias("x"), F.col("letters").alias("u"))
        .join(few.select("key", F.col("line_hash").alias("y"), F.col("letters").alias("v")), "key")
        .where((F.col("x") != F.col("y")) & (letters_apart(F.col("u"), F.col("v")) <= 2 * edits))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    )
    found = materialise(spark, found, "line-candidates")
    members = distinct.select(line, "letters", F.posexplode("keys").alias("i", "key")).join(crowded, "key", "left_semi")
    members = materialise(spark, members, "crowded-lines")
    wanted = found.select(F.col("a").alias("line_hash")).union(found.select("b")).union(members.select("line.line_hash")).distinct()
    texts = _lines(docs).where(F.col("size") >= settings.min_chars).join(bounded_broadcast(wanted), "line_hash", "left_semi").groupBy("line_hash").agg(F.first("line").alias("line"))
    texts = materialise(spark, texts, "candidate-lines")

    side = lambda hashed, name: distinct.select(F.col("line_hash").alias(hashed), line.alias(name))
    pairs = _ordered(found.join(side("a", "x"), "a").join(side("b", "y"), "b"))
    links = materialise(spark, _near(pairs, texts, settings), "near-lines")
    while True:
        if not members.isEmpty():
            links = links.union(materialise(spark, _near_in_crowd(members, texts, settings), "near-lines"))
        gone = materialise(spark, _settled(links), "lines-settled")
        # Where a key's earliest line went, those that were only compared with it still have to meet each other.
        leaders = members.groupBy("key").agg(F.min("line").alias("leader")).withColumn("line_hash", F.col("leader.line_hash"))
        again = leaders.join(gone, "line_hash", "left_semi").select("key")
        left = members.join(again, "key", "left_semi").withColumn("line_hash", F.col("line.line_hash")).join(gone, "line_hash", "left_anti")
        members = materialise(spark, left.drop("line_hash"), "crowded-lines")
        if members.isEmpty():
            return gone


def _repeats(docs: DataFrame, settings: LineSettings) -> DataFrame:
    """The place ``at`` of every line that goes, the place ``kept`` of the earlier line that it repeats, and ``exact``."""
    distinct = materialise(docs.sparkSession, distinct_lines(docs, settings), "distinct-lines")
    near = near_lines(docs, distinct, settings)
    known = distinct.select("line_hash", "first", "n").join(near, "line_hash", "left").where("n > 1 or near is not null")
    places = _lines(docs).select("line_hash", "at")
    gone = places.join(known, "line_hash").where("near is not null or at > first")
    return gone.select("at", F.coalesce("near", "first").alias("kept"), F.col("near").isNull().alias("exact"))


def repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """Every line that goes, with the earlier line that it repeats: doc_id, line_no, kept_doc_id, kept_line_no, exact."""
    return _repeats(docs, settings).select(
        "at.doc_id", "at.line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"), "exact"
    )


def drop_repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """The documents without the lines that go, with the columns they came with; a text may become empty."""
    gone = _repeats(docs, settings).groupBy(F.col("at.doc_id").alias("gone_id"), F.col("at.text_hash").alias("gone_hash")).agg(F.collect_set("at.line_no").alias("numbers"))
    both = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs["doc_id"].alias("id"),
        F.xxhash64(docs["text"]).alias("text_hash"), F.split(docs["text"], "\n").alias("lines"),
    )
    both = both.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash")), "left")
    kept = let(F.col("numbers"), lambda n: F.filter("lines", lambda line, i: ~F.array_contains(n, i)))
    text = F.when(F.col("numbers").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return both.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
