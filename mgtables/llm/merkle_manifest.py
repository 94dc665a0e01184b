"""A Merkle tree over the rows of a data set, stored in blocks, that proves which rows belong to it unchanged.

Rows are the leaves. They form one tree for each part of the data (such as a language), and the parts' roots form a last
tree. ``FANOUT`` consecutive nodes become one parent; the last of a level may have fewer. A digest is the lowercase hex
SHA-256 of the texts below it, joined.

A tree is cut into blocks: aligned subtrees of ``BLOCK_LEVELS`` levels whose roots are the leaves of the next layer of
blocks. Within a block the nodes lie in van Emde Boas order: the upper half of the levels first, then every subtree of the
lower half as a whole, each laid out by the same rule. A path from leaf to root thus stays within few memory pages,
whatever their size. One task holds one block at a time, so a part with most of all rows is spread like any other.

Defined results: leaves are ordered by part, key and digest, nulls first; rows with equal key and content are interchangeable.
A part with one row has that row's digest as its root. An empty table has no blocks and no roots. Null values are
part of a digest like any other value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from mgtables.operators.joins import bounded_broadcast
from mgtables.session import materialise

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK_LEAVES = FANOUT**BLOCK_LEVELS
_BLOCK = "tree string, block long, n long, levels int, nodes binary"


def leaf_digest(*values: Column) -> Column:
    """Digest of some values; each enters with its length, so no two rows read the same."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[part(v.cast("string")) for v in values]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _size(levels: int) -> int:
    """Nodes of a full subtree with so many levels of nodes."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def slots(levels: int, level: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a level (the root's is 0) lie in a subtree with so many levels of nodes."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if level < top:
        return slots(top, level, index)
    width = FANOUT ** (level - top)
    return _size(top) + index // width * _size(levels - top) + slots(levels - top, level - top, index % width)


def _widths(n: int, levels: int) -> list[int]:
    """How many nodes each level has, from n leaves up to the root."""
    return [-(-n // FANOUT**up) for up in range(levels + 1)]


class Block:
    """The nodes of one aligned subtree, 32 bytes each, in van Emde Boas order."""

    def __init__(self, n: int, levels: int, nodes: bytes | None = None):
        self.widths, self.levels = _widths(n, levels), levels
        self.nodes = np.zeros((_size(levels + 1), 32), "uint8") if nodes is None else np.frombuffer(nodes, "uint8").reshape(-1, 32)

    def _at(self, up: int) -> np.ndarray:
        return slots(self.levels + 1, self.levels - up, np.arange(self.widths[up]))

    def fill(self, leaves: list[str]) -> Block:
        for up in range(self.levels + 1):
            if up:
                leaves = [_digest("".join(leaves[i : i + FANOUT])) for i in range(0, len(leaves), FANOUT)]
            self.nodes[self._at(up)] = np.frombuffer(bytes.fromhex("".join(leaves)), "uint8").reshape(-1, 32)
        return self

    def texts(self, up: int) -> list[str]:
        """Digests of the nodes so many levels above the leaves."""
        text = self.nodes[self._at(up)].tobytes().hex()
        return [text[i : i + 64] for i in range(0, len(text), 64)]

    def paths(self, above: list[str]) -> list[list[str]]:
        """For every leaf, the siblings left and right of its path at each level in turn, followed by ``above``."""
        paths = [above]
        for up in reversed(range(self.levels)):
            nodes = self.texts(up)
            beside = ((i, i - i % FANOUT) for i in range(len(nodes)))
            paths = [["".join(nodes[s:i]), "".join(nodes[i + 1 : s + FANOUT]), *paths[i // FANOUT]] for i, s in beside]
        return paths


def folded(digest: str, path: list[str]) -> str:
    """The root that a leaf's digest leads to along a path of siblings."""
    for left, right in zip(path[::2], path[1::2]):
        digest = _digest(left + digest + right)
    return digest


def _numbered(nodes: DataFrame, name: str) -> DataFrame:
    """The nodes with their place ``rank`` in their tree and its number of leaves n.

    They are sorted across tasks; small counts for each task and tree then give the places, so no task sees a whole tree.
    """
    order = ["tree", "key", "digest", "copy"]
    placed = nodes.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").withColumn("at", F.monotonically_increasing_id())
    placed = materialise(nodes.sparkSession, placed, name).withColumn("task", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("here"))
    tree = Window.partitionBy("tree")
    before = F.sum("here").over(tree.orderBy("task")) - F.col("here") - F.col("first")
    runs = runs.select("tree", "task", before.alias("shift"), F.sum("here").over(tree).alias("n"))
    return placed.join(bounded_broadcast(runs), ["tree", "task"]).withColumn("rank", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of one layer, from its leaves: columns tree, rank, n and digest."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        first, total = group["rank"][0].as_py(), group["n"][0].as_py()
        levels = next((up for up in range(BLOCK_LEVELS) if FANOUT**up >= total), BLOCK_LEVELS)
        block = Block(group.num_rows, levels).fill(group["digest"].to_pylist())
        return pa.table({
            "tree": group["tree"][:1], "block": pa.array([first // BLOCK_LEAVES]), "n": pa.array([total]),
            "levels": pa.array([levels], "int32"), "nodes": pa.array([block.nodes.tobytes()]),
        })

    slim = nodes.select("tree", "rank", "n", "digest", F.expr(f"rank div {BLOCK_LEAVES}").alias("block"))
    return slim.groupBy("tree", "block").applyInArrow(build, _BLOCK)


def _held(block: Column, n: Column) -> Column:
    """How many leaves a block holds, of n in its layer."""
    return F.least(n - block * BLOCK_LEAVES, F.lit(BLOCK_LEAVES))


@dataclass(frozen=True)
class Tree:
    """Numbered leaves, and the blocks of each layer from the leaves up."""

    leaves: DataFrame
    layers: list[DataFrame]

    def roots(self) -> DataFrame:
        """tree and the digest of its root; the root is the first node of a block."""
        tops = [layer.where(f"n <= {BLOCK_LEAVES}").select("tree", F.lower(F.hex(F.substring("nodes", 1, 32))).alias("digest")) for layer in self.layers]
        return _union(tops)


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionAll(frame)
    return whole


def build(nodes: DataFrame, name: str = "manifest") -> Tree:
    """One tree for each value of ``tree``, over nodes with the columns tree, key, digest and any others.

    Every layer is stored in the shared checkpoint folder, so a lost executor costs part of one layer. Their number grows
    with the logarithm of the largest tree, base 4096.
    """
    spark = nodes.sparkSession
    # Sorting samples its input first, so digests are computed once and stored.
    leaves = _numbered(materialise(spark, nodes.withColumn("copy", F.monotonically_increasing_id()), f"{name}-leaves"), f"{name}-order")
    layers, now = [], leaves
    while True:
        layers.append(materialise(spark, _blocks(now), f"{name}-blocks"))
        now = layers[-1].where(f"n > {BLOCK_LEAVES}").select(
            "tree", F.col("block").alias("rank"), F.expr(f"(n + {BLOCK_LEAVES - 1}) div {BLOCK_LEAVES}").alias("n"),
            F.lower(F.hex(F.substring("nodes", 1, 32))).alias("digest"),
        )
        if now.isEmpty():
            return Tree(leaves, layers)


def _opened(blocks: DataFrame) -> DataFrame:
    """Paths (tree, block, above) to the nodes that are leaves of these blocks, from blocks with the path ``above`` them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                paths = Block(row["held"], row["levels"], row["nodes"]).paths(row["above"])
                for at in range(0, len(paths), 256):
                    part = paths[at : at + 256]
                    first = row["block"] * BLOCK_LEAVES + at
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["tree"]] * len(part)), pa.array(np.arange(first, first + len(part))), pa.array(part)], ["tree", "block", "above"]
                    )

    slim = blocks.select("tree", "block", "levels", "nodes", _held(F.col("block"), F.col("n")).alias("held"), "above")
    return slim.mapInArrow(run, "tree string, block long, above array<string>")


def _with_paths(tree: Tree, above: DataFrame) -> DataFrame:
    """The blocks over a tree's leaves, with the path from each block's root. ``above`` goes on from every tree's root."""
    paths = None
    for layer in reversed(tree.layers):
        tops = layer.where(f"n <= {BLOCK_LEAVES}").join(above, "tree")
        inner = None if paths is None else layer.where(f"n > {BLOCK_LEAVES}").join(paths, ["tree", "block"])
        blocks = tops if inner is None else tops.unionByName(inner)
        paths = _opened(blocks)
    return blocks


def proofs(tree: Tree, above: DataFrame, shown: str = "digest") -> DataFrame:
    """The leaves with their siblings' digest ``proof`` and the root ``folded`` that the digest in column ``shown`` leads to.

    Siblings are read from the stored blocks, level by level up to the last root and from left to right. ``above`` holds, for
    each tree, the path from its root on (an empty array where the root is the last).
    """

    def check(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        paths = Block(row["held"], row["levels"], row["nodes"]).paths(row["above"])
        own = [paths[i % BLOCK_LEAVES] for i in leaves["rank"].to_pylist()]
        proof, root = [_digest("".join(p)) for p in own], [folded(d, p) for d, p in zip(leaves[shown].to_pylist(), own)]
        return leaves.drop_columns("in_block").append_column("proof", pa.array(proof)).append_column("folded", pa.array(root))

    leaves = tree.leaves.withColumn("in_block", F.expr(f"rank div {BLOCK_LEAVES}"))
    blocks = _with_paths(tree, above).select("tree", F.col("block").alias("in_block"), "levels", "nodes", _held(F.col("block"), F.col("n")).alias("held"), "above")
    both = leaves.groupBy("tree", "in_block").cogroup(blocks.groupBy("tree", "in_block"))
    return both.applyInArrow(check, StructType(tree.leaves.schema.fields + [StructField(c, StringType()) for c in ("proof", "folded")]))


def audit(leaves: DataFrame) -> DataFrame:
    """Checks every row against a manifest of all of them.

    ``leaves`` has a part's name (null: a part of its own, the first), a key, the row's true ``digest``, the digest ``shown`` by
    whoever has the row now, and any other columns. They come back with subroot (of the part), root (of all), proof (digest
    of the siblings on the way to the root), folded (the root that the shown digest leads to) and verified.
    """
    # Named so that parts sort by their bytes, with the one without a name first.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("")))
    parts = build(named, "part")
    roots = parts.roots()
    whole = build(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), "root")
    last = _with_paths(whole, whole.roots().select("tree", F.array().cast("array<string>").alias("above")))
    beyond = whole.leaves.join(_opened(last).select(F.col("block").alias("rank"), "above"), "rank").select(F.col("key").alias("tree"), "above")
    found = proofs(parts, materialise(leaves.sparkSession, beyond, "paths-of-parts"), "shown")
    root = whole.roots().first()
    both = found.join(bounded_broadcast(roots.withColumnRenamed("digest", "subroot")), "tree").withColumn("root", F.lit(root and root.digest))
    return both.drop("tree", "rank", "n").withColumn("verified", F.col("folded") == F.col("root"))
