"""Finds benchmark passages in documents by greedy string tiling.

Texts are compared as words without case and punctuation. Runs of ``tile_words`` words that a document shares with a
benchmark item are the seeds. For each document and item with a common seed, the longest common run that is not yet
covered is marked again and again (running Karp-Rabin matching finds it), down to the seed length. The share of the
item's words that such tiles cover does not depend on their order, so a reordered passage is found as well.

Benchmark items are sent to the tasks in blocks of bounded size; every document is held against every block.

Defined results: null or empty texts and items of fewer than ``tile_words`` words match nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_WORDS = 5
LEAST_COVERAGE = 0.8
#: Characters of benchmark text in one block.
BLOCK_CHARS = 20_000_000
#: Documents handled at once within an Arrow batch.
SLICE = 256

_TO_SPACE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_TO_SPACE).split()


def _run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` word ids."""
    n = len(ids) - length + 1
    total = np.zeros(max(n, 0), "uint64")
    for k in range(length if n > 0 else 0):
        total = total * _BASE + ids[k : k + n]
    return total


def tile(item: list[int], text: list[int], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles of two word id lists as (start in item, start in text, length), the longest first.

    Zero in ``text`` stands for a word that no item has.
    """
    free_item, free_text = np.ones(len(item), bool), np.array(text) != 0
    a, b = np.array(item, "uint64"), np.array(text, "uint64")
    tiles, length = [], max(least, len(item) // 2)
    while True:
        # All runs of this length that are still free in both.
        open_at = lambda free: np.flatnonzero(np.convolve(free, np.ones(length, int), "valid") == length) if len(free) >= length else np.array([], int)
        starts = defaultdict(list)
        hashes = _run_hashes(b, length)
        for j in open_at(free_text).tolist():
            starts[int(hashes[j])].append(j)
        hashes, found = _run_hashes(a, length), []
        for i in open_at(free_item).tolist():
            for j in starts.get(int(hashes[i]), ()):
                k = 0
                while i + k < len(item) and j + k < len(text) and free_item[i + k] and free_text[j + k] and item[i + k] == text[j + k]:
                    k += 1
                if k >= length:
                    found.append((-k, i, j))
        if found and -min(found)[0] >= 2 * length:  # much longer ones exist: start from their length
            length = -min(found)[0]
            continue
        for k, i, j in sorted(found):
            if free_item[i : i - k].all() and free_text[j : j - k].all():
                free_item[i : i - k] = free_text[j : j - k] = False
                tiles.append((i, j, -k))
        if length == least:
            return tiles
        length = max(least, length // 2) if not found else max(least, length - 1)


class Items:
    """A block of benchmark items, indexed by their seeds."""

    def __init__(self, rows: list[tuple[int, str]], tile_words: int):
        self.tile_words = tile_words
        split = [(item_id, tokens(text)) for item_id, text in rows]
        split = [(item_id, ws) for item_id, ws in split if len(ws) >= tile_words]
        self.word_ids = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in split for w in ws}))}
        self.items = [(item_id, [self.word_ids[w] for w in ws]) for item_id, ws in split]
        self.by_seed = defaultdict(set)
        for k, (_, ids) in enumerate(self.items):
            for seed in _run_hashes(np.array(ids, "uint64"), tile_words).tolist():
                self.by_seed[seed].add(k)
        self.seeds = np.array(sorted(self.by_seed), "uint64")

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """Position of the text, item id, words of the item, words covered and tiles, for every pair with a seed."""
        if not self.items:
            return
        # Texts follow each other with a gap of unknown words, so that no seed spans two of them.
        parts = [np.fromiter(map(self.word_ids.get, ws := tokens(t), repeat(0)), "uint64", len(ws)) for t in texts]
        gap = np.zeros(self.tile_words, "uint64")
        ids = np.concatenate([x for p in parts for x in (p, gap)])
        ends = np.cumsum([len(p) + len(gap) for p in parts])
        known = np.flatnonzero(np.convolve(ids != 0, np.ones(self.tile_words, int), "valid") == self.tile_words)
        hashes = sum_hashes(ids, known, self.tile_words)
        at = np.searchsorted(self.seeds, hashes)
        hit = self.seeds[np.minimum(at, len(self.seeds) - 1)] == hashes
        near = defaultdict(set)
        for position, seed in zip(known[hit].tolist(), hashes[hit].tolist()):
            n = int(np.searchsorted(ends, position, side="right"))
            for k in self.by_seed[seed]:
                near[n, k].add(position - int(ends[n]) + len(parts[n]) + len(gap))
        for (n, k), starts in sorted(near.items()):
            item_id, item = self.items[k]
            # Only words in a seed can be in a tile; what lies between is one unknown word.
            text, last = [], -1
            for start in sorted(starts):
                if start > last:
                    text.append(0)
                text += parts[n][max(start, last) : start + self.tile_words].tolist()
                last = start + self.tile_words
            tiles = tile(item, text, self.tile_words)
            yield n, item_id, len(item), sum(t[2] for t in tiles), len(tiles)


def sum_hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs at the given starts only."""
    total = np.zeros(len(starts), "uint64")
    for k in range(length):
        total = total * _BASE + ids[starts + k]
    return total


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about BLOCK_CHARS characters, one at a time on the driver."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    n = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()]


def find(docs: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """A row for each document and benchmark item that it contains, with the words of the item and those covered."""
    schema = "doc_id long, item_id long, item_words int, covered_words int, tiles int"

    def search(block):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(items.value, tile_words)
            for doc_ids, texts in _slices(batches):
                rows = [(doc_ids[n], *m) for n, *m in index.matches(texts) if m[2] >= least_coverage * m[1]]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.int32()] * 3)],
                        ["doc_id", "item_id", "item_words", "covered_words", "tiles"],
                    )

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

    found = None
    for block in _blocks(benchmark):
        found = search(block) if found is None else found.unionAll(search(block))
    return found


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    for whole in batches:
        for at in range(0, whole.num_rows, SLICE):
            part = whole.slice(at, SLICE)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The documents that contain no benchmark item, with the columns they came with. Nothing is shuffled."""
    text_at = docs.columns.index("text")

    def clean(rows: DataFrame, block) -> DataFrame:
        items = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Items(items.value, tile_words)
            for whole in batches:
                for at in range(0, whole.num_rows, SLICE):
                    part = whole.slice(at, SLICE)
                    bad = {n for n, _, words, covered, _ in index.matches(part.column(text_at).to_pylist()) if covered >= least_coverage * words}
                    yield part.filter(pa.array([n not in bad for n in range(part.num_rows)], pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    for block in _blocks(benchmark):
        docs = clean(docs, block)
    return docs
