"""Packs tokenised documents into training windows of a fixed size by best-fit decreasing.

Documents are tokenised and cut into full windows first; what is left of each is shorter than a window. These rests
are packed from the longest to the shortest, each into the open window with the least room that still fits it. Only
lengths matter for that, so the packing is planned on the number of pieces of each length (at most one count per
length up to the window size) and then applied to all pieces by their rank among those of equal length.

Defined results: a null or empty text is a document of just the end token. Repeated rows are packed as often as they
occur. An empty table gives no pieces.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mgtables.session import materialise

WINDOW = 2048
END_ID = 1
#: About so many pieces of one length are numbered in one group.
RANK_GROUP = 20_000
#: Words whose ids a Python worker remembers before it starts anew.
WORD_CACHE = 350_000
#: Marks that are a token of their own after a word.
MARKS = frozenset(".,;:!?")
#: Documents handled at once within an Arrow batch.
SLICE = 256


class OpenWindows:
    """Runs of equally filled windows, found by their remaining room through a segment tree."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.any[node] = bool(self.runs.get(room))
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def push(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.runs.setdefault(room, []).append((first, n))
            self._mark(room)

    def pop(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of any open window that is at least ``length``."""
        node = self.leaves + length
        while not self.any[node]:
            while node % 2:  # a right child: nothing with more room below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: rows of length, first rank, first sequence, pieces per sequence, offset.

    A row holds for the ranks from its first one to the next row's. Equal pieces that follow each other fill a
    window together as far as it has room, just as placing them one by one would.
    """
    plan, opened, windows = [], 0, OpenWindows(window)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = windows.tightest(length)
            if room is None:
                room, first, n = window, opened, left
            else:
                first, n = windows.pop(room)
            each = min(room // length, left)
            used = min(n, left // each)
            plan.append((length, rank, first, each, window - room))
            windows.push(room - each * length, first, used)
            if room == window:
                opened += used
            else:
                windows.push(room, first + used, n - used)
            rank += used * each
            left -= used * each
    return plan


def _stem(word: str) -> tuple[str, str]:
    """The word without a closing mark and with a small first letter, and the mark; their tokens are the word's."""
    mark = word[-1:] if word[-1:] in MARKS and word[:-1].isalpha() else ""
    stem = word[:-1] if mark else word
    if stem[:1].isascii() and stem[:1].isupper() and stem.isalpha():
        stem = stem[0].lower() + stem[1:]
    return stem, mark


def _is_plain(word: str) -> bool:
    """Whether normalising and splitting leave the word as it is."""
    return word.isalpha() and word.islower() and (word.isascii() or unicodedata.is_normalized("NFC", word))


@functools.lru_cache(maxsize=1)
def _word_encoder(vocabulary: str):
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_str(vocabulary), {}
    encode, model = tokenizer.encode_batch_fast, tokenizer.model
    # The byte-level alphabet: bytes that print stand for themselves, the others for the code points from 256 on.
    prints = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    letters = dict(zip((b for b in range(256) if b not in prints), range(256, 512)))

    def learn(words: set[str]) -> None:
        odd = []
        for word in words.difference(known):
            if _is_plain(word):
                letters_of = word if word.isascii() else word.encode().decode("latin-1").translate(letters)
                known[word] = array("I", [t.id for t in model.tokenize(letters_of)]).tobytes()
            else:
                odd.append(word)
        for word, e in zip(odd, encode(odd, add_special_tokens=False)):
            known[word] = array("I", e.ids).tobytes()

    def ids_of(texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text. Words apart by a space or line end never share a token."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(known) > WORD_CACHE:
            known.clear()
        forms = {w: _stem(w) for w in set().union(*split).difference(known)}
        learn({"", *MARKS, *(stem for stem, _ in forms.values())})
        known.update({w: known[stem] + known[mark] for w, (stem, mark) in forms.items()})
        for ws in split:
            yield b"".join(map(known.__getitem__, ws))

    return ids_of


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenises whole texts and cuts them: a row per piece with doc_id, start, length, ids_crc32 and doc_tokens.

    ``tokenizer_file`` is read on the driver and sent to the tasks. With ``with_ids`` the pieces carry their ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        encode = _word_encoder(vocabulary.value)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                rows, parts = [], []
                for doc_id, ids in zip(batch.column(0).to_pylist(), encode([t or "" for t in batch.column(1).to_pylist()])):
                    ids += end
                    for start in range(0, len(ids), 4 * window):
                        part = ids[start : start + 4 * window]
                        rows.append((doc_id, start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
                        if with_ids:
                            parts.append(part)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                if with_ids:
                    ends = np.cumsum([0] + [len(p) // 4 for p in parts]).astype("int32")
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def place(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds sequence_id and offset to stored pieces, which must read the same each time."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length at most
    plan = best_fit_plan(counts, window)
    keys = np.array([(length << 40) + rank for length, rank, *_ in plan], "int64")
    order = np.argsort(keys)
    keys, first, each, offset = keys[order], *(np.array([p[i] for p in plan], "int64")[order] for i in (2, 3, 4))
    groups = max(counts.values(), default=0) // RANK_GROUP + 1

    by_group = Window.partitionBy("length", "rank_group")
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("piece_key"), F.lit(groups)))
    before = (
        grouped.groupBy("length", "rank_group").count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("rank_group")) - F.col("count"))
        .drop("count")
    )
    ranked = grouped.withColumn("rank", F.row_number().over(by_group.orderBy("piece_key"))).join(before, ["length", "rank_group"])

    def lay_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = np.searchsorted(keys, (length << 40) + rank, side="right") - 1
            nth = rank - (keys[row] & ((1 << 40) - 1))
            found = {"sequence_id": first[row] + nth // each[row], "offset": offset[row] + nth % each[row] * length}
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(v) for v in found.values()], kept + list(found))

    own = [f for f in pieces.schema if f.name != "piece_key"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own) + ", sequence_id long, offset long"
    return ranked.select(*[f.name for f in own], (F.col("rank") - 1 + F.col("before")).alias("rank")).mapInArrow(lay_out, schema)


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with the sequence and the offset where it lies."""
    pieces = cut_into_pieces(docs, tokenizer_file, window, end_id, with_ids)
    stored = materialise(docs.sparkSession, pieces.withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    return place(stored, window)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed windows themselves: sequence_id and its token ids, from pieces placed with their ids.

    A sequence holds at most a window of ids, which bounds each group.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten(F.col("parts.ids")).alias("ids"), F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets")
    )
