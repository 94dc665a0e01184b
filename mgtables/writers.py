"""Writers that carry out file plans in Spark tasks: unpack, compress, merge chunks, copy.

Each takes a plan DataFrame (one row per file or per archive) and returns one
receipt row per file written, with its byte count and MD5 (taken while writing, so
no file is read twice), or the error that stopped it. Files are written under a
temporary name in the target folder and renamed into place, so a retried or
restarted task replaces a file whole and never leaves a partial one under the
final name. Inputs are only read.

Paths are ordinary file-system paths that every executor can open (a shared mount).
"""

from __future__ import annotations

import bz2
import hashlib
import os
import sys
import shutil
import tarfile
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions of this module run inside Spark tasks. They are shipped with each
# task by value, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPT_SCHEMA = "source string, target string, bytes bigint, md5 string, error string"
BLOCK = 1 << 20


class _Sink:
    """A target file written through a temporary name, counting and hashing what passes."""

    def __init__(self, target: str, compress: bool = False):
        os.makedirs(os.path.dirname(target) or ".", exist_ok=True)
        self.target = target
        self.tmp = f"{target}.tmp-{uuid.uuid4().hex}"
        self.out = open(self.tmp, "wb")
        self.packer = bz2.BZ2Compressor() if compress else None
        self.md5 = hashlib.md5()
        self.bytes = 0

    def write(self, data: bytes) -> None:
        if self.packer is not None:
            data = self.packer.compress(data)
        self._emit(data)

    def _emit(self, data: bytes) -> None:
        if data:
            self.out.write(data)
            self.md5.update(data)
            self.bytes += len(data)

    def close(self) -> tuple[int, str]:
        if self.packer is not None:
            self._emit(self.packer.flush())
        self.out.close()
        os.replace(self.tmp, self.target)
        return self.bytes, self.md5.hexdigest()

    def abort(self) -> None:
        self.out.close()
        if os.path.exists(self.tmp):
            os.remove(self.tmp)


def _pump(source, sink: _Sink) -> tuple[int, str]:
    try:
        while True:
            block = source.read(BLOCK)
            if not block:
                break
            sink.write(block)
    except BaseException:
        sink.abort()
        raise
    return sink.close()


def _receipts(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["source", "target", "bytes", "md5", "error"])


# ------------------------------------------------------------------ unpack ---


def _unpack_one(path: str, wanted: dict[str, tuple[str, bool]], stage: str) -> list[tuple]:
    """Write the wanted members of one archive under ``stage``.

    ``wanted`` maps a member path to its target path relative to ``stage`` and
    whether to compress it.
    """
    out = []
    done = set()

    def write(member, src):
        target, compress = wanted[member]
        sink = _Sink(os.path.join(stage, target), compress)
        out.append((f"{path}!{member}", target, *_pump(src, sink), None))
        done.add(member)

    if path.endswith(".zip"):
        with zipfile.ZipFile(path) as zf:
            names = {i.filename for i in zf.infolist() if not i.is_dir()}
            for member in wanted:
                if member in names:
                    with zf.open(member) as src:
                        write(member, src)
    else:
        with tarfile.open(path, mode="r|*") as tf:
            for m in tf:
                name = m.name[2:] if m.name.startswith("./") else m.name
                if name in wanted and m.isfile():
                    write(name, tf.extractfile(m))
    for member in sorted(set(wanted) - done):
        out.append((f"{path}!{member}", wanted[member][0], None, None, "member not found"))
    return out


def _publish(stage: str, final: str) -> None:
    """Move a fully written folder to its final name; a folder already there (an earlier attempt) wins."""
    os.makedirs(stage, exist_ok=True)
    try:
        os.rename(stage, final)
    except OSError:
        if not os.path.isdir(final):
            raise
        shutil.rmtree(stage)


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, final, members in zip(pdf["path"], pdf["final_dir"], pdf["members"]):
            wanted = {m["member_path"]: (m["target"], bool(m["compress"])) for m in members}
            stage = f"{final}.partial-{uuid.uuid4().hex}"
            try:
                written = _unpack_one(path, wanted, stage)
                if any(r[4] is not None for r in written):
                    shutil.rmtree(stage, ignore_errors=True)
                    rows.extend(written)
                    continue
                _publish(stage, final)
                rows.extend((r[0], os.path.join(final, r[1]), *r[2:]) for r in written)
            except Exception as exc:  # a damaged or encrypted archive can raise nearly anything, and fails alone
                shutil.rmtree(stage, ignore_errors=True)
                rows.append((path, final, None, None, f"{type(exc).__name__}: {exc}"))
        yield _receipts(rows)


def unpack_archives(plan: DataFrame) -> DataFrame:
    """Unpack planned members into one folder per archive.

    ``plan`` has ``path`` (the archive), ``final_dir`` (its run folder),
    ``member_path``, ``target`` (path inside the run folder) and ``compress``. One
    task handles one archive: it opens the archive once, reads it as a stream, and
    writes the members into a fresh folder beside ``final_dir`` that is renamed to
    ``final_dir`` once every member is written. A folder under the final name is
    therefore always complete, and an archive that fails leaves nothing behind.
    Members with ``compress`` are bzip2-compressed on the way (``target`` then names
    the ``.bz2`` file), so no uncompressed copy is written. The member list of an
    archive is bounded by the archive, never by the data set.
    """
    per_archive = plan.groupBy("path", "final_dir").agg(
        F.collect_list(F.struct("member_path", "target", F.coalesce(F.col("compress"), F.lit(False)).alias("compress"))).alias(
            "members"
        )
    )
    spread = per_archive.repartition(plan.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(_unpack, RECEIPT_SCHEMA)


# ------------------------------------------------------------------- merge ---


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for target, parts in zip(pdf["target"], pdf["parts"]):
            try:
                sink = _Sink(target)
                try:
                    for part in parts:
                        with open(part, "rb") as src:
                            while block := src.read(BLOCK):
                                sink.write(block)
                except BaseException:
                    sink.abort()
                    raise
                rows.append((";".join(parts), target, *sink.close(), None))
            except OSError as exc:
                rows.append((";".join(parts), target, None, None, f"{type(exc).__name__}: {exc}"))
        yield _receipts(rows)


def merge_chunks(plan: DataFrame) -> DataFrame:
    """Concatenate each row's ``parts`` (file paths, in order) byte for byte into ``target``.

    gzip members concatenate into a valid gzip file, so numbered chunks of a table
    become one table. One task writes one target; a chunk list is bounded by one run.
    """
    spread = plan.select("target", "parts").repartition(plan.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(_merge, RECEIPT_SCHEMA)


# -------------------------------------------------------------------- copy ---


def _copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for source, target in zip(pdf["source"], pdf["target"]):
            try:
                with open(source, "rb") as src:
                    rows.append((source, target, *_pump(src, _Sink(target)), None))
            except OSError as exc:
                rows.append((source, target, None, None, f"{type(exc).__name__}: {exc}"))
        yield _receipts(rows)


def copy_files(plan: DataFrame) -> DataFrame:
    """Copy each ``source`` file unchanged to ``target``, spread over tasks."""
    spread = plan.select("source", "target").repartition(plan.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(_copy, RECEIPT_SCHEMA)


# -------------------------------------------------------------------- text ---


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for target, text in zip(pdf["target"], pdf["text"]):
            try:
                sink = _Sink(target)
                sink.write(text.encode("utf-8"))
                rows.append((None, target, *sink.close(), None))
            except OSError as exc:
                rows.append((None, target, None, None, f"{type(exc).__name__}: {exc}"))
        yield _receipts(rows)


def write_text_files(docs: DataFrame) -> DataFrame:
    """Write each row's ``text`` (UTF-8) to the file named by ``target``, exactly that name.

    For documents whose file name matters (a crate's ``ro-crate-metadata.json``),
    where Spark's own writers would choose part-file names.
    """
    return docs.select("target", "text").mapInPandas(_texts, RECEIPT_SCHEMA)


def _compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for source, target in zip(pdf["source"], pdf["target"]):
            try:
                with open(source, "rb") as src:
                    rows.append((source, target, *_pump(src, _Sink(target, compress=True)), None))
            except OSError as exc:
                rows.append((source, target, None, None, f"{type(exc).__name__}: {exc}"))
        yield _receipts(rows)


def compress_files(plan: DataFrame) -> DataFrame:
    """bzip2-compress each ``source`` file into ``target`` (its ``.bz2`` name), spread over tasks.

    For run trees unpacked elsewhere; the source stays where it is (a retention plan
    decides what is removed later).
    """
    spread = plan.select("source", "target").repartition(plan.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(_compress, RECEIPT_SCHEMA)
