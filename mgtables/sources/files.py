"""Readers for sheets and text files as they arrive from people and pipelines.

These produce the same shapes as the staged tables, so every operator works on
either: ``read_sheet`` gives a headed CSV sheet with a ``row_ord`` column,
``read_archive_list`` the lines of the archive list, ``read_text_lines`` the
``(path, line_no, text)`` rows of summary files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.ranking import sequence
from ..session import materialise


#: Cells that mean "no value" in a sheet.
NO_VALUE = ("NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")


def read_sheet(spark: SparkSession, paths, drop_index: bool = False, batch_number: int | None = None) -> DataFrame:
    """Headed CSV sheet, every column as text, plus ``row_ord`` in sheet order.

    Sheets are read as text because inference turns a batch label such as ``001``
    into a number. Empty cells and those in ``NO_VALUE`` are null. ``row_ord`` keeps sheet order, which first-wins and last-wins
    rules depend on: files are ordered by name and lines by position, and rows are
    numbered by a distributed range sort rather than a window over one task.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .csv(paths)
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    # Position of each row: file name first, then order inside the file. Parsing a
    # multi-line CSV file happens in one task, so the id increases within a file.
    df = df.withColumn("_pos", F.monotonically_increasing_id())
    if drop_index:
        df = df.drop(df.columns[0])
    cells = [c for c in df.columns if c not in ("_file", "_pos")]
    df = df.select("_file", "_pos", *[F.when(~df[f"`{c}`"].isin(*NO_VALUE), df[f"`{c}`"]).alias(c) for c in cells])
    df = sequence(df, ["_file", "_pos"], name="_seq")
    df = df.withColumn("row_ord", F.col("_seq") - 1).drop("_file", "_pos", "_seq")
    if batch_number is not None:
        df = df.withColumn("batch_number", F.lit(batch_number))
    return df


def read_archive_list(spark: SparkSession, path: str) -> DataFrame:
    """The headerless archive list as ``(line_no, line)``, one row per line, empty ones kept.

    Lines may end with ``\\n`` or ``\\r\\n``; the line end is never part of a name.
    """
    lines = spark.read.text(path, wholetext=True)
    body = F.regexp_replace("value", r"\r?\n$", "")
    return lines.select(F.posexplode(F.split(body, r"\r?\n")).alias("line_no", "line"))


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files as ``(line_id, path, line_no, text)`` with 1-based line numbers.

    A large file is read in several splits. Spark gives each line the start of its
    split, and lines keep their order within it, so a line's number is its place in
    the split after the lines of the splits before. The lines are stored once, as
    both their places and the counts come from the same read. Lines may end with
    ``\\n`` or ``\\r\\n``. ``line_id`` is a hash of path and line number, stable across runs.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.url_decode(F.regexp_replace("_metadata.file_path", r"^file:", "")).alias("path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
        F.regexp_replace("value", r"\r$", "").alias("text"),
    )
    lines = materialise(spark, lines, "text-lines")
    earlier = Window.partitionBy("path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    splits = splits.select("path", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.join(splits, ["path", "_start"]).withColumn("line_no", F.col("_before") + F.col("_at") - F.col("_first") + 1)
    return numbered.select(F.xxhash64("path", "line_no").alias("line_id"), "path", "line_no", "text")


def union_batches(sheets: dict[int, DataFrame]) -> DataFrame:
    """Stack per-batch sheets by column name, each tagged with its ``batch_number``.

    Sheets of different batches may differ in columns; a column absent from one
    sheet is null in its rows. Repeated rows are kept.
    """
    out = None
    for number, sheet in sorted(sheets.items()):
        tagged = sheet.withColumn("batch_number", F.lit(number).cast("int"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sheets to stack")
    return out


def read_batch_sheets(spark: SparkSession, paths_by_batch: dict[int, str], drop_index: bool = False) -> DataFrame:
    """Read one headed CSV sheet per batch and stack them (``read_sheet`` then ``union_batches``)."""
    return union_batches({n: read_sheet(spark, p, drop_index=drop_index) for n, p in paths_by_batch.items()})


def read_file_reports(spark: SparkSession, paths) -> DataFrame:
    """Staged sequence-archive file reports as ``(accession, body)``.

    One JSON file per accession, named ``<accession>.json``; each file is read whole,
    so pretty-printed bodies stay intact.
    """
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_name").alias("_name"), "value")
    accession = F.regexp_replace(F.url_decode("_name"), r"\.json$", "")
    return files.select(accession.alias("accession"), F.col("value").alias("body"))


def read_chunked_table(spark: SparkSession, chunk_paths) -> DataFrame:
    """The numbered gzip chunks of split I5 tables read as one line table.

    Returns ``run_id, chunk, line`` where ``run_id`` is the folder above
    ``results/`` and ``chunk`` the number in ``<prefix>.merged_CDS.I5_<n>.tsv.gz``.
    gzip is decompressed by the reader; each chunk file is one split.
    """
    lines = spark.read.text(chunk_paths).select(F.url_decode(F.col("_metadata.file_path")).alias("_p"), "value")
    run_id = F.regexp_extract("_p", r"/([^/]+)/results/", 1)
    chunk = F.regexp_extract("_p", r"\.merged_CDS\.I5_([0-9]+)\.tsv\.gz$", 1).try_cast("bigint")
    return lines.select(run_id.alias("run_id"), chunk.alias("chunk"), F.col("value").alias("line"))
