"""The combined LSU and SSU tables maintained from a stream of taxonomy lines in any order.

A taxonomy file's second line names its columns, and may arrive after lines that need it. Keyed state holds each file's
header once it is known and, until then, the lines that wait for it; so no line is lost, and after the header
nothing else is kept. A file's lines are dealt to ``PARTS`` keys, each with its own copy of the header, so a very large
file is not one task's work.

Only lines of chosen files enter the state. Rows are written as in ``incremental``: a folder for each batch, which a
replayed batch overwrites, so a stop at any moment neither loses nor doubles a row.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from .. import TAXONOMY_KINDS
from ..operators import summaries
from ..operators.joins import bounded_broadcast
from ..schemas import INPUT_SCHEMAS
from ..session import fresh_output_dir
from .incremental import chosen_files_table, line_table_files

# The processor runs in tasks, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Keys that the lines of one file are dealt to.
PARTS = 16
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HEADER_LINE = summaries.HEADER_LINE
WITH_HEADER = "path string, ref_code string, kind string, line_id long, line_no long, text string, header string"


class AwaitHeader(StatefulProcessor):
    """Gives out the data lines of a file with its header, as soon as that has arrived."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.header = handle.getValueState("header", "text string")
        self.waiting = handle.getListState("waiting", "ref_code string, kind string, line_id long, line_no long, text string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        columns = ["ref_code", "kind", "line_id", "line_no", "text"]
        header = self.header.get()[0] if self.header.exists() else None
        lines = []
        for batch in rows:
            named = batch[batch["line_no"] == HEADER_LINE]
            if header is None and len(named):
                header = named["text"].iloc[0]
                self.header.update((header,))
                held = list(self.waiting.get())
                if held:
                    lines.append(pd.DataFrame(held, columns=columns))
                    self.waiting.clear()
            data = batch.loc[batch["line_no"] > HEADER_LINE, columns]
            if header is not None:
                lines.append(data)
            elif len(data):
                self.waiting.appendList([(r.ref_code, r.kind, int(r.line_id), int(r.line_no), r.text) for r in data.itertuples(index=False)])
            if header is not None:
                # What came earlier in this call without a header lies in the state and was taken from there.
                yield pd.concat(lines).assign(path=key[0], header=header)[[c.split()[0] for c in WITH_HEADER.split(", ")]]
                lines = []

    def close(self) -> None:
        pass


def lines_with_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of the chosen ``files`` (path, ref_code, kind) from a stream of lines, each with its file's header."""
    wanted = lines.where((F.col("line_no") == HEADER_LINE) | ((F.col("line_no") > HEADER_LINE) & (F.col("text") != "")))
    wanted = wanted.join(bounded_broadcast(files), "path")
    every = F.sequence(F.lit(0), F.lit(PARTS - 1))
    own = F.array(F.pmod("line_no", F.lit(PARTS)).cast("int"))
    dealt = wanted.withColumn("part", F.explode(F.when(F.col("line_no") == HEADER_LINE, every).otherwise(own)))
    return dealt.groupBy("path", "part").transformWithStateInPandas(AwaitHeader(), WITH_HEADER, "append", "none")


def start_incremental_taxonomy(
    spark: SparkSession,
    lines_source: str,
    files: DataFrame,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming query; stopped and started again, it goes on from its checkpoint in ``output_dir``.

    ``lines_source`` is a folder of Parquet line tables. Good rows go to ``<output_dir>/table``, malformed lines to
    ``<output_dir>/quarantine``. Keyed state needs the RocksDB state store, which is set for the session.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(INPUT_SCHEMAS["taxonomy_lines"])
    for option, value in (("pathGlobFilter", file_glob), ("maxFilesPerTrigger", max_files_per_trigger)):
        reader = reader.option(option, value) if value else reader
    parsed = summaries.parsed_with_header(lines_with_headers(reader.parquet(lines_source), files))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, rows in (("table", summaries.combined_taxonomy(batch, ["kind"])), ("quarantine", summaries.taxonomy_quarantine(batch))):
                rows.write.mode("overwrite").parquet(os.path.join(output_dir, name, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", os.path.join(output_dir, "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_incremental_taxonomy(spark: SparkSession, output_dir: str) -> DataFrame:
    """Both tables as written so far, told apart by ``kind``."""
    return spark.read.parquet(os.path.join(output_dir, "table")).select("kind", *summaries.TAXONOMY_COLUMNS)


def chosen_taxonomy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, ref_code and kind of the taxonomy files of all sample keys."""
    lsu, ssu = (chosen_files_table(spark, data_dir, kind).withColumn("kind", F.lit(kind)) for kind in TAXONOMY_KINDS)
    return lsu.unionByName(ssu)


def incremental_taxonomy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over all taxonomy lines present now and return both tables."""
    out = fresh_output_dir(spark, "incremental-taxonomy")
    source, names = line_table_files(spark, data_dir, "taxonomy_lines")
    start_incremental_taxonomy(spark, source, chosen_taxonomy_files(spark, data_dir), out, file_glob=names).awaitTermination()
    return read_incremental_taxonomy(spark, out)
