"""Refreshed tables equal a full combine, also when a sample loses its rows or the job runs twice."""

import datetime as dt

from pyspark.sql import functions as F

from mgtables import KINDS
from mgtables.plans import combine, refresh
from mgtables.sources.tables import Inputs, Tables

from .compare import assert_same_rows


def _tables(spark, folder, **changed):
    names = ("run_info", "tracker", "tree_files", "taxonomy_lines", "summary_lines")
    inp = Inputs(spark, folder)
    return Tables(spark, **{**{n: inp.table(n) for n in names}, **changed})


def test_refreshed_tables_equal_a_full_combine(spark, small_dir, tmp_path):
    out = str(tmp_path / "tables")
    inp = Inputs(spark, small_dir)
    files = refresh.chosen_files(inp, inp.tree_files)
    refresh.add_delivery(spark, inp, files, out)

    # One sample is delivered again: its pfam file is now empty and its go file is shorter.
    run = files.where(F.col("kind") == "pfam").orderBy("run_id").first().run_id
    paths = {r.kind: f"{r.root}/{r.rel_path}" for r in files.where(F.col("run_id") == run).collect()}
    since = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    again = F.concat_ws("/", "root", "rel_path").isin(paths["pfam"], paths["go"])
    late = F.lit(since + dt.timedelta(days=1))
    today = _tables(
        spark, small_dir,
        tree_files=inp.tree_files.withColumn("mtime", F.when(again, late).otherwise(F.col("mtime"))),
        summary_lines=inp.summary_lines.where(
            (F.col("path") != paths["pfam"]) & ((F.col("path") != paths["go"]) | (F.col("line_no") % 2 == 0))
        ),
    )
    for _ in range(2):
        report = {(r.run_id, r.kind): r.n_rows for r in refresh.run_refresh(spark, today, out, since).collect()}
        assert report.keys() == {(run, "pfam"), (run, "go")} and report[(run, "pfam")] == 0 and report[(run, "go")] > 0
        parts = combine.stage_by_kind(
            spark, *combine.all_kinds_parsed(today, refresh.chosen_files(today, today.tree_files)), str(tmp_path / "full")
        )
        for kind in ("SSU", "go", "pfam"):
            full = (combine.summaries.combined_taxonomy(parts[kind]) if kind == "SSU"
                    else combine.summaries.combined_functional(parts[kind], kind))
            assert_same_rows(refresh.read_refreshed_table(spark, out, kind).collect(), full.collect())


def test_first_run_combines_the_files_listed_before(spark, small_dir):
    report = refresh.refresh_tables_job(spark, small_dir)
    assert report.columns == ["run_id", "ref_code", "kind", "root", "mtime", "n_rows"]
    assert {r.kind for r in report.collect()} <= set(KINDS)


def test_a_delivery_is_added_without_sorting_its_lines(spark, medium_dir, tmp_path, writer_log):
    inp = Inputs(spark, medium_dir)
    record = refresh.add_delivery(spark, inp, refresh.chosen_files(inp, inp.tree_files), str(tmp_path / "tables"))
    assert {r.kind for r in record.where("n_rows > 0").collect()} == set(KINDS)
    assert "sort" not in writer_log.toString()
