"""Compacted tables: equal rows in few files, for readers before, during and after, and for later refreshes."""

import pytest
from pyspark.sql import functions as F

from mgtables import KINDS
from mgtables.plans import compact, refresh
from mgtables.sources.tables import Inputs, Tables

from .compare import assert_same_rows


def test_many_deliveries_become_one(spark, small_dir, tmp_path, monkeypatch):
    out, inp = str(tmp_path / "tables"), Inputs(spark, small_dir)
    names = ("run_info", "tracker", "taxonomy_lines", "summary_lines")
    go_only = inp.tree_files.where(F.col("name").endswith(".go") | F.col("is_dir"))
    tables = Tables(spark, tree_files=go_only, **{n: inp.table(n) for n in names})
    files = refresh.chosen_files(tables, go_only)
    refresh.add_delivery(spark, tables, files, out)
    runs = [r.run_id for r in files.select("run_id").orderBy("run_id").collect()]
    for run in runs[:2]:
        refresh.add_delivery(spark, tables, files.where(F.col("run_id") == run), out)
    before = refresh.read_refreshed_table(spark, out, "go")
    rows, n_files = before.collect(), len(compact.data_files(spark, out, "go"))
    assert n_files >= 3 and len(rows) > 0

    # A stop before the record is written changes nothing.
    with monkeypatch.context() as stopped:
        stopped.setattr(compact, "DELIVERY_SCHEMA", "none_such string")
        with pytest.raises(Exception):
            compact.compact(spark, out, "go")
    assert_same_rows(refresh.read_refreshed_table(spark, out, "go").collect(), rows)

    compact.compact(spark, out, "go")
    assert len(compact.data_files(spark, out, "go")) == 1
    assert_same_rows(refresh.read_refreshed_table(spark, out, "go").collect(), rows)
    assert_same_rows(before.collect(), rows)  # a reader that began earlier
    assert compact.retired_folders(spark, out, "go").count() == 3
    compact.compact(spark, out, "go")
    assert compact.retired_folders(spark, out, "go").count() == 3

    # A later delivery replaces one sample only.
    late = Tables(spark, tree_files=go_only, summary_lines=inp.summary_lines.limit(0), **{n: inp.table(n) for n in names[:3]})
    refresh.add_delivery(spark, late, files.where(F.col("run_id") == runs[0]), out)
    gone = {r.ref_code for r in files.where(F.col("run_id") == runs[0]).collect()}
    assert_same_rows(refresh.read_refreshed_table(spark, out, "go").collect(), [r for r in rows if r.ref_code not in gone])


def test_samples_stay_together_in_compacted_files(spark, medium_dir, tmp_path):
    out, inp = str(tmp_path / "tables"), Inputs(spark, medium_dir)
    files = refresh.chosen_files(inp, inp.tree_files).where(F.col("kind") == "go")
    runs = [r.run_id for r in files.select("run_id").distinct().orderBy("run_id").collect()]
    for run in runs[:3]:
        refresh.add_delivery(spark, inp, files.where(F.col("run_id") == run), out)
    rows = refresh.read_refreshed_table(spark, out, "go").collect()
    n_files = len(compact.data_files(spark, out, "go"))
    assert len(runs) >= 3 and n_files >= 3

    compact.compact(spark, out, "go", rows_per_file=-(-len(rows) // 2))
    assert_same_rows(refresh.read_refreshed_table(spark, out, "go").collect(), rows)
    written = compact.data_files(spark, out, "go")
    assert len(written) == 2
    places = spark.read.parquet(*written).select("ref_code", F.input_file_name().alias("file")).distinct()
    assert places.count() == places.select("ref_code").distinct().count()


def test_report_reads_each_table_once(spark, small_dir, tmp_path):
    out, inp = str(tmp_path / "tables"), Inputs(spark, small_dir)
    files = refresh.chosen_files(inp, inp.tree_files)
    refresh.add_delivery(spark, inp, files.limit(0), out)
    assert {tuple(r)[:3] for r in compact.run_compact(spark, out).collect()} == {(kind, 0, 0.0) for kind in KINDS}

    first = F.col("run_id") == files.agg(F.min("run_id")).first()[0]
    refresh.add_delivery(spark, inp, files.where(first), out)
    refresh.add_delivery(spark, inp, files.where(~first), out)
    want = {}
    for kind in KINDS:
        table = refresh.read_refreshed_table(spark, out, kind)
        want[kind] = tuple(table.agg(F.count(F.lit(1)), F.sum("abundance").cast("double")).first())

    runs = spark._jsparkSession.sharedState().statusStore()
    for merged in (True, False):  # the second time, there is nothing to merge
        begun = runs.executionsList().size()
        got = compact.run_compact(spark, out).collect()
        assert {r.kind: (r.n_rows, pytest.approx(r.abundance)) for r in got} == want
        assert all((r.files_after < r.files_before) == merged for r in got)
        plans = [runs.executionsList().apply(i).physicalPlanDescription() for i in range(begun, runs.executionsList().size())]
        assert sum("ReadSchema: struct<" in p and "abundance:" in p for p in plans) == len(KINDS)
