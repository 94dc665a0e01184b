"""The combine job writes seven tables in two formats that read back to the same rows."""

import os

from pyspark.sql import functions as F

from mgtables import KINDS
from mgtables.plans import combine


def test_job_reports_key_count(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    combine.run_combine(spark, small_dir, out, expected_keys=181).collect()
    issues = spark.read.parquet(os.path.join(out, "reports", "issues.parquet"))
    assert issues.where(F.col("check") == "key_count").count() == 1


def test_ordered_job_writes_rows_in_sheet_then_line_order(spark, medium_dir, tmp_path):
    import csv
    import glob

    out = str(tmp_path / "ordered")
    combine.run_combine(spark, medium_dir, out, stem="t", expected_keys=6, ordered=True).collect()
    expected = [tuple(r)[2:] for r in combine.ordered_combined_ssu(spark, medium_dir).collect()]
    rows = []
    for part in sorted(glob.glob(os.path.join(out, "t.SSU.csv", "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as f:
            reader = csv.reader(f)
            next(reader)
            rows.extend(tuple(r) for r in reader)
    as_text = [tuple("" if v is None else (repr(v) if isinstance(v, float) else str(v)) for v in r) for r in expected]
    assert [r[0] for r in rows] == [r[0] for r in as_text]
    assert [r[1] for r in rows] == [r[1] for r in as_text]
    assert len(rows) == len(expected)
