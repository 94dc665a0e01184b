"""The incrementally maintained ips table: stopped, restarted, and equal to the batch table in the end."""

import datetime as dt
import os

from mgtables.plans import combine
from mgtables.schemas import INPUT_SCHEMAS
from mgtables.streaming import incremental

from .compare import assert_same_rows

T = dt.datetime(2023, 1, 1)
V1 = "/vol/tables_v1"


def tables():
    # Made-up sheets: two deliverable samples, each with an ips summary in the first root.
    run_info = [
        (0, 1, "S1", "SITE_1", "AAA_X_1_FC1.UDI001", "AAA_X", "100"),
        (1, 1, "S2", "SITE_2", "BBB_X_1_FC1.UDI002", "BBB_X", "100"),
    ]
    tracker = [(0, "0", "S1", "001", None, "filters"), (1, "1", "S2", "002", None, "sediment")]
    tree = [
        (1, V1, "SITE_1-tables", "SITE_1-tables", 0, True, T),
        (2, V1, "SITE_1-tables/AAA.merged.summary.ips", "AAA.merged.summary.ips", 10, False, T),
        (3, V1, "SITE_2-tables/BBB.merged.summary.ips", "BBB.merged.summary.ips", 10, False, T),
        (4, V1, "SITE_9-tables/ZZZ.merged.summary.ips", "ZZZ.merged.summary.ips", 10, False, T),
    ]
    a, b, z = (f"{V1}/{p}" for p in ("SITE_1-tables/AAA.merged.summary.ips", "SITE_2-tables/BBB.merged.summary.ips",
                                     "SITE_9-tables/ZZZ.merged.summary.ips"))
    batches = [
        [(1, a, 1, '"3","IPR000001","Kringle, a domain"'), (2, a, 2, '"3","IPR000001","Kringle, a domain"'),
         (3, z, 1, '"9","IPR999999","not a chosen file"')],
        [(4, b, 1, '"0","IPR000002","zero count"'), (5, b, 2, '"x","IPR000003","bad count"')],
        [(6, a, 3, '"7","IPR000004","α-helix ""quoted"""'), (7, b, 3, '"5","IPR000005"'), (8, b, 4, "")],
    ]
    return run_info, tracker, tree, batches


def test_stream_resumes_and_matches_batch_table(spark, make_tables, tmp_path):
    run_info, tracker, tree, batches = tables()
    all_lines = [row for batch in batches for row in batch]
    d = make_tables(run_info=run_info, tracker=tracker, tree_files=tree, summary_lines=all_lines)
    source = tmp_path / "arriving"
    out = str(tmp_path / "out")
    files = incremental.chosen_files_table(spark, d, "ips")

    def arrive(i):
        spark.createDataFrame(batches[i], INPUT_SCHEMAS["summary_lines"]).coalesce(1).write.parquet(
            str(source / f"part-{i}")
        )

    def run():
        q = incremental.start_incremental_table(spark, str(source), files, "ips", out, file_glob="*.parquet")
        q.awaitTermination()
        assert q.exception() is None

    arrive(0)
    # The file source lists the folder recursively only with this option; keep the
    # layout flat instead: move each part's files up under distinct names.
    flatten(source)
    run()
    first = incremental.read_incremental_table(spark, out, "ips").collect()
    assert sorted(r.abundance for r in first) == [3, 3]

    arrive(1)
    arrive(2)
    flatten(source)
    run()  # resumes from the checkpoint: only the new files are read
    run()  # nothing new: nothing is written twice

    final = incremental.read_incremental_table(spark, out, "ips").collect()
    assert_same_rows(final, combine.combined_ips(spark, d).collect())
    assert len(final) == 4
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted((r.line_no, r.reason) for r in bad) == [(2, "bad_count"), (3, "field_count")]


def flatten(folder):
    for part in sorted(p for p in os.listdir(folder) if os.path.isdir(folder / p)):
        for name in os.listdir(folder / part):
            if name.endswith(".parquet"):
                os.rename(folder / part / name, folder / f"{part}-{name}")
