"""Edge cases of sample selection and the combined tables, on small made-up tables."""

import datetime as dt

from mgtables.plans import combine

from .compare import assert_same_rows

T = dt.datetime(2023, 1, 1)


def sheets():
    # Made-up sample sheets: a repeated run id, a null sequencing name, batch 003,
    # a never-sequenced row ('NA'), a sequenced blank and a sample type with a trailing space.
    run_info = [
        (0, 1, "S1", "SITE_1", "AAA_X_1_FC1.UDI001", "AAA_X", "100"),
        (1, 1, "S2", "SITE_2", "BBB_X_1_FC1.UDI002", "BBB_X", "100"),
        (2, 2, "S3", "SITE_3", "AAA_X_1_FC1.UDI001", "CCC_X", "100"),
        (3, 2, "S4", "SITE_4", None, "AAA_X", "100"),
        (4, 2, "S5", "SITE_5", "AAA_X_1_FC1.UDI005", "AAA_X", "NA"),
        (5, 2, "S6", "SITE_6", "AAA_X_1_FC1.UDI006", "AAA_X", "100"),
        (6, 2, "S7", "SITE_7", "AAA_X_1_FC1.UDI007", "AAA_X", "100"),
        (7, 1, "S8", "SITE_8", "AAA_X_1_FC1.UDI008", "AAA_X", "100"),
        (8, 1, None, "SITE_9", "AAA_X_1_FC1.UDI009", "AAA_X", "100"),
    ]
    tracker = [
        (0, "0", "S1", "001", "other_name", "filters"),
        (1, "1", "S2", "001", None, "sediment"),
        (2, "2", "S3", "002", None, "filters"),
        (3, "3", "S4", "002", None, "filters"),
        (4, "4", "S5", "002", None, "blank"),
        (5, "5", "S6", "003", None, "filters"),
        (6, "6", "S7", "002", None, "blank"),
        (7, "7", "S8", "001", None, "filters "),
        (8, "8", None, "001", None, "filters"),
    ]
    return run_info, tracker


def test_deliverable_and_discarded(spark, make_tables):
    run_info, tracker = sheets()
    d = make_tables(run_info=run_info, tracker=tracker)
    deliverable = combine.deliverable_samples(spark, d).collect()
    assert sorted(r.ref_code for r in deliverable) == ["S1", "S2", "S3", "S4"]
    s1 = [r for r in deliverable if r.ref_code == "S1"][0]
    assert s1.reads_name == "AAA_X_1_FC1.UDI001"  # the run sheet's name wins over the tracker's
    discarded = combine.discarded_samples(spark, d).collect()
    assert [(r.ref_code, r.sample_type) for r in discarded] == [("S5", "blank")]


def test_sample_keys_last_wins_first_position(spark, make_tables):
    run_info, tracker = sheets()
    d = make_tables(run_info=run_info, tracker=tracker)
    keys = {r.run_id: r for r in combine.sample_keys(spark, d).collect()}
    assert set(keys) == {"FC1.UDI001", "FC1.UDI002"}
    # S3 (batch 2) overwrites S1 (batch 1) but the run keeps S1's position.
    assert keys["FC1.UDI001"].ref_code == "S3" and keys["FC1.UDI001"].prefix == "CCC"
    assert keys["FC1.UDI001"].sample_ord == 1 and keys["FC1.UDI002"].sample_ord == 2
    lost = {(r.ref_code, r.reason) for r in combine.lost_samples(spark, d).collect()}
    assert lost == {("S1", "overwritten"), ("S4", "no_reads_name")}
    dups = {(r.key_kind, r.key_value, r.n_rows) for r in combine.duplicate_sample_keys(spark, d).collect()}
    assert dups == {("run_id", "FC1.UDI001", 2)}
    check = combine.sample_key_count_check(spark, d, expected=2).collect()[0]
    assert (check.n_keys, check.expected, check.ok) == (2, 2, True)


def test_sample_ord_independent_of_partitioning(spark, make_tables):
    run_info = [(i, 1 + i % 2, f"S{i}", f"SITE_{i}", f"AAA_X_1_FC{i}.UDI{i:03d}", "AAA_X", "1") for i in range(60)]
    tracker = [(i, str(i), f"S{i}", "001", None, "filters") for i in range(60)]
    d = make_tables(run_info=run_info, tracker=tracker)
    expected = sorted(range(60), key=lambda i: (1 + i % 2, i))
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        keys = {r.ref_code: r.sample_ord for r in combine.sample_keys(spark, d).collect()}
        assert [keys[f"S{i}"] for i in expected] == list(range(1, 61))
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def tables_fixture(make_tables):
    run_info = [(0, 1, "S1", "SITE_1", "AAA_X_1_FC1.UDI001", "AAA_X", "1"),
                (1, 1, "S2", "SITE_2", "BBB_X_1_FC1.UDI002", "BBB_X", "1")]
    tracker = [(0, "0", "S1", "001", None, "filters"), (1, "1", "S2", "001", None, "sediment")]
    files = [
        # S1: SSU in both roots (the first wins), go only in the second root, LSU header-only.
        (1, "/vol/tables_v1", "SITE_1-tables/AAA.merged_SSU.fasta.mseq.tsv", "AAA.merged_SSU.fasta.mseq.tsv", 10, False, T),
        (2, "/vol/tables_v2", "SITE_1-tables/AAA.merged_SSU.fasta.mseq.tsv", "AAA.merged_SSU.fasta.mseq.tsv", 11, False, T),
        (3, "/vol/tables_v2", "SITE_1-tables/AAA.merged.summary.go", "AAA.merged.summary.go", 10, False, T),
        (4, "/vol/tables_v1", "SITE_1-tables/AAA.merged_LSU.fasta.mseq.tsv", "AAA.merged_LSU.fasta.mseq.tsv", 10, False, T),
        # S2: pfam only, in the first root.
        (5, "/vol/tables_v1", "SITE_2-tables/BBB.merged.summary.pfam", "BBB.merged.summary.pfam", 10, False, T),
    ]
    ssu = "/vol/tables_v1/SITE_1-tables/AAA.merged_SSU.fasta.mseq.tsv"
    lsu = "/vol/tables_v1/SITE_1-tables/AAA.merged_LSU.fasta.mseq.tsv"
    taxonomy = [
        (1, ssu, 1, "# Constructed from biom file"),
        # Header with columns in another order and no taxid column.
        (2, ssu, 2, "# OTU ID\ttaxonomy\tSSU_rRNA"),
        (3, ssu, 3, "1\tsk__A;sk__B;k__;p__P\t4.0"),
        (4, ssu, 4, "2\tRoot\t1.0"),
        (5, ssu, 5, "3\tx__A\t1.0"),
        (6, ssu, 6, "4\ts__a__b\t1.0"),
        (7, ssu, 7, "5\tsk__Bacteria\tmany"),
        (8, ssu, 8, "6\tsk__Bacteria"),
        (9, ssu, 10, ""),
        (10, ssu, 11, "7\tsk__Eukaryota;k__Fungi;s__Sp α\t2.0"),
        (11, ssu, 12, "7\tsk__Eukaryota;k__Fungi;s__Sp α\t2.0"),
        (20, "/vol/tables_v2/SITE_1-tables/AAA.merged_SSU.fasta.mseq.tsv", 1, "# Constructed from biom file"),
        (21, "/vol/tables_v2/SITE_1-tables/AAA.merged_SSU.fasta.mseq.tsv", 2, "# OTU ID\tSSU_rRNA\ttaxonomy\ttaxid"),
        (22, "/vol/tables_v2/SITE_1-tables/AAA.merged_SSU.fasta.mseq.tsv", 3, "1\t9.0\tsk__Ignored\t1"),
        (30, lsu, 1, "# Constructed from biom file"),
        (31, lsu, 2, "# OTU ID\tLSU_rRNA\ttaxonomy\ttaxid"),
    ]
    go = "/vol/tables_v2/SITE_1-tables/AAA.merged.summary.go"
    pfam = "/vol/tables_v1/SITE_2-tables/BBB.merged.summary.pfam"
    summary = [
        (1, go, 1, '"GO:1","transport, passive","biological_process","12"'),
        (2, go, 2, '"GO:2","a ""quoted"" name","molecular_function","0"'),
        (3, go, 3, '"GO:2","a ""quoted"" name","molecular_function","0"'),
        (4, go, 4, '"GO:3","broken'),
        (5, go, 5, '"GO:4","x","y","3.5"'),
        (6, go, 6, ""),
        (7, pfam, 1, '"37","PF00001","a family, type 1"'),
        (8, pfam, 2, '"NA","PF00002","NA"'),
        (9, pfam, 3, '"5","PF00003"'),
    ]
    return make_tables(run_info=run_info, tracker=tracker, tree_files=files, taxonomy_lines=taxonomy, summary_lines=summary)


def test_combined_taxonomy_binding_and_lineage(spark, make_tables):
    d = tables_fixture(make_tables)
    rows = combine.combined_ssu(spark, d).collect()
    assert_same_rows(rows, [
        ("S1", None, 4.0, "B", "", "P", None, None, None, None, None),
        ("S1", None, 2.0, "Eukaryota", "Fungi", None, None, None, None, None, "Sp α"),
        ("S1", None, 2.0, "Eukaryota", "Fungi", None, None, None, None, None, "Sp α"),
    ])
    quarantine = {(r.line_no, r.reason) for r in combine.quarantine(spark, d, "SSU").collect()}
    assert quarantine == {(4, "lineage"), (5, "lineage"), (6, "lineage"), (7, "number"), (8, "field_count")}
    assert combine.combined_lsu(spark, d).count() == 0


def test_combined_functional_keeps_text_and_repeats(spark, make_tables):
    d = tables_fixture(make_tables)
    go = combine.combined_go(spark, d).collect()
    assert_same_rows(go, [
        ("S1", "GO:1", "transport, passive", "biological_process", 12),
        ("S1", "GO:2", 'a "quoted" name', "molecular_function", 0),
        ("S1", "GO:2", 'a "quoted" name', "molecular_function", 0),
    ])
    pfam = combine.combined_pfam(spark, d).collect()
    assert_same_rows(pfam, [("S2", "PF00001", "a family, type 1", 37)])
    reasons = {(r.path.rsplit(".", 1)[1], r.line_no, r.reason) for r in combine.malformed_summary_lines(spark, d).collect()}
    assert reasons == {("go", 4, "field_count"), ("go", 5, "bad_count"), ("pfam", 2, "bad_count"), ("pfam", 3, "field_count")}


def test_coverage_reports(spark, make_tables):
    d = tables_fixture(make_tables)
    res = {(r.run_id, r.kind): (r.root, r.found) for r in combine.table_file_resolution(spark, d).collect()}
    assert res[("FC1.UDI001", "SSU")] == ("/vol/tables_v1", True)
    assert res[("FC1.UDI001", "go")] == ("/vol/tables_v2", True)
    assert res[("FC1.UDI002", "SSU")] == (None, False)
    per_kind = {r.kind: (r.n_found, r.n_missing, r.n_keys) for r in combine.samples_per_kind(spark, d).collect()}
    assert per_kind == {"LSU": (1, 1, 2), "SSU": (1, 1, 2), "go": (1, 1, 2), "go_slim": (0, 2, 2),
                        "ips": (0, 2, 2), "ko": (0, 2, 2), "pfam": (1, 1, 2)}
    rows = {r.kind: (r.n_rows, r.n_quarantined) for r in combine.rows_per_kind(spark, d).collect()}
    assert rows == {"LSU": (0, 0), "SSU": (3, 5), "go": (3, 2), "go_slim": (0, 0), "ips": (0, 0), "ko": (0, 0), "pfam": (1, 2)}
    headers = {r.path.split("/")[2]: r for r in combine.taxonomy_file_headers(spark, d).collect()}
    h = [r for r in combine.taxonomy_file_headers(spark, d).collect() if r.path.endswith("SSU.fasta.mseq.tsv") and "v1" in r.path][0]
    assert (h.abundance_pos, h.taxonomy_pos, h.taxid_pos, h.n_data_lines) == (3, 2, None, 8)
    assert headers
    shadow = combine.shadowed_table_files(spark, d).collect()
    assert [(r.rel_path, r.size_first, r.size_second) for r in shadow] == [("SITE_1-tables/AAA.merged_SSU.fasta.mseq.tsv", 10, 11)]


def test_lineage_ranks_flags_invalid(spark, make_tables):
    d = tables_fixture(make_tables)
    ranks = {r.taxonomy: r for r in combine.lineage_ranks(spark, d).collect()}
    assert ranks["sk__A;sk__B;k__;p__P"].valid and ranks["sk__A;sk__B;k__;p__P"].superkingdom == "B"
    assert ranks["sk__A;sk__B;k__;p__P"].kingdom == ""
    for bad in ("Root", "x__A", "s__a__b"):
        assert not ranks[bad].valid and ranks[bad].superkingdom is None


def test_ordered_ssu_follows_sheet_then_line(spark, make_tables):
    d = tables_fixture(make_tables)
    rows = combine.ordered_combined_ssu(spark, d).collect()
    assert [(r.sample_ord, r.line_no) for r in rows] == [(1, 3), (1, 11), (1, 12)]
