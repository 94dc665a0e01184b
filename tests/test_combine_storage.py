"""The combine job on raw inputs: CSV sheets and table folders in a temporary folder, checked by brute force."""

import csv
import io
import os

from mgtables.plans import combine

from .compare import assert_same_rows

RANKS = ("sk", "k", "p", "c", "o", "f", "g", "s")


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def build(base):
    """Made-up sheets and summary files for three samples, one shadowed file and one missing kind."""
    write(f"{base}/sheets/run_info_1.csv",
          "ref_code,source_mat_id,reads_name,ref_code_seq,lib_reads_seqd\n"
          "S1,SITE_1,AAA_L1_1_FC1.UDI001,AAA_L1,100\n"
          "S2,SITE_2,BBB_L2_1_FC1.UDI002,BBB_L2,NA\n")
    write(f"{base}/sheets/run_info_2.csv",
          "ref_code,source_mat_id,reads_name,ref_code_seq,lib_reads_seqd\n"
          "S3,SITE_3,CCC_L3_1_FC1.UDI003,CCC_L3,50\n")
    write(f"{base}/sheets/tracker.csv",
          ",ref_code,batch,reads_name,sample_type\n0,S1,001,,filters\n1,S2,001,,filters\n2,S3,002,,sediment\n")
    v1, v2 = f"{base}/v1", f"{base}/v2"
    ssu = {
        "S1": "# made up\n# OTU ID\tSSU_rRNA\ttaxonomy\ttaxid\n1\t3.0\tsk__Bacteria;k__;p__Firmicutes\t1239\n"
              "2\t1.0\tsk__Archaea;s__x;s__y\t2157\n3\t2.0\tRoot\t1\n",
        "S3": "# made up\n# OTU ID\ttaxid\ttaxonomy\tSSU_rRNA\n7\t562\tsk__Bacteria;g__Escherichia\t5.0\n",
    }
    write(f"{v1}/SITE_1-tables/AAA.merged_SSU.fasta.mseq.tsv", ssu["S1"])
    write(f"{v2}/SITE_3-tables/CCC.merged_SSU.fasta.mseq.tsv", ssu["S3"])
    ips = {
        "S1": '"3","IPR000001","Kringle, a ""domain"""\n"3","IPR000001","Kringle, a ""domain"""\n"0","IPR2","zero"\n"x","IPR3","bad"\n',
        "S3": '"12","IPR000010","α-helix"\n',
    }
    write(f"{v1}/SITE_1-tables/AAA.merged.summary.ips", ips["S1"])
    write(f"{v1}/SITE_3-tables/CCC.merged.summary.ips", ips["S3"])
    # A later copy in the second root is shadowed by the first root's file.
    write(f"{v2}/SITE_3-tables/CCC.merged.summary.ips", '"99","IPR999","shadowed"\n')
    return base, [v1, v2], ssu, ips


def expected_ssu(ref_code, text):
    lines = text.splitlines()
    header = lines[1].split("\t")
    rows = []
    for line in lines[2:]:
        if not line:
            continue
        fields = dict(zip(header, line.split("\t")))
        levels = fields["taxonomy"].split(";")
        parsed = [lv.split("__") for lv in levels]
        if any(len(p) != 2 or p[0] not in RANKS for p in parsed):
            continue
        ranks = {}
        for code, name in parsed:
            ranks[code] = name
        rows.append((ref_code, int(fields["taxid"]), float(fields["SSU_rRNA"]), *[ranks.get(c) for c in RANKS]))
    return rows


def expected_ips(ref_code, text):
    rows = []
    for rec in csv.reader(io.StringIO(text)):
        if len(rec) == 3 and rec[0].lstrip("+-").isdigit():
            rows.append((ref_code, rec[1], rec[2], int(rec[0])))
    return rows


def test_combine_on_raw_files_matches_brute_force(spark, tmp_path):
    base, roots, ssu, ips = build(str(tmp_path))
    out = str(tmp_path / "out")
    report = {
        r.kind: r
        for r in combine.run_combine_on_storage(
            spark, {1: f"{base}/sheets/run_info_1.csv", 2: f"{base}/sheets/run_info_2.csv"},
            f"{base}/sheets/tracker.csv", roots, out, stem="t", expected_keys=2,
        ).collect()
    }
    # S2 was never sequenced ('NA'), so two keys remain.
    assert report["SSU"].samples_found == 2 and report["ips"].samples_found == 2
    assert report["go"].samples_found == 0 and report["go"].samples_missing == 2

    got_ssu = spark.read.parquet(os.path.join(out, "t.SSU.parquet")).collect()
    assert_same_rows(got_ssu, expected_ssu("S1", ssu["S1"]) + expected_ssu("S3", ssu["S3"]))
    got_ips = spark.read.parquet(os.path.join(out, "t.ips.parquet")).collect()
    assert_same_rows(got_ips, expected_ips("S1", ips["S1"]) + expected_ips("S3", ips["S3"]))
    assert not [r for r in got_ips if r.accession == "IPR999"]
    quarantined = spark.read.parquet(os.path.join(out, "reports", "quarantine.parquet")).collect()
    # "Root" is not a lineage; a repeated rank is (its last name wins).
    assert sorted(r.reason for r in quarantined) == ["bad_count", "lineage"]
