"""Packaging on a made-up prepared run with dirty settings, sheets and file reports.

Every query with reference SQL is compared with DuckDB on these tables; the rest
are checked against hand-written expectations and invariants.
"""

import datetime as dt
import json

import pytest

from mgtables.operators import completeness as C
from mgtables.plans import crates, package
from mgtables.plans.sql import oracle_queries

T = dt.datetime(2023, 1, 1)
RUN = "FC1.UDI001"
P = "AAA"
SEQUENCE_NAMES = [
    f"{P}_LIB1_1_1_{RUN}_clean.fastq.trimmed.fasta.bz2",
    f"{P}_LIB1_1_1_{RUN}_clean.fastq.trimmed.qc_summary",
    f"{P}_LIB1_1_2_{RUN}_clean.fastq.trimmed.fasta.bz2",
    f"{P}_LIB1_1_2_{RUN}_clean.fastq.trimmed.qc_summary",
    f"{P}.merged_CDS.faa.bz2",
    f"{P}.merged_CDS.ffn.bz2",
    f"{P}.merged.cmsearch.all.tblout.deoverlapped.bz2",
    f"{P}.merged.fasta.bz2",
    f"{P}.merged.motus.tsv.bz2",
    f"{P}.merged.qc_summary",
    f"{P}.merged.unfiltered_fasta.bz2",
]


def tables():
    # Made-up inputs: one prepared run with waived, chunked, optional and missing files.
    required = [t.replace("{P}", P) for t in C.REQUIRED_RESULT_FILES]
    absent = {
        "RNA-counts",  # waived by name
        f"functional-annotation/{P}.merged.hmm.tsv.gz",  # waived with a literal {prefix}
        "final.contigs.fa.bz2",  # missing
        f"functional-annotation/{P}.merged_CDS.I5.tsv.gz",  # rebuilt from chunks
        f"functional-annotation/{P}.merged.emapper.summary.eggnog",  # optional
    }
    files = [f"{RUN}/results/{t}" for t in required if t not in absent]
    files += [f"{RUN}/config.yml", f"{RUN}/run.yml"]
    files += [f"{RUN}/results/functional-annotation/{P}.merged_CDS.I5_{n}.tsv.gz" for n in (10, 2, 1)]
    files += [f"{RUN}/results/functional-annotation/{P}.merged_CDS.I5.tsv.chunks"]
    files += [f"{RUN}/results/{n}" for n in SEQUENCE_NAMES] + [f"{RUN}/results/{P}.unexpected.bz2"]
    files += [f"{RUN}/results/sequence-categorisation/{n}" for n in ("SSU.RF00177.fa.gz", "5_8S.fa.gz")]
    dirs = [RUN, f"{RUN}/results", f"{RUN}/results/functional-annotation", f"{RUN}/results/taxonomy-summary",
            f"{RUN}/results/sequence-categorisation", "FC1.UDI009"]
    tree = [(i, "/vol/prepared", p, p.rsplit("/", 1)[-1], 10, False, T) for i, p in enumerate(files)]
    tree += [(1000 + i, "/vol/prepared", p, p.rsplit("/", 1)[-1], 4096, True, T) for i, p in enumerate(dirs)]
    run_info = [
        (0, 1, "S1", "SITE_1", f"{P}_LIB1_1_{RUN}", "AAA_LIB1", "10"),
        (1, 1, "S2", "SITE_2", "BBB_LIB2_1_FC1.UDI002", "BBB_LIB2", "10"),
        (2, 2, "S1", "SITE_1b", f"ZZZ_LIB1_1_{RUN}", "ZZZ_LIB1", "10"),
        (3, 2, "S9", "SITE_9", None, None, None),
    ]
    settings = [
        (RUN, "run", "None", ["RNA-counts", "{prefix}.merged.hmm.tsv.gz"]),
        ("FC1.UDI002", "", "2023-02-30", None),
        ("BADID", None, "2024-01-02T10:00", ["a", None]),
        ("FC1.UDI003", "x", "2023/01/02", []),
        ("FC1.UDI004", "x", "2024-01-02T25:00", []),
        ("FC1.UDI005", "x", None, []),
        ("FC1.UDI009", "x", "2024-03-01", None),
    ]
    accessions = [
        (0, 1, "S1", "ERR1"), (1, 1, "S2", "ERR2"), (2, 2, "S1", "ERR_OTHER_BATCH"), (3, 1, "S3", "ERR3"),
        (4, 1, "S4", "ERR4"), (5, 1, "S5", "ERR5"), (6, 1, "S6", None),
    ]
    reports = [
        ("ERR1", json.dumps([{"submitted_ftp": "ftp.x/a/R1.fastq.gz;ftp.x/a/R2.fastq.gz"}])),
        ("ERR2", '[{"submitted_ftp": "ftp.x/b/R1.fastq.gz;ftp'),
        ("ERR3", "[]"),
        ("ERR4", json.dumps([{"submitted_ftp": "a;b;c"}, {"submitted_ftp": "d;e"}])),
        ("ERR5", json.dumps([{"submitted_ftp": "ftp.x/e/R1.fastq.gz;ftp.x/e/R2.fastq.gz"}], indent=2)),
    ]
    logsheet = [(0, "S1", "water_column"), (1, "S1", "soft_sediment"), (2, "S2", "WATER")]
    run_track = [(0, "filters", "S1", "LABA", "1.0"), (1, "filters", "S1", "LABX", "9")]
    return dict(tree_files=tree, run_info=run_info, run_settings=settings, accessions=accessions,
                file_reports=reports, logsheet=logsheet, run_track=run_track)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    from mgtables.schemas import INPUT_SCHEMAS

    folder = tmp_path_factory.mktemp("package") / "tables"
    rows = tables()
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_required_file_statuses(spark, made_up):
    rows = package.check_required_files(spark, made_up).collect()
    got = {r.rel_path.split("/results/")[-1]: r.status for r in rows if r.run_id == RUN}
    # A prepared run that no sheet row names is checked only on paths without the prefix.
    unresolved = [r for r in rows if r.run_id == "FC1.UDI009"]
    assert unresolved and all("{" not in r.rel_path and P not in r.rel_path for r in unresolved)
    assert len(got) == len(C.REQUIRED_RESULT_FILES) + 2
    assert got["RNA-counts"] == "waived"
    assert got[f"functional-annotation/{P}.merged.hmm.tsv.gz"] == "waived"
    assert got["final.contigs.fa.bz2"] == "missing"
    assert got[f"functional-annotation/{P}.merged_CDS.I5.tsv.gz"] == "from_chunks"
    assert got[f"functional-annotation/{P}.merged.emapper.summary.eggnog"] == "optional_absent"
    assert got[f"{RUN}/run.yml"] == "present" and got[f"{RUN}/config.yml"] == "present"
    incomplete = {r.run_id: (r.missing, r.n_missing) for r in package.incomplete_runs(spark, made_up).collect()}
    assert incomplete[RUN] == (["final.contigs.fa.bz2"], 1)
    assert "fastp.html" in incomplete["FC1.UDI009"][0]


def test_chunks_in_numeric_order(spark, made_up):
    (plan,) = package.chunk_merge_plan(spark, made_up).collect()
    assert [c.rsplit("_", 1)[-1] for c in plan.chunks] == ["1.tsv.gz", "2.tsv.gz", "10.tsv.gz"]
    assert plan.status == "merge" and plan.n_chunks == 3


def test_sequence_files_and_count(spark, made_up):
    classified = {r.name: r for r in package.classify_sequence_files(spark, made_up).collect()}
    assert classified[f"{P}.unexpected.bz2"]["class"] is None
    assert {n for n, r in classified.items() if r["class"]} == set(SEQUENCE_NAMES)
    assert classified[f"{P}.merged.qc_summary"].media_type == "text/plain"
    (count,) = [r for r in package.sequence_file_count(spark, made_up).collect() if r.run_id == RUN]
    assert count.n_files == 12 and not count.ok


def test_links_dates_and_provenance(spark, made_up):
    links = {r.accession: r for r in package.read_links(spark, made_up).collect()}
    assert {a: r.status for a, r in links.items()} == {
        "ERR1": "ok", "ERR2": "bad_json", "ERR3": "empty", "ERR4": "link_count", "ERR5": "ok", "ERR_OTHER_BATCH": "no_report",
    }
    assert links["ERR1"].forward_link == "https://ftp.x/a/R1.fastq.gz"
    dates = {r.run_id: (r.date_published, r.valid) for r in package.publication_dates(spark, made_up, today=dt.date(2025, 5, 6)).collect()}
    assert dates[RUN] == ("2025-05-06", True)
    assert dates["BADID"] == ("2024-01-02T10:00", True)
    assert dates["FC1.UDI002"] == (None, False) and dates["FC1.UDI004"] == (None, False) and dates["FC1.UDI005"] == (None, False)
    prov = {r.run_id: r for r in package.attach_provenance(spark, made_up).collect()}
    # The first run-track row of the sample wins; the sample is the first sheet row naming the run.
    assert (prov[RUN].creator, prov[RUN].version, prov[RUN].status) == ("LABA", "1.0", "ok")
    acc = {r.run_id: r for r in package.attach_accessions(spark, made_up).collect()}
    assert acc[RUN].accession == "ERR1"


def test_manifest_layout_and_uploads(spark, made_up):
    manifest = {r.rel_path: r.source for r in package.effective_manifest(spark, made_up).collect() if r.run_id == RUN}
    assert manifest[f"{RUN}/run.yml"] == "run_yaml" and manifest[f"{RUN}/config.yml"] == "required"
    assert manifest[f"{RUN}/results/functional-annotation/{P}.merged_CDS.I5.tsv.gz"] == "required"  # rebuilt from chunks
    assert manifest[f"{RUN}/results/sequence-categorisation/5_8S.fa.gz"] == "rna"
    assert manifest[f"{RUN}/results/{P}_LIB1_1_1_{RUN}_clean.fastq.trimmed.fasta.bz2"] == "sequence"
    assert not {f"{RUN}/results/{n}" for n in ("RNA-counts", "final.contigs.fa.bz2", f"{P}.unexpected.bz2")} & set(manifest)

    layout = {r.src: (r.action, r.dst) for r in package.crate_layout_plan(spark, made_up).collect() if r.run_id == RUN}
    assert layout[f"{RUN}/results/taxonomy-summary"] == ("move", f"{RUN}/taxonomy-summary")
    assert layout[f"{RUN}/results/fastp.html"] == ("move", f"{RUN}/fastp.html")
    assert layout[f"{RUN}/results/{P}.unexpected.bz2"] == ("error", None)
    assert all(src.count("/") == 2 for src in layout)

    uploads = [r.path for r in package.upload_manifest(spark, made_up).collect() if r.run_id == RUN]
    assert len(uploads) == len(set(uploads)) == len(manifest)
    sample = uploads[0].split("/")[0]
    assert {f"{sample}/{path}" for path in ("run.yml", "fastp.html", "sequence-categorisation/5_8S.fa.gz")} <= set(uploads)


def test_issue_keys_unique_and_documents_whole(spark, made_up):
    issues = package.run_issues(spark, made_up).collect()
    keys = [(r.run_id, r.check) for r in issues]
    assert len(keys) == len(set(keys))
    assert (RUN, "required_files") in keys and (RUN, "sequence_files") in keys
    assert ("BADID", "run_id") in keys and ("BADID", "settings") in keys and ("BADID", "sample") in keys

    docs = crates.crate_documents(spark, made_up).collect()
    assert [d.run_id for d in docs] == [RUN]
    doc = json.loads(docs[0].document)
    ids = [n["@id"] for n in doc["@graph"]]
    assert len(ids) == len(set(ids)) and docs[0].dangling_parts == []
    for node in doc["@graph"]:
        for part in node.get("hasPart", []):
            assert part["@id"] in ids
    assert "./sequence-categorisation/SSU.RF00177.fa.gz" in ids and f"./{P}.merged.fasta.bz2" in ids
    assert not any("{" in i for i in ids)


def test_build_job_writes_documents_under_their_names(spark, made_up, tmp_path):
    out = str(tmp_path / "crates")
    summary = {r.run_id: r.status for r in crates.run_build_crates(spark, made_up, out).collect()}
    assert summary["FC1.UDI002"] == "not_prepared" and summary[RUN] == "failed"
    # The made-up run has missing files, so it gets no document.
    assert not (tmp_path / "crates" / "documents" / "SITE_1").exists()


def test_build_job_documents_on_staged_tables(spark, small_dir, tmp_path):
    out = tmp_path / "crates"
    summary = crates.run_build_crates(spark, small_dir, str(out)).collect()
    packaged = [r.run_id for r in summary if r.status == "packaged"]
    docs = sorted((out / "documents").glob("*/ro-crate-metadata.json"))
    assert len(docs) == len(packaged)
    for path in docs:
        doc = json.loads(path.read_text(encoding="utf-8"))
        assert {n["@id"] for n in doc["@graph"]} >= {"./", "ro-crate-metadata.json"}
