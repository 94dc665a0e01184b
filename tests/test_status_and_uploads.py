"""Status of samples and of uploaded files, on small made-up tables."""

import datetime as dt
import hashlib

from mgtables import KINDS
from mgtables.operators.inventory import DEFAULT_TABLE_ROOTS
from mgtables.plans import status, upload_changes
from mgtables.sources.tables import Inputs

T = dt.datetime(2023, 1, 1)


def test_each_sample_has_its_first_failed_step(spark, make_tables):
    # Made-up sheets: (code, batch, reads, type), each sample failing at another step; "new" is in the tracker only.
    cases = [("whole", "001", "9", "filters"), ("part", "001", "9", "filters"), ("none", "001", "9", "sediment"), ("unread", "002", "NA", "filters"),
             ("later", "003", "9", "filters"), ("blank", "001", "9", "blank"), ("nameless", "001", "9", "filters"), ("untracked", None, "9", None)]
    run_info = [(i, 1, code, f"M_{code}", None if code == "nameless" else f"P_1_FC1.UDI{i}", f"{code}_x", reads) for i, (code, _, reads, _) in enumerate(cases)]
    tracker = [(i, str(i), code, batch, None, kind) for i, (code, batch, _, kind) in enumerate(cases) if batch] + [(90, "90", "new", "001", None, "filters"), (91, "91", None, "001", None, "filters")]
    name = lambda code, kind: f"{code}.merged_{kind}.fasta.mseq.tsv" if kind in ("LSU", "SSU") else f"{code}.merged.summary.{kind}"
    files = [(code, kind) for kind in KINDS for code in ("whole", "part") if code == "whole" or kind in ("SSU", "go")]
    tree = [(i, DEFAULT_TABLE_ROOTS[0], f"M_{code}-tables/{name(code, kind)}", name(code, kind), 1, False, T) for i, (code, kind) in enumerate(files)]
    settings = [(f"FC1.UDI{i}", "x", None, None) for i in (0, 1, 77)]
    folder = make_tables(run_info=run_info + run_info[:1], tracker=tracker + tracker[:1], tree_files=tree, run_settings=settings)
    published = spark.createDataFrame([("FC1.UDI0", "published"), ("FC1.UDI1", "blocked"), ("FC1.UDI77", "not_prepared")], "run_id string, status string")
    got = {r.ref_code: tuple(r)[1:] for r in status.sample_status(Inputs(spark, folder), published).collect()}
    assert got == {
        "whole": ("complete", 7, 1, 1), "part": ("incomplete", 2, 1, 0), "none": ("no_tables", 0, 0, 0), "unread": ("not_sequenced", 0, 0, 0),
        "later": ("excluded", 0, 0, 0), "blank": ("excluded", 0, 0, 0), "nameless": ("lost", 0, 0, 0), "untracked": ("not_tracked", 0, 0, 0), "new": ("not_listed", 0, 0, 0),
    }


def test_files_are_uploaded_only_when_new_or_changed(spark, make_tables, tmp_path):
    md5 = lambda text: hashlib.md5(text.encode()).hexdigest()
    root = "/vol/prepared"
    sidecar = lambda text, size=None, more="": f"outs:\n- md5: {md5(text)}\n" + (f"  size: {size}\n" if size is not None else "") + f"  path: f\n{more}"
    stored = {
        "R1/same": sidecar("a", 1), "R1/edited": sidecar("old", 3), "R1/grown": sidecar("g", 1), "R1/gone": sidecar("moved", 5), "R1/gone0": sidecar("moved"),
        "R1/unread": sidecar("u"), "R2/lost": sidecar("l", 1), "R1/cut": "outs:\n- md5: 12", "R1/second": sidecar("s", None, "- path: g\n  size: 99\n"),
    }
    # Made-up files: text (None: content not at hand) and listed size.
    current = {"R1/same": ("a", 1), "R1/edited": ("new", 3), "R1/grown": (None, 2), "R1/there": ("moved", 5), "R2/there": ("moved", 5), "R1/unread": (None, 7),
               "R1/cut": ("c", 1), "R1/fresh": (None, 4), "R1/second": ("s", 1)}
    tree = [(i, root, path, path[3:], size, False, T) for i, (path, (_, size)) in enumerate(current.items())]
    tree += [(50, root, "R1/same", "same", 8, False, T - dt.timedelta(1)), (51, root, "R1", "R1", 0, True, T), (52, "/elsewhere", "R1/x", "x", 1, False, T)]
    folder = make_tables(tree_files=tree, checksum_sidecars=[(f"{root}/{p}.dvc", t) for p, t in stored.items()] + [("/elsewhere/R1/x.dvc", sidecar("x"))],
                         file_contents=[(f"{root}/{p}", t) for p, (t, _) in current.items() if t is not None])
    rows = upload_changes.run_upload_changes(spark, folder, str(tmp_path / "out")).collect()
    short = lambda path: path and path.removeprefix(root + "/")
    assert {short(r.path): (r.run_id, r.status, short(r.moved_from)) for r in rows} == {
        "R1/same": ("R1", "unchanged", None), "R1/edited": ("R1", "changed", None), "R1/grown": ("R1", "changed", None), "R1/gone": ("R1", "gone", None),
        "R1/gone0": ("R1", "gone", None), "R1/there": ("R1", "moved", "R1/gone"), "R2/there": ("R2", "new", None), "R1/unread": ("R1", "unknown", None),
        "R2/lost": ("R2", "gone", None), "R1/cut": ("R1", "new", None), "R1/fresh": ("R1", "new", None), "R1/second": ("R1", "unchanged", None),
    }
    assert len(rows) == 12
    uploads = spark.read.parquet(str(tmp_path / "out" / "uploads.parquet")).collect()
    assert {short(r.path) for r in uploads} == {"R1/edited", "R1/grown", "R2/there", "R1/cut", "R1/fresh"}
