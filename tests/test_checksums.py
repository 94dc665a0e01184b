"""Crate files: checksums from sidecars, content and empty files, download links, the template's version node, compressed copies."""

import datetime as dt
import hashlib
import json

import pytest

from mgtables.operators import checksums as S
from mgtables.operators import crates as K
from mgtables.sources.checksums import read_content_md5, read_sidecar_md5
from mgtables.sources.tables import Inputs

T = dt.datetime(2023, 1, 1)
RUN = "FC1.UDI001"


def test_checksums_from_sidecar_content_and_empty(spark, make_tables, tmp_path):
    root = tmp_path / "prepared"
    results = root / RUN / "results"
    (results / "taxonomy-summary" / "SSU").mkdir(parents=True)
    (results / "taxonomy-summary" / "LSU").mkdir(parents=True)
    contents = {
        f"{RUN}/results/taxonomy-summary/SSU/krona.html": b"<html>ssu</html>\n",
        f"{RUN}/results/taxonomy-summary/LSU/krona.html": b"<html>lsu</html>\n",
        f"{RUN}/results/RNA-counts": b"SSU\t12\nLSU\t3\n",
        f"{RUN}/results/empty.txt": b"",
    }
    for rel, body in contents.items():
        (root / rel).write_bytes(body)
    # A made-up sidecar whose checksum differs from the file content: the sidecar wins.
    sidecar_md5 = "0123456789abcdef0123456789abcdef"
    (root / f"{RUN}/results/RNA-counts.dvc").write_text(f"outs:\n- md5: {sidecar_md5}\n  size: 14\n  path: RNA-counts\n")

    listing = [(i, "/vol/prepared", rel, rel.rsplit("/", 1)[-1], len(body), False, T) for i, (rel, body) in enumerate(contents.items())]
    listing.append((10, "/vol/prepared", f"{RUN}/results/RNA-counts.dvc", "RNA-counts.dvc", 50, False, T))
    listing.append((11, "/vol/prepared", RUN, RUN, 4096, True, T))
    d = make_tables(tree_files=listing)
    tree = Inputs(spark, d).tree_files

    files = S.crate_files(tree)
    sidecars = [f"{root}/{r.path.split('/vol/prepared/', 1)[1]}" for r in S.sidecar_paths(tree).collect()]
    by_sidecar = read_sidecar_md5(spark, sidecars, str(root))
    hashed = [str(root / rel) for rel, body in contents.items() if body]
    by_content = read_content_md5(spark, hashed, str(root))
    got = {r.node_id: r for r in S.file_checksums(files, by_sidecar, by_content).collect()}

    assert set(got) == {
        "./taxonomy-summary/SSU/krona.html", "./taxonomy-summary/LSU/krona.html",
        "./taxonomy-summary/RNA-counts", "./empty.txt",
    }
    for rel, body in contents.items():
        if rel.endswith("krona.html"):
            node = "./" + rel.split("/results/", 1)[1]
            assert got[node].md5 == hashlib.md5(body).hexdigest() and got[node].source == "content"
            assert got[node].size == len(body)
    # The two krona.html files keep their own checksums.
    assert got["./taxonomy-summary/SSU/krona.html"].md5 != got["./taxonomy-summary/LSU/krona.html"].md5
    assert got["./taxonomy-summary/RNA-counts"].md5 == sidecar_md5
    assert got["./taxonomy-summary/RNA-counts"].source == "sidecar"
    assert got["./empty.txt"].md5 == hashlib.md5(b"").hexdigest() and got["./empty.txt"].source == "empty"


def test_without_sources_only_empty_files_have_md5(spark, make_tables):
    listing = [
        (1, "/vol/prepared", f"{RUN}/results/a.txt", "a.txt", 5, False, T),
        (2, "/vol/prepared", f"{RUN}/results/b.txt", "b.txt", 0, False, T),
        (3, "/vol/tables_v1", "X-tables/b.txt", "b.txt", 0, False, T),
    ]
    d = make_tables(tree_files=listing)
    got = {r.node_id: (r.md5, r.source) for r in S.file_checksums(S.crate_files(Inputs(spark, d).tree_files)).collect()}
    assert got == {"./a.txt": (None, None), "./b.txt": (S.EMPTY_MD5, "empty")}


def test_download_links_only_on_file_nodes_with_checksums(spark):
    nodes = spark.createDataFrame(
        [
            (RUN, "./a.txt", json.dumps({"@id": "./a.txt", "@type": "File", "name": "a.txt", "downloadUrl": ""})),
            (RUN, "./b.txt", json.dumps({"@id": "./b.txt", "@type": "File", "name": "b.txt"})),
            (RUN, "./", json.dumps({"@id": "./", "@type": "Dataset"})),
            (RUN, "./c.txt", json.dumps({"downloadUrl": "old", "@id": "./c.txt", "@type": "File", "contentSize": "1"})),
        ],
        "run_id string, node_id string, json string",
    )
    sums = spark.createDataFrame([(RUN, "./a.txt", "ab" + "c" * 30, 7), (RUN, "./c.txt", "cd" + "e" * 30, 9)], "run_id string, node_id string, md5 string, size bigint")
    out = {r.node_id: r for r in K.attach_download_links(nodes, sums, "https://store.test/md5/").collect()}
    a = json.loads(out["./a.txt"].json)
    assert a["downloadUrl"] == "https://store.test/md5/ab/" + "c" * 30
    assert a["contentSize"] == "7" and not out["./a.txt"].missing_checksum
    assert out["./b.txt"].missing_checksum and "downloadUrl" not in json.loads(out["./b.txt"].json)
    c = json.loads(out["./c.txt"].json)
    assert c == {"@id": "./c.txt", "@type": "File", "downloadUrl": "https://store.test/md5/cd/" + "e" * 30, "contentSize": "9"}
    assert not out["./"].missing_checksum and json.loads(out["./"].json) == {"@id": "./", "@type": "Dataset"}


def test_template_without_version_node_is_refused():
    with pytest.raises(ValueError):
        K.template_nodes({"@context": "x", "@graph": [{"@id": "./", "@type": "Dataset"}]})
    context, nodes = K.template_nodes({"@context": "x", "@graph": [{"@id": "#workflow-{workflow_version}"}]})
    assert context == '"x"' and nodes == [(0, '{"@id": "#workflow-{workflow_version}"}')]


def test_compress_files_round_trip(spark, tmp_path):
    import bz2

    from mgtables.writers import compress_files

    sources = {tmp_path / f"f{i}.fasta": (f">r{i}\n" + "ACGT" * 1000 + "\n").encode() for i in range(3)}
    for path, body in sources.items():
        path.write_bytes(body)
    plan = spark.createDataFrame([(str(p), f"{p}.bz2") for p in sources], "source string, target string")
    receipts = {r.source: r for r in compress_files(plan).collect()}
    for path, body in sources.items():
        packed = (tmp_path / f"{path.name}.bz2").read_bytes()
        assert bz2.decompress(packed) == body
        assert receipts[str(path)].bytes == len(packed) and receipts[str(path)].md5 == hashlib.md5(packed).hexdigest()
        assert path.read_bytes() == body
