"""Readers of raw inputs: batch sheets, file reports, chunked tables and text files, read back exactly."""

import gzip
import json

from mgtables.sources.files import read_archive_list, read_batch_sheets, read_chunked_table, read_file_reports, read_sheet, read_text_lines


def test_batch_sheets_stack_by_name_and_keep_text(spark, tmp_path):
    one = tmp_path / "run_info_1.csv"
    two = tmp_path / "run_info_2.csv"
    # Made-up sheets: the second has an extra column and its own column order.
    one.write_text('ref_code,reads_name,batch\nS1,AAA_X_1_FC1.UDI001,001\nS2,"B, quoted ""name""",002\nS2,,002\n')
    two.write_text("extra,ref_code,batch\nx,S3,003\n")
    df = read_batch_sheets(spark, {1: str(one), 2: str(two)})
    rows = sorted((r.batch_number, r.row_ord, r.ref_code, r.reads_name, r.batch, r.extra) for r in df.collect())
    assert rows == [
        (1, 0, "S1", "AAA_X_1_FC1.UDI001", "001", None),
        (1, 1, "S2", 'B, quoted "name"', "002", None),
        (1, 2, "S2", None, "002", None),
        (2, 0, "S3", None, "003", "x"),
    ]


def test_file_reports_read_whole(spark, tmp_path):
    body = json.dumps([{"submitted_ftp": "a;b"}], indent=2)
    (tmp_path / "ERR1.json").write_text(body)
    (tmp_path / "ERR2.json").write_text("[]")
    got = {r.accession: r.body for r in read_file_reports(spark, str(tmp_path)).collect()}
    assert got == {"ERR1": body, "ERR2": "[]"}


def test_chunked_table_reads_every_chunk(spark, tmp_path):
    folder = tmp_path / "FC1.UDI001" / "results" / "functional-annotation"
    folder.mkdir(parents=True)
    lines = {n: [f"c{n}-l{i}" for i in range(3)] for n in (1, 2, 10)}
    for n, rows in lines.items():
        (folder / f"AAA.merged_CDS.I5_{n}.tsv.gz").write_bytes(gzip.compress(("\n".join(rows) + "\n").encode()))
    got = sorted((r.run_id, r.chunk, r.line) for r in read_chunked_table(spark, str(folder / "*.tsv.gz")).collect())
    assert got == sorted(("FC1.UDI001", n, line) for n, rows in lines.items() for line in rows)


def test_text_lines_and_archive_list(spark, tmp_path):
    (tmp_path / "a b.txt").write_text("first\n\nthird\n")
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.text) for r in read_text_lines(spark, str(tmp_path / "a b.txt")).collect())
    assert got == [("a b.txt", 1, "first"), ("a b.txt", 2, ""), ("a b.txt", 3, "third")]
    (tmp_path / "crlf.txt").write_bytes(b"one\r\ntwo\r\n")
    got = sorted((r.line_no, r.text) for r in read_text_lines(spark, str(tmp_path / "crlf.txt")).collect())
    assert got == [(1, "one"), (2, "two")]
    (tmp_path / "list.csv").write_text("X.zip\n\nY.tar.bz2,extra\n")
    listed = sorted((r.line_no, r.line) for r in read_archive_list(spark, str(tmp_path / "list.csv")).collect())
    assert listed == [(0, "X.zip"), (1, ""), (2, "Y.tar.bz2,extra")]
    (tmp_path / "crlf.csv").write_bytes(b"X.zip\r\nY.tar.bz2\r\n")
    listed = sorted((r.line_no, r.line) for r in read_archive_list(spark, str(tmp_path / "crlf.csv")).collect())
    assert listed == [(0, "X.zip"), (1, "Y.tar.bz2")]


def test_run_settings_from_yaml(spark, tmp_path):
    from mgtables.operators.runs import settings_violations
    from mgtables.sources.settings import read_run_settings

    # Made-up settings files, one per run folder.
    files = {
        "FC1.UDI001": '"datePublished": "None"\n"run_parameter": "run"\n"missing_files": ["krona.html", "{prefix}.x"]\n',
        "FC1.UDI002": "datePublished: 2024-01-02\nrun_parameter: run\n",
        "FC1.UDI003": 'datePublished: "2024-01-02"\nrun_parameter: 12\nmissing_files: [a, 3]\n',
        "FC1.UDI004": "datePublished: [unclosed\n",
    }
    for run, text in files.items():
        (tmp_path / run).mkdir()
        (tmp_path / run / "ro-crate.yaml").write_text(text)
    settings = read_run_settings(spark, str(tmp_path / "*" / "ro-crate.yaml"))
    got = {r.run_id: r for r in settings.collect()}
    assert (got["FC1.UDI001"].run_parameter, got["FC1.UDI001"].date_published) == ("run", "None")
    assert got["FC1.UDI001"].missing_files == ["krona.html", "{prefix}.x"]
    # An unquoted date is read by YAML as a date, not text: it is reported, not guessed.
    assert got["FC1.UDI002"].date_published is None and got["FC1.UDI002"].missing_files is None
    assert got["FC1.UDI003"].run_parameter is None and got["FC1.UDI003"].missing_files == ["a", None]
    assert got["FC1.UDI004"].error and got["FC1.UDI001"].error is None
    violations = {r.run_id: r.violations for r in settings_violations(settings).collect()}
    assert violations["FC1.UDI001"] == []
    assert violations["FC1.UDI002"] == ["date_published"]
    assert violations["FC1.UDI003"] == ["missing_files", "run_parameter"]


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    bodies = {"a.txt": [f"line {i} " + "x" * (i % 50) for i in range(5000)], "b.txt": ["", "one", "", "two"], "c.txt": ["last has no end"]}
    for name, lines in bodies.items():
        (tmp_path / name).write_text("\n".join(lines) + ("" if name == "c.txt" else "\n"))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10000")
    try:
        got = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(setting, before)
    expected = {(name, n, line) for name, lines in bodies.items() for n, line in enumerate(lines, 1)}
    assert len(got) == len(expected)
    assert {(r.path.rsplit("/", 1)[-1], r.line_no, r.text) for r in got} == expected


def test_sheet_cells_without_a_value_are_null(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text('a.b,reads\nNA,1\n"x, NA",n/a\n,NaN\nNAME,0\n')
    rows = read_sheet(spark, str(path)).orderBy("row_ord").collect()
    assert [(r["a.b"], r["reads"]) for r in rows] == [(None, "1"), ("x, NA", None), (None, None), ("NAME", "0")]
