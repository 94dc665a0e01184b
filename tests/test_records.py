"""CSV fields of summary lines: an exact round trip through Python's CSV writer, and malformed lines."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mgtables.functions.records import csv_fields, csv_is_wellformed

FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"-αβ1.')), max_size=12)


def encode(fields, quoting):
    out = io.StringIO()
    csv.writer(out, quoting=quoting, lineterminator="").writerow(fields)
    return out.getvalue()


def parse(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "text string")
    return [(r.ok, r.fields) for r in df.select(csv_is_wellformed("text").alias("ok"), csv_fields("text").alias("fields")).collect()]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=5), min_size=1, max_size=20), st.booleans())
def test_round_trip_matches_python_csv(spark, rows, quote_all):
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    lines = [encode(r, quoting) for r in rows]
    # Python writes a lone empty field as '""'; a blank line is not a record.
    for (ok, fields), row, line in zip(parse(spark, lines), rows, lines):
        assert ok, line
        assert fields == row, line


def test_long_fields_and_malformed_lines(spark):
    long_label = "-".join(["run"] * 20_000)
    lines = [
        f'"3","K00001","{long_label}"',
        '"1","a ""quoted"" word, with comma","x"',
        ",,",
        '"12","K0001","cut sho',  # a made-up broken last line: the quote never closes
        '"1"x,"b"',
        'a"b,c',
        '"5","K1"',
    ]
    got = parse(spark, lines)
    assert got[0] == (True, ["3", "K00001", long_label])
    assert got[1] == (True, ["1", 'a "quoted" word, with comma', "x"])
    assert got[2] == (True, ["", "", ""])
    assert [ok for ok, _ in got[3:6]] == [False, False, False]
    assert got[6] == (True, ["5", "K1"])
