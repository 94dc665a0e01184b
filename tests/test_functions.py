"""Column functions against plain-Python versions of the same rules, on generated and odd strings."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from mgtables.functions.lineage import RANK_COLUMNS, lineage_columns, lineage_is_valid
from mgtables.functions.names import archive_run_id, is_run_id, prefix_of, run_id_of_reads_name

RANK_CODES = ("sk", "k", "p", "c", "o", "f", "g", "s")
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def valid_date_setting(v):
    if v is None:
        return False
    if v == "None":
        return True
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2}))?)?", v, flags=re.ASCII)
    if not m:
        return False
    # Year 0000 is a real, leap year in the proleptic calendar of ISO 8601; Python's
    # dates start at year 1, so validate it as year 2000 (also a leap year).
    try:
        dt.date(int(m[1]) or 2000, int(m[2]), int(m[3]))
    except ValueError:
        return False
    hh, mm, ss = m[4], m[5], m[6]
    return hh is None or (int(hh) < 24 and int(mm) < 60 and (ss is None or int(ss) < 60))


def archive_id(name):
    if name.endswith(".zip"):
        return name[:-4].rsplit("_", 1)[-1]
    if name.endswith(".tar.bz2"):
        return name[:-8]
    return None


def lineage(text):
    """Validity and the eight ranks of a lineage, by splitting as the rule says."""
    ranks = {}
    for level in text.split(";"):
        parts = level.split("__")
        if len(parts) != 2 or parts[0] not in RANK_CODES:
            return False, [None] * 8
        ranks[parts[0]] = parts[1]
    return True, [ranks.get(c) for c in RANK_CODES]


def evaluate(spark, values, *columns):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select("v", *[c("v").alias(f"c{i}") for i, c in enumerate(columns)]).collect()


DATES = st.one_of(
    st.sampled_from(["None", "none", "", "2023-02-30", "2024-02-29", "2023-02-29", "2024-01-02T10:00", "2024-01-02T24:00",
                     "2024-01-02T23:59:60", "2024/01/02", "20240102", "2024-1-2", "2024-01-02T10", "2024-01-02 10:00"]),
    st.builds(lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}{t}", st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", "T00:00", "T23:59:59", "T12:60", "T07:30:15"])),
)


NAME = st.text(alphabet=st.sampled_from(list("AB1_.-")), max_size=12)


@SETTINGS
@given(st.lists(NAME, min_size=1, max_size=30), st.sampled_from(["", ".zip", ".tar.bz2", ".tar.gz"]))
def test_name_tokens(spark, stems, ext):
    names = [s + ext for s in stems]
    for row in evaluate(spark, names, run_id_of_reads_name, prefix_of, archive_run_id, is_run_id):
        assert row.c0 == row.v.rsplit("_", 1)[-1]
        assert row.c1 == row.v.split("_", 1)[0]
        assert row.c2 == archive_id(row.v)
        assert row.c3 == ("UDI" in row.v.rsplit(".", 1)[-1])


LEVEL = st.one_of(
    st.builds(lambda c, n: f"{c}__{n}", st.sampled_from(RANK_CODES + ("x", "", "S")),
              st.text(alphabet=st.sampled_from(list("Ab _-é")), max_size=6)),
    st.sampled_from(["Root", "s__a__b", "k___x", "g__", "sk__Bacteria"]),
)


@SETTINGS
@given(st.lists(st.lists(LEVEL, min_size=1, max_size=6).map(";".join), min_size=1, max_size=25))
def test_lineage_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts + [""]], "v string")
    valid = lineage_is_valid("v")
    for row in df.select("v", valid.alias("ok"), *lineage_columns("v", valid)).collect():
        ok, ranks = lineage(row.v)
        assert bool(row.ok) == ok, row.v
        assert [row[c] for c in RANK_COLUMNS] == ranks, row.v
