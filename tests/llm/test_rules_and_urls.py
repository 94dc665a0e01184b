"""Quality rules and URL filters against plain-Python versions, and the models on texts they have not seen."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mgtables.llm import quality_rules as q
from mgtables.llm import url_filters as u

TEXTS = [
    None, "", " \t\n\x0b\x0c\r ", "one", "a b c a b c", "a a a a a", "x y\nx y\n\n \nx y", "# 50% <b>&|$* é€😀 é€😀",
    "no-break space stays one word", "a b c d a b c e a b", "\n\na\n", "the cat the cat the cat sat",
]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_version(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = q.judge(docs, docs.select("doc_id").limit(0)).collect()
    assert {r["row"]["doc_id"]: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: plain_measures(t) for i, t in enumerate(TEXTS)
    }
    assert all(r.base_failed and not r.kept and r.score == 0 for r in got)


def test_text_unlike_the_trusted_sample_is_rejected(spark):
    rng = random.Random(5)
    text = lambda words: " ".join(rng.choice(words) for _ in range(120))
    good, junk = [f"word{i}" for i in range(300)], [f"junk{i}$$" for i in range(300)]
    rows = [(i, text(good if i % 4 else junk), "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")  # a column named like one of ours
    kept = q.keep_good(docs, docs.where("doc_id < 100 and doc_id % 4 > 0").select("doc_id"))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.where("doc_id >= 100").collect()}
    assert ids == {i for i in range(100, 200) if i % 4}


def test_rules_without_rows_and_without_trusted_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert q.judge(none, none.select("doc_id")).count() == 0
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (1, " ".join(map(str, range(60)))), (None, "a")], "doc_id long, text string")
    assert q.keep_good(docs, none.select("doc_id")).count() == 2


RULES = [u.Rule("allow", "org", "/"), u.Rule("block", "bad.org", "/x/"), u.Rule("block", "bad.org", "/y/1")]


@pytest.mark.parametrize("url, host, path, rule", [
    ("http://A.Bad.ORG/x/1?q#f", "a.bad.org", "/x/1", "bad.org/x/"),
    ("https://bad.org", "bad.org", "", None),
    ("//bad.org/x/", "", "", None),
    ("http://notbad.org/x/", "notbad.org", "/x/", "org/"),
    ("http://bad.org/y/12", "bad.org", "/y/12", "bad.org/y/1"),
    ("http://x.com?u=http://bad.org/x/", "x.com", "", None),
    (None, "", "", None),
])
def test_host_path_and_longest_rule(spark, url, host, path, rule):
    row = spark.createDataFrame([(url,)], "url string").select(u.host_of(F.col("url")).alias("h"), u.path_of(F.col("url")).alias("p"))
    row = row.select("h", "p", u.longest_rule(F.col("h"), F.col("p"), RULES)["rule"].alias("r")).first()
    assert tuple(row) == (host, path, rule)


def test_model_judges_unseen_urls(spark):
    rng = random.Random(2)
    name = lambda parts: "".join(rng.choice(parts) for _ in range(4))
    good, bad = ["lib", "sci", "edu", "art"], ["win", "bet", "xxx", "spin"]
    rows = [(i, f"http://{name(good if i % 2 else bad)}.{'ok' if i % 2 else 'no'}/{name(good if i % 2 else bad)}", "r") for i in range(1200)]
    rows += [(i, f"http://{name(good if i % 2 else bad)}.net/{name(good if i % 2 else bad)}", "r") for i in range(1200, 1400)]
    rows += [(9998, None, "r"), (9999, "", "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = {r["row"]["page_id"]: r.verdict for r in u.judge(pages, [u.Rule("allow", "ok", "/"), u.Rule("block", "no", "/")]).collect()}
    right = sum(got[i] == ("allow" if i % 2 else "block") for i in range(1200, 1400))
    assert right >= 190
    assert got[9998] == got[9999] == "block"


def test_urls_of_one_class_only_allow_the_rest(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://a.net/"), (2, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in u.judge(pages, RULES).collect()] == ["allow"] * 3
    assert u.judge(pages.limit(0), RULES).count() == 0
