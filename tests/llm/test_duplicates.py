"""Line, document and passage duplicates against brute-force versions on small rows."""

import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from mgtables.llm import line_dedup, simhash_dedup, substring_dedup
from mgtables.llm.clusters import components


def roots(n, links):
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in range(n) if find(i) != i}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 60)], [(60, i) for i in range(60)], [(3, 3)], [],
    [(random.Random(k).randrange(61), random.Random(k + 99).randrange(61)) for k in range(45)],
])
def test_components_equal_union_find(spark, links):
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == roots(61, links)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, text, n):
    chars = list(text)
    for _ in range(n):
        at, kind = rng.randrange(len(chars)), rng.randrange(3)
        chars[at : at + (kind > 0)] = [] if kind == 1 else [rng.choice("abcdé")]
    return "".join(chars)


def test_near_lines_equal_all_pairs(spark):
    rng = random.Random(4)
    bases = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(30, 60))) for _ in range(12)]
    lines = [changed(rng, b, n) for b in bases for n in (0, 0, 1, 1, 2, 2, 3)] + ["short"] * 3
    docs = spark.createDataFrame([(i, "\n".join(lines[4 * i : 4 * i + 4])) for i in range(22)], "doc_id long, text string")
    places, keep, stay = [(i // 4, i % 4) for i in range(len(lines))], {}, []
    for n, line in enumerate(lines):
        near = [places[lines.index(o)] for o in stay if min(len(o), len(line)) >= 30 and o != line and edits(o, line) <= 2]
        first = places[lines.index(line)]
        if near or places[n] > first:
            keep[places[n]] = min(near) if near else first
        elif line not in stay:
            stay.append(line)
    got = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == keep


@pytest.mark.parametrize("paired_key", [64, 2])
def test_a_line_goes_only_for_one_that_stays(spark, paired_key):
    # Chains of changed lines, and lines that differ in numbers and words only.
    rng = random.Random(13)
    base = "this line of text is long enough to be compared with others"
    chain = [base]
    for _ in range(12):
        chain.append(changed(rng, chain[-1], 2))
    counted = [f"page {n} of {m} of the yearly report of this made-up office" for n in range(1, 40, 3) for m in (99, 100, 207)]
    worded = [base.replace("others", "".join(rng.choice("others") for _ in range(6))) for _ in range(40)]
    lines = chain + counted + worded
    rng.shuffle(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.kept_doc_id for r in line_dedup.repeated_lines(docs, line_dedup.LineSettings(paired_key=paired_key)).collect()}
    assert all(kept not in got and kept < gone and edits(lines[kept], lines[gone]) <= 2 for gone, kept in got.items())
    stay = [i for i in range(len(lines)) if i not in got]
    assert all(edits(lines[i], lines[j]) > 2 for i in stay for j in stay if i < j)


def test_dropping_lines_keeps_the_rest(spark):
    line = "a line of more than thirty characters"
    rows = [(1, f"{line}\nshort\nshort", "a"), (2, f"own\n{line}\n{line}", "b"), (2, f"own\n{line}\n{line}", "b"), (None, None, "c"), (3, "", "d"), (4, line + "!", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, f"{line}\nshort", "a"), (2, "own", "b"), (2, "own", "b"), (None, None, "c"), (3, "", "d"), (4, "", "e")], key=str
    )
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_only_as_exact_repeats(spark):
    rows = [(1, "All rights reserved.\n\n---\nChapter 1"), (2, "\n---\nAll rights reserved.\nChapter 2\n终"), (3, "终\n---\n\nall rights reserved.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.line_no, r.kept_doc_id, r.kept_line_no, r.exact) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(2, 2, 1, 0, True), (3, 0, 2, 4, True)}


def test_lines_of_documents_without_own_id_are_kept_apart(spark):
    line = "a line of more than thirty characters"
    texts = [f"{word} begins\n{line}\n{word} ends" for word in ("one", "two", "three")]
    rows = [(doc_id, text) for doc_id in (None, 7) for text in texts] + [(None, "four begins\nfour alone")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = [x for r in got for x in r.text.split("\n") if x]
    # Every distinct line stays once, at its first place.
    assert sorted(left) == sorted({x for _, text in rows for x in text.split("\n")})


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("paired_key", [64, 1])
def test_simhash_groups_equal_all_pairs(spark, monkeypatch, paired_key):
    monkeypatch.setattr(simhash_dedup, "PAIRED_KEY", paired_key)
    rng = random.Random(6)
    base = [f"w{rng.randrange(4000)}" for _ in range(900)]
    texts = [" ".join(base[:at] + ["Other"] + base[at + 1 :]) for at in rng.sample(range(900), 60)] + [None, "", "  ", "A", "a", "a b", "é É"]
    prints = [plain_simhash(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    found = roots(len(texts), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in simhash_dedup.groups(docs).collect()}
    assert got == {i: (prints[i], found.get(i, i)) for i in range(len(texts))}
    assert {r.doc_id for r in simhash_dedup.keep_one(docs).collect()} == {found.get(i, i) for i in range(len(texts))}


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(5, "same text here", 1), (5, "same text here", 1), (None, "same text here", 1), (None, "another one", 2)], "doc_id long, text string, fp int")
    kept = simhash_dedup.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["another one", "same text here"]
    assert simhash_dedup.keep_one(docs.limit(0)).count() == 0


def test_groups_without_own_id_each_keep_one(spark):
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(80)) for _ in range(6)]
    rows = [(None, t) for t in texts[:3] * 2] + [(7, t) for t in texts[3:] * 2]
    kept = simhash_dedup.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_passages_inside_other_texts_are_found(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(20000)}" for _ in range(n)]
    rows, where = [], {}
    for g in range(40):
        passage = words(70)
        for c in range(3):
            before = words(rng.randint(0, 90))
            where[3 * g + c] = len(before)
            rows.append((3 * g + c, " ".join(before + passage + words(rng.randint(0, 90)))))
    rows += [(1000 + i, " ".join(words(200))) for i in range(60)] + [(2000, None), (2001, ""), (2002, "too short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = defaultdict(list)
    for r in substring_dedup.repeated_passages(docs).collect():
        got[r.doc_id].append(r)
    assert all(i < 120 and i % 3 for i in got)  # firsts and clean texts stay
    assert len(got) >= 78
    for i, spans in got.items():
        for r in spans:
            # A span may take in a few words beside the passage where its edge is only similar.
            assert where[i] - 4 <= r.first_word and r.first_word + r.n_words <= where[i] + 74
            assert set(r.kept_doc_ids) <= {i - i % 3, i - 1}
    assert substring_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_documents_without_ids_of_their_own(spark):
    rng = random.Random(12)
    words = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    passage, other = words(60), words(60)
    rows = [(None, f"{words(n)} {passage} {words(30)}") for n in (10, 20, 30)] + [(7, f"{words(n)} {other} {words(30)}") for n in (10, 20, 30)]
    docs = spark.createDataFrame(rows + rows[:1] + rows[-1:], "doc_id long, text string")
    found = substring_dedup.repeated_passages(docs).where("n_words > 30").collect()
    assert sorted((str(r.doc_id), r.kept_doc_ids) for r in found) == [("7", [7])] * 2 + [("None", [])] * 2


def test_crowded_bands_still_link_variants(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(9000)}" for _ in range(60)]
    rows = [(i, " ".join(base[: 20 + i % 40] + [f"x{i}"] + base[21 + i % 40 :])) for i in range(120)] + [(500, " ".join(base))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few = substring_dedup.repeated_passages(docs, substring_dedup.PassageSettings(paired_band=2))
    all_pairs = substring_dedup.repeated_passages(docs, substring_dedup.PassageSettings(paired_band=1000))
    flagged = lambda df: {r.doc_id for r in df.select("doc_id").distinct().collect()}
    assert flagged(few) == flagged(all_pairs) and len(flagged(few)) > 100


def test_split_bands_connect_what_all_pairs_connect(spark):
    rng = random.Random(4)
    common = [f"c{i}" for i in range(9)]
    rows = []
    for g in range(60):  # unlike texts around one common phrase, each in a few variants
        tail = [f"w{rng.randrange(5000)}" for _ in range(30)]
        rows += [(10 * g + k, " ".join(tail[:12] + common + tail[12:] + [f"v{k}"] * (k % 3))) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def connected(most):
        settings = substring_dedup.PassageSettings(paired_band=most)
        found = substring_dedup.paragraphs(docs, settings)
        links = substring_dedup.similar_paragraphs(docs, found, settings)
        return {(r.node, r.root) for r in components(links).collect()}

    assert connected(1) == connected(3) == connected(100_000) != set()
