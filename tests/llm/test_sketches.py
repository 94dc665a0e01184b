"""SetSketch near-duplicates against all pairs."""

import random

import numpy as np
import pytest

from mgtables.llm import setsketch_dedup as sketch


def word_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain(rows):
    sets = [word_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= 85 * (len(a) + len(sets[j]) - common):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return {(doc_id, len(sets[i]), least[find(i)], least[find(i)] == doc_id) for i, (doc_id, _) in enumerate(rows)}


@pytest.mark.parametrize("paired_band, block", [(32, 256), (2, 8), (2, 256)])
def test_groups_equal_all_pairs(spark, paired_band, block):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = []
    for size in (200, 120, 60):  # variants of one text with more and more changed words, and chains of changes
        base = words(size)
        for n in range(70):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(size)] = f"x{n}"
            texts.append(" ".join(text))
        for n in range(12):
            base = base[3:] + words(3)
            texts.append(" ".join(base))
    texts += [None, "", " \t", "one", "ONE", "one two", "É a b c d e", "é a b c d e", "a b c d e", *[" ".join(words(80)) for _ in range(40)]]
    rng.shuffle(texts)
    rows = list(enumerate(texts + texts[:20]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    settings = sketch.SketchSettings(paired_band=paired_band, block=block)
    assert {tuple(r) for r in sketch.groups(docs, settings).collect()} == plain(rows)


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text, 1), (None, text + " more", 2), (None, "alone", 3), (4, "other words", 4), (4, text, 5), (4, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = sorted((tuple(r) for r in sketch.groups(docs).collect()), key=str)
    assert got == sorted([(None, 46, 4, False), (None, 47, 4, False), (None, 1, None, True), (4, 1, 4, True), (4, 46, 4, True), (4, 0, 4, True)], key=str)
    assert sketch.groups(docs.limit(0)).count() == 0


def test_registers_estimate_similarity():
    settings, rng = sketch.SketchSettings(), np.random.default_rng(3)
    for common, own in ((900, 50), (500, 250), (0, 500)):
        a, b = [], []
        for _ in range(100):
            both = rng.integers(0, 1 << 63, common + 2 * own, "uint64")
            a.append(sketch.registers(both[: common + own], settings))
            b.append(sketch.registers(np.append(both[:common], both[common + own :]), settings))
        size = np.full(100, common + own, float)
        equal = (np.array(a) == np.array(b)).mean()
        assert abs(equal - common / (common + 2 * own)) < 0.02
        reach = sketch.may_reach(0.85, settings, np.array(a), np.array(b), size, size)
        assert reach.all() if common == 900 else reach.mean() <= common / 5000
    # Merging takes the larger register.
    x = rng.integers(0, 1 << 63, 300, "uint64")
    merged = np.maximum(sketch.registers(x[:200], settings), sketch.registers(x[100:], settings))
    assert (merged == sketch.registers(x, settings)).all()
