"""The Merkle manifest against a plain tree over the same rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mgtables.llm import merkle_manifest as manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def plain(rows):
    """subroot, root, proof and folded root of each (part, key, digest, shown), by walking whole trees."""
    parts = defaultdict(list)
    for row in rows:
        parts[row[0]].append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    for part in parts.values():
        part.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    trees = {p: levels([r[2] for r in parts[p]]) for p in names}
    top = levels([trees[p][-1][0] for p in names])
    out = []
    for n, p in enumerate(names):
        for i, (_, key, leaf, now) in enumerate(parts[p]):
            beside = ""
            for tree, at in ((trees[p], i), (top, n)):
                for level in tree[:-1]:
                    run = level[at // 8 * 8 : at // 8 * 8 + 8]
                    left, right = run[: at % 8], run[at % 8 + 1 :]
                    beside += "".join(left + right)
                    now = digest("".join([*left, now, *right]))
                    at //= 8
            out.append((p, key, leaf, trees[p][-1][0], top[-1][0], digest(beside), now, now == top[-1][0]))
    return out


@pytest.mark.parametrize("height", range(1, 6))
def test_every_node_has_its_own_slot(height):
    places = np.concatenate([manifest.slots(height, level, np.arange(8**level)) for level in range(height)])
    assert sorted(places) == list(range(len(places)))


def test_lower_subtrees_are_stored_whole():
    # Five levels of nodes: two above, then the 64 subtrees of three levels one after the other.
    first, last = manifest.slots(5, 2, np.arange(64)), manifest.slots(5, 4, np.arange(4096))
    assert first[0] == 9 and set(np.diff(first)) == {73}
    assert all(first[i // 64] < at < first[i // 64] + 73 for i, at in enumerate(last))


@pytest.mark.parametrize("levels_in_block", [4, 1])
def test_proofs_equal_whole_trees(spark, monkeypatch, levels_in_block):
    # With one level in a block, the small parts below already take several layers of blocks.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels_in_block)
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 8**levels_in_block)
    rng = random.Random(1)
    sizes = {None: 1, "": 9, "a": 8, "é": 65, "b": 300, **{f"p{i}": 2 for i in range(20)}}
    rows = [(part, rng.choice([k, k, None]), digest(f"{part}{k}")) for part, n in sizes.items() for k in range(n)]
    rows += [("b", 5, digest("again"))] * 3  # repeated rows
    rows = [(*r, digest("changed") if i % 7 == 0 else r[2]) for i, r in enumerate(rows)]
    leaves = spark.createDataFrame(rows, "part string, key long, digest string, shown string")
    columns = ["part", "key", "digest", "subroot", "root", "proof", "folded", "verified"]
    got = [tuple(r) for r in manifest.audit(leaves).select(columns).collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)


def test_one_row_and_no_rows(spark):
    leaves = spark.createDataFrame([(None, None, digest("x"), digest("x"))], "part string, key long, digest string, shown string")
    row = manifest.audit(leaves).first()
    assert row.root == row.subroot == row.folded == digest("x") and row.verified and row.proof == digest("")
    assert manifest.audit(leaves.limit(0)).count() == 0


def test_digests_tell_nulls_and_borders_apart(spark):
    rows = [(None, "ab"), ("", "ab"), ("a", "b"), ("ab", ""), ("ab", None), ("-", "ab"), ("é", "")]
    frame = spark.createDataFrame(rows, "x string, y string")
    got = [r[0] for r in frame.select(manifest.leaf_digest(F.col("x"), F.col("y"))).collect()]
    part = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert got == [digest(part(x) + part(y)) for x, y in rows] and len(set(got)) == len(rows)
