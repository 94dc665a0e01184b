"""Comparisons between samples against plain versions over the same values."""

import math
import random
from collections import defaultdict

import pytest

from mgtables import FUNCTIONAL_KINDS
from mgtables.functions.lineage import RANK_COLUMNS
from mgtables.operators.statistics import adjusted, rank_sum_test
from mgtables.plans import combine, communities, profiles


def test_every_pair_of_samples_is_compared(spark):
    rng = random.Random(4)
    counts = {(k, f"S{i}"): {f"t{t}": rng.randint(1, 9) for t in rng.sample(range(30), rng.randint(1, 12))} for k in ("LSU", "SSU") for i in range(17)}
    counts["LSU", "alone"] = {"other": 3}
    counts["LSU", "twice"] = {t: 2 * n for t, n in counts["LSU", "S0"].items()}
    rows = [(*sample, taxon, float(n)) for sample, taxa in counts.items() for taxon, n in taxa.items()]
    taxa = spark.createDataFrame(rows, "kind string, ref_code string, lineage string, abundance double")
    want = {}
    for (kind, a), x in counts.items():
        for (other, b), y in counts.items():
            if kind == other and a < b:
                both = x.keys() & y.keys()
                want[kind, a, b] = (sum(min(x[t] / sum(x.values()), y[t] / sum(y.values())) for t in both), len(both))
    for block in (4, 64):
        got = communities.compare_samples(taxa, block).collect()
        assert len(got) == len(want)
        assert all((r.similarity, r.n_shared) == pytest.approx(want[r.kind, r.ref_code_a, r.ref_code_b]) for r in got)
    assert want["LSU", "S0", "twice"][0] == pytest.approx(1)
    assert communities.compare_samples(taxa.limit(0)).count() == 0


def plain_rank_sum(x, y):
    wins = sum((a > b) + (a == b) / 2 for a in x for b in y)
    both, n = x + y, len(x) + len(y)
    ties = sum(both.count(v) ** 3 - both.count(v) for v in set(both))
    variance = len(x) * len(y) / 12 * (n + 1 - ties / (n * (n - 1)))
    z = abs(wins - len(x) * len(y) / 2) / math.sqrt(variance) if len(set(both)) > 1 else 0
    return wins / len(x) / len(y), math.erfc(z / math.sqrt(2))


def test_rank_sums_and_adjusted_chances(spark):
    rng = random.Random(8)
    sizes, values = {"a": (7, 5), "b": (1, 1), "c": (3, 0)}, {}
    for kind, (n, m) in sizes.items():
        for f in range(25):
            values[kind, f"f{f}"] = [[rng.choice([0, 0, 0.1, 0.2, 0.5]) for _ in range(k)] for k in (n, m)]
    values["a", "equal"] = [[0.5] * 7, [0.5] * 5]
    rows = [(k, f, v, x.count(v), y.count(v)) for (k, f), (x, y) in values.items() for v in {*x, *y} if v]
    given = spark.createDataFrame(rows, "kind string, feature string, value double, first long, second long")
    counted = spark.createDataFrame([(k, *n) for k, n in sizes.items() if all(n)], "kind string, n_first long, n_second long")
    got = {(r.kind, r.feature): r for r in adjusted(rank_sum_test(given, ["kind", "feature"], counted, "kind"), "kind").collect()}
    want = {key: plain_rank_sum(*v) for key, v in values.items() if key[0] != "c" and any(map(any, v))}
    assert got.keys() == want.keys()
    assert all((got[k].first_higher, got[k].p_value) == pytest.approx(want[k]) for k in want)
    for kind in ("a", "b"):
        chances = sorted((p, k) for k, (_, p) in want.items() if k[0] == kind)
        least = 1
        for rank in range(len(chances), 0, -1):
            p, key = chances[rank - 1]
            least = min(least, p * len(chances) / rank)
            assert got[key].q_value == pytest.approx(least)


def test_function_tables_give_shares_and_prevalence(spark, medium_dir):
    types = defaultdict(set)
    for r in combine.deliverable_samples(spark, medium_dir).collect():
        types[r.ref_code].add(r.sample_type)
    want, tested = {}, set()
    for kind in FUNCTIONAL_KINDS:
        sums = defaultdict(lambda: defaultdict(float))
        for r in combine.combined_table(spark, medium_dir, kind).collect():
            sums[r.ref_code][r[profiles.FEATURES[kind][0]]] += float(r.abundance or 0)
        for sample_type in ("filters", "sediment"):
            counted = [s for code, s in sums.items() if sample_type in types[code] and sum(s.values()) > 0]
            for feature in {f for s in counted for f, n in s.items() if n > 0}:
                shares = [s[feature] / sum(s.values()) for s in counted if s.get(feature, 0) > 0]
                want[kind, feature, sample_type] = (len(shares), len(shares) / len(counted), sum(shares) / len(counted))
                tested.add((kind, feature))
    got = {(r.kind, r.feature, r.sample_type): (r.n_samples, r.prevalence, r.mean_share) for r in profiles.function_prevalence(spark, medium_dir).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert {(r.kind, r.feature) for r in profiles.habitat_functions(spark, medium_dir).collect()} == tested


def test_richness_is_near_the_exact_number(spark, medium_dir):
    exact = defaultdict(set)
    for kind in ("LSU", "SSU", *FUNCTIONAL_KINDS):
        for r in combine.combined_table(spark, medium_dir, kind).where("abundance > 0").collect():
            feature = r[profiles.FEATURES[kind][0]] if kind in FUNCTIONAL_KINDS else tuple(r[c] or "" for c in RANK_COLUMNS)
            exact[kind, r.ref_code].add(feature)
    places = defaultdict(set)
    for r in combine.sample_keys(spark, medium_dir).collect():
        places["all", "all"].add(r.ref_code)
        if r.source_mat_id.count("_") > 1:
            places["station", r.source_mat_id.split("_")[1]].add(r.ref_code)
    for r in combine.deliverable_samples(spark, medium_dir).collect():
        places["sample_type", r.sample_type].add(r.ref_code)
    want = {}
    for kind in {k for k, _ in exact}:
        for place, codes in places.items():
            found = [exact[kind, c] for c in codes if (kind, c) in exact]
            if found:
                want[(kind, *place)] = (len(found), len(set.union(*found)))
    got = {(r.kind, r.group_type, r.group_name): r for r in communities.regional_richness(spark, medium_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k].n_samples == n and got[k].n_features == pytest.approx(m, rel=0.05) for k, (n, m) in want.items())
