"""Profiles of the combined tables against pandas on the same rows."""

import math

import pandas as pd
import pytest

from mgtables.functions.lineage import RANK_COLUMNS
from mgtables.plans import combine, profiles


@pytest.fixture(scope="module")
def taxa(spark, medium_dir):
    tables = [combine.combined_table(spark, medium_dir, k).toPandas().assign(kind=k) for k in ("LSU", "SSU")]
    rows = pd.concat(tables)
    rows["abundance"] = rows.abundance.astype(float).fillna(0)
    rows[list(RANK_COLUMNS)] = rows[list(RANK_COLUMNS)].fillna("")
    return rows


def test_taxon_profiles(spark, medium_dir, taxa):
    got = {(r.kind, r.ref_code, r["rank"], r.lineage): (r.abundance, r.share) for r in profiles.taxon_profiles(spark, medium_dir).collect()}
    totals, want = taxa.groupby(["kind", "ref_code"]).abundance.sum(), {}
    for i, rank in enumerate(RANK_COLUMNS):
        named = taxa[taxa[rank] != ""]
        lineage = named[list(RANK_COLUMNS[: i + 1])].agg(";".join, axis=1)
        for (kind, code, line), n in named.groupby([named.kind, named.ref_code, lineage]).abundance.sum().items():
            want[kind, code, rank, line] = (n, n / totals[kind, code] if totals[kind, code] else None)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_sample_diversity(spark, medium_dir, taxa):
    got = {(r.kind, r.ref_code): r for r in profiles.sample_diversity(spark, medium_dir).collect()}
    sums = taxa.groupby(["kind", "ref_code", *RANK_COLUMNS]).abundance.sum()
    sums = sums[sums > 0]
    groups = dict(list(sums.groupby(level=[0, 1])))
    assert got.keys() == groups.keys()
    for key, x in groups.items():
        p = x / x.sum()
        shannon = -sum(v * math.log(v) for v in p)
        assert (got[key].n_taxa, got[key].shannon) == (len(x), pytest.approx(shannon, abs=1e-9))
        assert got[key].evenness == (pytest.approx(shannon / math.log(len(x))) if len(x) > 1 else None)


def test_contaminants_and_functions_keep_their_bounds(spark, medium_dir):
    blanks = profiles.blank_contaminants(spark, medium_dir).toPandas()
    assert len(blanks) and (blanks.n_blanks > 0).all() and blanks.blank_share.between(0, 1).all() and blanks.sample_share.between(0, 1).all()
    found = profiles.function_prevalence(spark, medium_dir).toPandas()
    assert found.groupby(["kind", "sample_type"]).mean_share.sum().map(lambda s: s == pytest.approx(1)).all()
    assert found.prevalence.between(0, 1).all() and not found.duplicated(["kind", "feature", "sample_type"]).any()


def test_contaminants_equal_a_plain_count(spark, medium_dir, taxa, tmp_path):
    # The same tables with blanks as the only deliverable samples give the blanks' rows.
    for name in ("run_info", "tree_files", "taxonomy_lines"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_dir}/{name}.parquet")
    tracker = pd.read_parquet(f"{medium_dir}/tracker.parquet")
    tracker["sample_type"] = tracker.sample_type.map({"blank": "filters"})
    tracker.to_parquet(tmp_path / "tracker.parquet")
    blanks = pd.concat([combine.combined_table(spark, str(tmp_path), k).toPandas().assign(kind=k) for k in ("LSU", "SSU")])
    blanks["abundance"] = blanks.abundance.astype(float).fillna(0)

    def holders(rows):
        lineage = rows[list(RANK_COLUMNS)].fillna("").agg(";".join, axis=1) if len(rows) else pd.Series(dtype=str)
        sums = rows.abundance.groupby([rows.kind, lineage.rename("lineage"), rows.ref_code]).sum()
        found = {}
        for kind, line, code in sums[sums > 0].index:
            found.setdefault((kind, line), set()).add(code)
            found.setdefault(kind, set()).add(code)
        return found

    b, s = holders(blanks), holders(taxa)
    share = lambda found, key: len(found.get(key, ())) / max(len(found.get(key[0], ())), 1)
    want = {key: (len(b[key]), len(s.get(key, ())), share(b, key), share(s, key)) for key in b if isinstance(key, tuple)}
    got = {(r.kind, r.lineage): tuple(r)[2:] for r in profiles.blank_contaminants(spark, medium_dir).collect()}
    assert got and got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
