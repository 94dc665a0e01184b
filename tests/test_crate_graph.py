"""Crate graphs: edits of members leave nested ones alone; unreached nodes, missing nodes and cycles are found."""

import json
import random

from pyspark.sql import functions as F

from mgtables.operators import crates


def test_nested_members_survive(spark):
    # A made-up node whose nested objects have members of the same names.
    nested = {"@id": "x", "creator": {"@id": "y", "creator": [1, {"hasPart": None}]}, "hasPart": [{"@id": "z"}], "downloadUrl": "u"}
    node = {"@id": "./", "about": nested, "creator": [nested], "hasPart": {"@id": "a", "hasPart": [nested]}, "n": 1.25, "empty": None}
    frame = spark.createDataFrame([(json.dumps(node), ["b"], "link", '{"@id": "p"}'), ("[1]", ["b"], "link", "1"), ("{}", [], None, None)], "json string, parts array<string>, url string, creator string")
    got = frame.select(
        crates._with_parts(F.col("json"), F.col("parts")).alias("p"), crates.set_string_fields(F.col("json"), {"downloadUrl": F.col("url")}).alias("u"),
        crates.set_members(F.col("json"), {"creator": F.col("creator")}).alias("c"), crates.part_ids(F.col("json")).alias("ids"),
    ).collect()
    assert json.loads(got[0].p) == {**node, "hasPart": [{"@id": "b"}]}
    assert json.loads(got[0].u) == {**node, "downloadUrl": "link"}
    assert json.loads(got[0].c) == {**node, "creator": {"@id": "p"}}
    assert got[0].ids == ["a"]
    assert (got[1].p, got[1].u, got[1].c, got[1].ids) == ("[1]", "[1]", "[1]", [])
    assert (json.loads(got[2].p), json.loads(got[2].u), json.loads(got[2].c)) == ({"hasPart": []}, {}, {})


def plain_issues(nodes):
    """Faults of one graph {id: (type, parts)}, by walking from every node."""

    def below(start):
        seen, todo = set(), list(nodes.get(start, ("", []))[1])
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                todo += nodes.get(node, ("", []))[1]
        return seen

    reached = {"./"} | below("./") if "./" in nodes else set()
    rings = {n for n in nodes if n in below(n)}
    between = {n for n in nodes if rings & below(n) and any(n in below(r) for r in rings)}
    return (
        {("unreached", n) for n, (kind, _) in nodes.items() if kind in ("File", "Dataset") and "://" not in n and n not in reached}
        | {("missing_node", p) for _, parts in nodes.values() for p in parts if p not in nodes}
        | {("cycle", n) for n in rings | between}
    )


def test_issues_equal_plain_walks(spark):
    rng = random.Random(2)
    graphs = {"deep": {"./": ("Dataset", ["0"]), **{str(i): ("File", [str(i + 1)]) for i in range(150)}}, "rootless": {"a": ("File", [])}}
    for run in range(40):
        ids = ["./", *"abcdefghij", "http://far"]
        graphs[f"r{run}"] = {i: (rng.choice(["File", "Dataset", "Person"]), rng.sample([*ids, "gone"], rng.choice([0, 0, 1, 1, 2]))) for i in ids[: rng.randint(1, 12)]}
    rows = [(run, i, json.dumps({"@id": i, "@type": kind, "hasPart": [{"@id": p} for p in parts]})) for run, nodes in graphs.items() for i, (kind, parts) in nodes.items()]
    got = crates.graph_issues(spark.createDataFrame(rows, "run_id string, node_id string, json string")).collect()
    assert {(r.run_id, r.fault, r.node_id) for r in got} == {(run, *issue) for run, nodes in graphs.items() for issue in plain_issues(nodes)}
    assert len(got) == len(set(got))
