"""Results that must not depend on how large, deep or odd the input is."""

import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from mgtables.functions.lineage import lineage_is_valid, lineage_rank
from mgtables.operators import crates
from mgtables.operators.ranking import sequence


def test_positions_of_many_rows_are_exact(spark):
    # Rows wider than the counted columns, in an order unlike that of the positions.
    rows = spark.range(100_000, numPartitions=7).select(
        ((F.col("id") * 7919) % 100_000).alias("k"), F.repeat(F.lit("x"), 40).alias("wide"), F.md5(F.col("id").cast("string")).alias("other")
    )
    got = sequence(rows, ["k"], name="pos", partitions=9)
    assert got.where("pos <> k + 1").count() == 0 and got.count() == 100_000


def test_lineages_of_any_length(spark):
    long = "a" * 100_000
    texts = [f"sk__{long};s__{long}_b", f"sk__{long}__b", ";".join(["k__x"] * 20_000), "s___a_", "s__a__b", "s__a_;k__", "", "Root"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(lineage_is_valid("t").alias("v"), lineage_rank("t", "sk").alias("r")).collect()
    assert [r.v for r in got] == [True, False, True, True, False, True, False, False]
    assert got[0].r == long


@pytest.mark.parametrize("name", ["a$1", 'a"b', "a\\b", "a]b", "a}b", "${x}"])
def test_crate_json_holds_any_name(spark, name):
    root = json.dumps({"@id": "./", "hasPart": [{"@id": "old]"}], "license": "x"})
    frame = spark.createDataFrame([(root, [name], name)], "json string, parts array<string>, link string")
    with_parts, linked = frame.select(
        crates._with_parts(F.col("json"), F.col("parts")), crates.set_string_fields(F.lit('{"@id": "f"}'), {"downloadUrl": F.col("link")})
    ).first()
    assert json.loads(with_parts) == {"@id": "./", "hasPart": [{"@id": name}], "license": "x"}
    assert json.loads(linked) == {"@id": "f", "downloadUrl": name}


def test_root_node_names_its_creator(spark):
    rendered = spark.createDataFrame([("R", 0, "./", '{"@id": "./"}')], "run_id string, node_pos int, node_id string, json string")
    person = spark.createDataFrame([("R", "#A", "person", None, -1, "", '{"@id": "#A"}')], "run_id string, node_id string, kind string, anchor string, side int, ordinal string, json string")
    ordered = crates.order_nodes(rendered, person.unionByName(crates.creator_references(person))).collect()
    assert {r.node_id: json.loads(r.json) for r in ordered} == {"./": {"@id": "./", "creator": {"@id": "#A"}}, "#A": {"@id": "#A"}}
