"""JSON-LD crate documents, one per run, assembled as DataFrames.

A template graph (a list of JSON nodes) is rendered per run by filling ``{name}``
placeholders from the run's context. Generated nodes (RNA and sequence files, the
eggNOG summary, the creator) are placed at fixed anchors of the template, the
``hasPart`` lists of three folder nodes are rebuilt, and each run's nodes are
collected in order into one document. Nodes stay JSON text; every per-run list is
sorted, so documents do not depend on partitioning.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialise

PLACEHOLDER = r"\{[A-Za-z_][A-Za-z0-9_]*\}"
ROOT_ID = "./"
FUNCTIONAL_ID = "./functional-annotation/"
SEQUENCE_CATEGORISATION_ID = "./sequence-categorisation/"
CONFIG_ID = "./config.yml"
PERSON_POSITION = 5
# Placeholder that the template's workflow version node must carry in its @id.
VERSION_PLACEHOLDER = "{workflow_version}"
RNA_MEDIA_TYPE = "application/gzip"
TSV_MEDIA_TYPE = "text/tab-separated-values"
# Human-readable labels of the sequence-file classes.
SEQUENCE_LABELS = {
    "forward_reads": "Quality-controlled forward reads",
    "forward_qc": "Quality report of the forward reads",
    "reverse_reads": "Quality-controlled reverse reads",
    "reverse_qc": "Quality report of the reverse reads",
    "cds_protein": "Predicted coding sequences (protein)",
    "cds_nucleotide": "Predicted coding sequences (nucleotide)",
    "cmsearch": "Non-coding RNA search hits",
    "merged_reads": "Merged reads",
    "motus": "Marker-gene taxonomic profile",
    "merged_qc": "Quality report of the merged reads",
    "unfiltered_reads": "Merged reads before filtering",
}


def template_nodes(template: str | Mapping) -> tuple[str, list[tuple[int, str]]]:
    """The template's ``@context`` as JSON text, and its nodes as ``(position, JSON text)``.

    The template is a small user-supplied document, not data: it is parsed once on
    the driver and shipped to the tasks inside the plan.
    """
    doc = json.loads(template) if isinstance(template, str) else dict(template)
    graph = doc.get("@graph") or []
    if not any(VERSION_PLACEHOLDER in str(n.get("@id", "")) for n in graph):
        raise ValueError(f"the crate template has no workflow version node (an @id holding {VERSION_PLACEHOLDER})")
    nodes = [(i, json.dumps(n, ensure_ascii=False)) for i, n in enumerate(graph)]
    return json.dumps(doc.get("@context")), nodes


def json_escaped(c: F.Column) -> F.Column:
    """Text made safe to stand inside a JSON string literal."""
    quoted = F.to_json(F.array(c))
    return F.when(c.isNotNull(), quoted.substr(F.lit(3), F.length(quoted) - 4))


def context_map(runs: DataFrame, fields: Sequence[str]) -> F.Column:
    """Map from placeholder name to JSON-escaped value, for the non-null fields."""
    entries = F.map_from_arrays(
        F.array(*[F.lit(f) for f in fields]), F.array(*[json_escaped(F.col(f).cast("string")) for f in fields])
    )
    return F.map_filter(entries, lambda k, v: v.isNotNull())


def render_template(runs: DataFrame, nodes: Sequence[tuple[int, str]], fields: Sequence[str]) -> DataFrame:
    """Every template node rendered for every run, with leftover placeholders listed.

    The template is a handful of nodes, so it is attached to each run as a literal
    array column rather than joined.
    """
    literal = F.array(*[F.struct(F.lit(pos).alias("node_pos"), F.lit(text).alias("t")) for pos, text in nodes])
    ctx = context_map(runs, fields)
    exploded = runs.select("run_id", ctx.alias("_ctx"), F.explode(literal).alias("_n"))
    rendered = F.aggregate(
        F.map_entries("_ctx"), F.col("_n.t"), lambda acc, e: F.replace(acc, F.concat(F.lit("{"), e["key"], F.lit("}")), e["value"])
    )
    out = exploded.select("run_id", F.col("_n.node_pos").alias("node_pos"), rendered.alias("json"))
    return out.select(
        "run_id",
        "node_pos",
        F.get_json_object("json", "$['@id']").alias("node_id"),
        "json",
        F.array_distinct(F.regexp_extract_all("json", F.lit(f"({PLACEHOLDER})"), 1)).alias("leftover"),
    )


def _file_node(node_id: F.Column, name: F.Column, media: F.Column, description: F.Column | None = None) -> F.Column:
    fields = [node_id.alias("@id"), F.lit("File").alias("@type"), name.alias("name")]
    if description is not None:
        fields.append(description.alias("description"))
    fields += [media.alias("encodingFormat"), F.lit("").alias("downloadUrl")]
    return F.to_json(F.struct(*fields))


def rna_nodes(rna: DataFrame) -> DataFrame:
    """File nodes of predicted-RNA files, anchored right after the sequence-categorisation folder."""
    node_id = F.concat(F.lit(SEQUENCE_CATEGORISATION_ID), F.col("name"))
    label = F.when(F.col("rfam_accession").isNull(), F.concat(F.col("rna_type"), F.lit(" RNA sequences"))).otherwise(
        F.concat(F.col("rna_type"), F.lit(" RNA sequences (Rfam "), F.col("rfam_accession"), F.lit(")"))
    )
    return rna.select(
        "run_id", node_id.alias("node_id"), F.lit("rna").alias("kind"),
        F.lit(SEQUENCE_CATEGORISATION_ID).alias("anchor"), F.lit(1).alias("side"), F.col("name").alias("ordinal"),
        _file_node(node_id, F.col("name"), F.lit(RNA_MEDIA_TYPE), label).alias("json"),
    )


def sequence_nodes(classified: DataFrame) -> DataFrame:
    """File nodes of classified sequence files, anchored after ``./config.yml`` in reverse name order."""
    labels = F.create_map(*[x for k, v in SEQUENCE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    node_id = F.concat(F.lit("./"), F.col("name"))
    good = classified.where(F.col("class").isNotNull())
    return good.select(
        "run_id", node_id.alias("node_id"), F.lit("sequence").alias("kind"),
        F.lit(CONFIG_ID).alias("anchor"), F.lit(1).alias("side"),
        F.col("name").alias("ordinal"),
        _file_node(node_id, F.col("name"), F.col("media_type"), F.element_at(labels, F.col("class"))).alias("json"),
    )


def eggnog_nodes(checked: DataFrame) -> DataFrame:
    """File node of the eggNOG summary where present, anchored before the sequence-categorisation folder."""
    present = checked.where(F.col("rel_path").endswith(".merged.emapper.summary.eggnog") & (F.col("status") == "present"))
    name = F.substring_index("rel_path", "/", -1)
    node_id = F.concat(F.lit(FUNCTIONAL_ID), name)
    return present.select(
        "run_id", node_id.alias("node_id"), F.lit("eggnog").alias("kind"),
        F.lit(SEQUENCE_CATEGORISATION_ID).alias("anchor"), F.lit(-1).alias("side"), name.alias("ordinal"),
        _file_node(node_id, name, F.lit(TSV_MEDIA_TYPE), F.lit("eggNOG orthology summary")).alias("json"),
    )


def person_nodes(provenance: DataFrame, creators: DataFrame) -> DataFrame:
    """The creator's Person node per run, placed at a fixed position of the graph.

    ``creators`` decodes a creator code to ``name`` and ``identifier``.
    """
    known = provenance.where(F.col("status").isin("ok", "default")).join(
        creators.withColumnRenamed("code", "creator"), "creator", "inner"
    )
    node_id = F.concat(F.lit("#"), F.col("creator"))
    node = F.to_json(F.struct(node_id.alias("@id"), F.lit("Person").alias("@type"), F.col("name").alias("name"),
                              F.col("identifier").alias("identifier")))
    return known.select(
        "run_id", node_id.alias("node_id"), F.lit("person").alias("kind"),
        F.lit(None).cast("string").alias("anchor"), F.lit(-1).alias("side"), F.lit("").alias("ordinal"), node.alias("json"),
    )


def creator_references(persons: DataFrame) -> DataFrame:
    """What the root node's ``creator`` holds in each run: a reference to the Person node."""
    return persons.select(
        "run_id", F.lit(ROOT_ID).alias("node_id"), F.lit("creator").alias("kind"), "anchor", "side", "ordinal",
        F.to_json(F.struct(F.col("node_id").alias("@id"))).alias("json"),
    )


def graph_nodes(rna: DataFrame, classified: DataFrame, checked: DataFrame, provenance: DataFrame, creators: DataFrame) -> DataFrame:
    """All generated nodes and creator references: ``run_id, node_id, kind, anchor, side, ordinal, json``."""
    persons = person_nodes(provenance, creators)
    return (
        rna_nodes(rna)
        .unionByName(sequence_nodes(classified))
        .unionByName(eggnog_nodes(checked))
        .unionByName(persons)
        .unionByName(creator_references(persons))
    )


def order_nodes(rendered: DataFrame, generated: DataFrame) -> DataFrame:
    """Template and generated nodes of each run with a total ``sort_key``.

    Template nodes keep their position. A generated node sorts just before or after
    its anchor node (by ``side``); several nodes at one anchor follow name order,
    except sequence files, which follow reverse name order. The person node sits at
    a fixed position, and the root node names it as ``creator``. Anchors are looked up
    per run with an equi-join.
    """
    references = generated.where(F.col("kind") == "creator").select("run_id", "node_id", F.col("json").alias("_creator"))
    generated = generated.where(F.col("kind") != "creator")
    anchors = rendered.select("run_id", F.col("node_id").alias("anchor"), F.col("node_pos").alias("_apos"))
    documented = rendered.where(F.col("node_pos") == 0).select("run_id")
    placed = generated.join(documented, "run_id", "inner").join(anchors, ["run_id", "anchor"], "left")
    pos = F.when(F.col("kind") == "person", F.lit(PERSON_POSITION)).otherwise(F.col("_apos"))
    rank = F.when(F.col("kind") == "sequence", F.lit(-1)).otherwise(F.lit(1))
    gen = placed.where(pos.isNotNull()).select(
        "run_id", "node_id", "kind", "json",
        F.struct(pos.alias("pos"), F.col("side").alias("side"), rank.alias("dir"),
                 F.when(rank < 0, F.lit("")).otherwise(F.col("ordinal")).alias("asc"),
                 F.when(rank < 0, F.col("ordinal")).otherwise(F.lit("")).alias("desc")).alias("sort_key"),
    )
    credited = F.when(F.col("_creator").isNull(), F.col("json")).otherwise(set_members(F.col("json"), {"creator": F.col("_creator")}))
    tmpl = rendered.join(references, ["run_id", "node_id"], "left").select(
        "run_id", "node_id", F.lit("template").alias("kind"), credited.alias("json"),
        F.struct(F.col("node_pos").alias("pos"), F.lit(0).alias("side"), F.lit(1).alias("dir"),
                 F.lit("").alias("asc"), F.lit("").alias("desc")).alias("sort_key"),
    )
    return tmpl.unionByName(gen)


def collect_parts(generated: DataFrame, rendered: DataFrame) -> DataFrame:
    """``hasPart`` id lists of the root, functional-annotation and sequence-categorisation nodes.

    The sequence-categorisation list is replaced by the RNA files; the root list is
    extended with the sequence files, the functional-annotation list with the eggNOG
    summary. Lists are sorted, without repeats.
    """
    parent = (
        F.when(F.col("kind") == "rna", F.lit(SEQUENCE_CATEGORISATION_ID))
        .when(F.col("kind") == "sequence", F.lit(ROOT_ID))
        .when(F.col("kind") == "eggnog", F.lit(FUNCTIONAL_ID))
    )
    new = generated.select("run_id", parent.alias("parent"), "node_id").where(F.col("parent").isNotNull())
    existing = rendered.where(F.col("node_id").isin(ROOT_ID, FUNCTIONAL_ID)).select(
        "run_id", F.col("node_id").alias("parent"),
        F.explode(part_ids(F.col("json"))).alias("node_id"),
    )
    parents = rendered.where(F.col("node_id").isin(ROOT_ID, FUNCTIONAL_ID, SEQUENCE_CATEGORISATION_ID)).select(
        "run_id", F.col("node_id").alias("parent")
    )
    parts = new.unionByName(existing).groupBy("run_id", "parent").agg(F.array_sort(F.collect_set("node_id")).alias("parts"))
    return parents.join(parts, ["run_id", "parent"], "left").select(
        "run_id", "parent", F.coalesce(F.col("parts"), F.array().cast("array<string>")).alias("parts")
    )


def _with_parts(json_text: F.Column, parts: F.Column) -> F.Column:
    """Node JSON with its ``hasPart`` replaced by ``parts`` (added when absent)."""
    return set_members(json_text, {"hasPart": F.to_json(F.transform(parts, lambda x: F.struct(x.alias("@id"))))})


def set_members(json_text: F.Column, members: dict[str, F.Column]) -> F.Column:
    """An object's JSON text with top-level ``members`` (JSON texts) set; a null one is taken out.

    The object is edited as a value, so members of the same name in nested objects keep theirs. Text that is no object stays
    as it is.
    """
    old = F.try_variant_get(F.try_parse_json(json_text), "$", "map<string,variant>")
    kept = F.map_filter(old, lambda name, _: ~name.isin(*members))
    new = F.map_from_arrays(F.array(*[F.lit(name) for name in members]), F.array(*[F.parse_json(value) for value in members.values()]))
    return F.coalesce(F.to_json(F.map_concat(kept, F.map_filter(new, lambda _, value: value.isNotNull()))), json_text)


def part_ids(json_text: F.Column) -> F.Column:
    """Ids that a node's own ``hasPart`` names, as a list of references, a single one, or plain ids."""
    node = F.try_parse_json(json_text)
    listed = F.coalesce(F.try_variant_get(node, "$.hasPart", "array<variant>"), F.array(F.try_variant_get(node, "$.hasPart", "variant")))
    ids = F.transform(listed, lambda part: F.coalesce(F.try_variant_get(part, "$['@id']", "string"), F.try_variant_get(part, "$", "string")))
    return F.filter(ids, lambda i: i.isNotNull())


def finished_nodes(ordered: DataFrame, parts: DataFrame) -> DataFrame:
    """The nodes of each run's graph as they stand in its document: ``run_id, node_id, sort_key, json``."""
    with_parts = ordered.join(parts.withColumnRenamed("parent", "node_id"), ["run_id", "node_id"], "left")
    node = F.when(F.col("parts").isNotNull() & (F.col("kind") == "template"), _with_parts(F.col("json"), F.col("parts"))).otherwise(
        F.col("json")
    )
    return with_parts.select("run_id", "node_id", "sort_key", node.alias("json"))


def crate_documents(ordered: DataFrame, parts: DataFrame, context_json: str) -> DataFrame:
    """One JSON-LD document per run: ``run_id, n_nodes, document, dangling_parts``.

    ``dangling_parts`` lists the ``hasPart`` ids (sorted) that name no node of the
    run's graph; a complete document has none.
    """
    nodes = finished_nodes(ordered, parts)
    per_run = nodes.groupBy("run_id").agg(F.collect_list(F.struct("sort_key", "json")).alias("_nodes"))
    graph = F.array_join(F.transform(F.array_sort("_nodes", _node_order), lambda x: x["json"]), ", ")
    doc = F.concat(F.lit('{"@context": '), F.lit(context_json), F.lit(', "@graph": ['), graph, F.lit("]}"))
    ids = ordered.select("run_id", "node_id")
    named = parts.select("run_id", F.explode("parts").alias("node_id"))
    dangling = named.join(ids, ["run_id", "node_id"], "left_anti").groupBy("run_id").agg(
        F.array_sort(F.collect_set("node_id")).alias("_dangling")
    )
    return per_run.join(dangling, "run_id", "left").select(
        "run_id", F.size("_nodes").alias("n_nodes"), doc.alias("document"),
        F.coalesce(F.col("_dangling"), F.array().cast("array<string>")).alias("dangling_parts"),
    )


def document_issues(documents: DataFrame, rendered: DataFrame) -> DataFrame:
    """Faults of the documents themselves as ``run_id, check, severity, detail``.

    A part that names no node of the graph, and a template placeholder that the run's
    context could not fill.
    """

    def issue(df: DataFrame, label: str, names: str) -> DataFrame:
        return df.where(F.size(names) > 0).select(
            "run_id", F.lit("document").alias("check"), F.lit("error").alias("severity"),
            F.concat(F.lit(label), F.array_join(names, ", ")).alias("detail"),
        )

    leftover = rendered.groupBy("run_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("leftover")))).alias("_names"))
    return issue(documents, "parts without a node: ", "dangling_parts").unionByName(
        issue(leftover, "placeholders left in the template: ", "_names")
    )


#: Follows ``hasPart`` in all runs at once, a row for each run and step: from the root on in ``reached``, while ``looped`` loses
#: every node that has no part or no parent left in it. Both settle after as many steps as parts are nested.
_WALK = """
WITH RECURSIVE walk MAX RECURSION LEVEL 100000 AS (
  SELECT run_id, parts, array(:root) AS reached, map_keys(parts) AS looped, true AS moved FROM {graphs}
  UNION ALL
  SELECT run_id, parts, more, fewer, size(more) > size(reached) OR size(fewer) < size(looped)
  FROM (
    SELECT *,
      array_distinct(concat(reached, flatten(transform(reached, n -> coalesce(parts[n], array()))))) AS more,
      filter(looped, n -> arrays_overlap(parts[n], looped) AND exists(looped, m -> array_contains(parts[m], n))) AS fewer
    FROM walk WHERE moved
  )
)
SELECT run_id, parts, reached, looped FROM walk WHERE NOT moved
"""


def graph_issues(nodes: DataFrame) -> DataFrame:
    """Faults of each run's graph along ``hasPart``: ``run_id, fault, node_id``.

    ``unreached``: a file or folder of the crate that is no part of the root, however deep. ``missing_node``: a part that names no
    node. ``cycle``: a node that is part of itself through others, or lies between two such rings. ``nodes`` has ``run_id,
    node_id, json``; a run without a root node reaches nothing.
    """
    spark = nodes.sparkSession
    # Runs, not nodes, are the rows of the walk; their number is no error.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    inside = ~F.col("node_id").rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    kind = F.try_variant_get(F.try_parse_json("json"), "$['@type']", "string")
    held = nodes.where(F.col("node_id").isNotNull()).select("run_id", "node_id", part_ids(F.col("json")).alias("parts"), (inside & kind.isin("File", "Dataset")).alias("data"))
    held = held.groupBy("run_id", "node_id").agg(F.array_distinct(F.flatten(F.collect_list("parts"))).alias("parts"), F.bool_or("data").alias("data"))
    entries = F.collect_list(F.struct("node_id", "parts"))
    graphs = held.groupBy("run_id").agg(F.map_from_entries(entries).alias("parts"), F.collect_list(F.when(F.col("data"), F.col("node_id"))).alias("data"))
    # Stored, as every step of the walk would otherwise start from the tables behind it.
    graphs = materialise(spark, graphs, "crate-graphs")
    walked = spark.sql(_WALK, {"root": ROOT_ID}, graphs=graphs.select("run_id", "parts")).join(graphs.select("run_id", "data"), "run_id")
    named = F.array_distinct(F.flatten(F.map_values("parts")))
    faults = {
        "unreached": F.array_except("data", F.when(F.map_contains_key("parts", ROOT_ID), F.col("reached")).otherwise(F.array().cast("array<string>"))),
        "missing_node": F.array_except(named, F.map_keys("parts")),
        "cycle": F.col("looped"),
    }
    found = F.explode(F.create_map(*[x for fault, ids in faults.items() for x in (F.lit(fault), ids)])).alias("fault", "ids")
    return walked.select("run_id", found).select("run_id", "fault", F.explode("ids").alias("node_id"))


def _node_order(a: F.Column, b: F.Column) -> F.Column:
    ka, kb = a["sort_key"], b["sort_key"]

    def cmp(x, y):
        return F.when(x < y, F.lit(-1)).when(x > y, F.lit(1)).otherwise(F.lit(0))

    return (
        F.when(ka["pos"] != kb["pos"], cmp(ka["pos"], kb["pos"]))
        .when(ka["side"] != kb["side"], cmp(ka["side"], kb["side"]))
        .when(ka["asc"] != kb["asc"], cmp(ka["asc"], kb["asc"]))
        .when(ka["desc"] != kb["desc"], cmp(kb["desc"], ka["desc"]))
        .otherwise(cmp(a["json"], b["json"]))
    )


def content_url(base: str, md5: F.Column) -> F.Column:
    """Content-addressed URL ``<base>/<first two hex digits>/<the rest>``."""
    return F.concat_ws("/", F.lit(base.rstrip("/")), md5.substr(1, 2), md5.substr(F.lit(3), F.lit(1 << 20)))


def is_crate_file(node_id: str, json_text: str) -> F.Column:
    """Whether a node describes a file inside the crate (one named by a URL lies elsewhere)."""
    is_file = (F.get_json_object(json_text, "$['@type']") == "File") & ~F.col(node_id).rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    return F.coalesce(is_file, F.lit(False))


def attach_download_links(nodes: DataFrame, checksums: DataFrame, base: str) -> DataFrame:
    """Set ``downloadUrl`` and ``contentSize`` on File nodes from content checksums.

    ``nodes`` has ``run_id, node_id, json``; ``checksums`` has ``run_id, node_id,
    md5, size``, joined on the full node id (never the bare file name, which two
    ``krona.html`` files share). ``missing_checksum`` flags File nodes without one.
    Files named by a URL lie outside the crate and keep the links they have.
    """
    joined = nodes.join(checksums, ["run_id", "node_id"], "left")
    is_file = is_crate_file("node_id", "json")
    url = content_url(base, F.col("md5"))
    patched = set_string_fields(F.col("json"), {"downloadUrl": url, "contentSize": F.col("size").cast("string")})
    has_sum = F.col("md5").isNotNull()
    return joined.select(
        "run_id", "node_id",
        F.when(is_file & has_sum, patched).otherwise(F.col("json")).alias("json"),
        (is_file & ~has_sum).alias("missing_checksum"),
    )


def set_string_fields(json_text: F.Column, fields: dict[str, F.Column]) -> F.Column:
    """A JSON object's text with string ``fields`` set; a null one is taken out."""
    return set_members(json_text, {name: F.when(value.isNotNull(), json_escaped_string(value)) for name, value in fields.items()})


def json_escaped_string(c: F.Column) -> F.Column:
    """A JSON string literal (with quotes) of ``c``."""
    quoted = F.to_json(F.array(c))
    return quoted.substr(F.lit(2), F.length(quoted) - 2)
