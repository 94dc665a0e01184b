"""Reading per-sample summary files into the seven combined tables.

Summary files arrive as line tables ``(line_id, path, line_no, text)``. Taxonomy
files (LSU, SSU) are tab-separated: line 1 is a comment, line 2 a header that binds
columns by name, then one OTU per line. Functional summaries (go, go_slim, ips, ko,
pfam) are headerless CSV with every field in double quotes.

The chosen files of a kind (one per sample, see ``inventory``) are a small lookup
table: it is broadcast to the scan of the lines, so abundance rows are never
shuffled. Lines that cannot become a row go to a quarantine with their path and
line number instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import RANK_COLUMNS, lineage_columns, lineage_is_valid
from ..functions.records import csv_fields, csv_is_wellformed, csv_raw_fields, decimal_number, tsv_fields, whole_number
from .joins import bounded_broadcast, spread_thin_scan

HEADER_LINE = 2
TAXID_FIELD = "taxid"
LINEAGE_FIELD = "taxonomy"

TAXONOMY_COLUMNS = ("ref_code", "ncbi_tax_id", "abundance") + RANK_COLUMNS

# Field order of each functional summary and the output column names, by kind.
FUNCTIONAL_LAYOUTS = {
    "go": (("id", "name", "aspect", "count"), ("id", "name", "aspect")),
    "go_slim": (("id", "name", "aspect", "count"), ("id", "name", "aspect")),
    "ips": (("count", "accession", "description"), ("accession", "description")),
    "ko": (("count", "entry", "name"), ("entry", "name")),
    "pfam": (("count", "entry", "name"), ("entry", "name")),
}


def functional_columns(kind: str) -> tuple[str, ...]:
    return ("ref_code",) + FUNCTIONAL_LAYOUTS[kind][1] + ("abundance",)


def taxonomy_kind_of_path(path) -> F.Column:
    """``LSU`` or ``SSU`` from the ``.merged_<kind>.`` part of a file name."""
    k = F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"\.merged_(LSU|SSU)\.[^/]*$", 1)
    return F.when(k != "", k)


def summary_kind_of_path(path) -> F.Column:
    """Kind of a functional summary: the file name part after ``.merged.summary.``."""
    k = F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"\.merged\.summary\.([^/]*)$", 1)
    return F.when(k != "", k)


def chosen_files(resolution: DataFrame, kind: str) -> DataFrame:
    """The files chosen for ``kind``: ``path`` (root + '/' + rel_path), ``ref_code``, ``sample_ord``, ``kind``."""
    return resolution.where(F.col("found") & (F.col("kind") == kind)).select(
        F.concat(F.col("root"), F.lit("/"), F.col("rel_path")).alias("path"), "ref_code", "sample_ord", "kind"
    )


# ---------------------------------------------------------------- taxonomy ---


def header_binding(header_text: F.Column, kind: F.Column) -> list[F.Column]:
    """Positions (1-based) of abundance, lineage and taxon id in a header, null when absent."""
    fields = tsv_fields(header_text)

    def pos(name):
        p = F.array_position(fields, name).cast("int")
        return F.when(p > 0, p)

    return [
        F.size(fields).cast("int").alias("n_header_fields"),
        pos(F.concat(kind, F.lit("_rRNA"))).alias("abundance_pos"),
        pos(F.lit(LINEAGE_FIELD)).alias("taxonomy_pos"),
        pos(F.lit(TAXID_FIELD)).alias("taxid_pos"),
    ]


def taxonomy_file_headers(taxonomy_lines: DataFrame) -> DataFrame:
    """One row per taxonomy file: header binding and number of data lines.

    A single aggregation over the lines, combined map-side per file.
    """
    per_file = taxonomy_lines.groupBy("path").agg(
        F.max(F.when(F.col("line_no") == HEADER_LINE, F.col("text"))).alias("_header"),
        F.count_if((F.col("line_no") > HEADER_LINE) & (F.col("text") != "")).alias("n_data_lines"),
    )
    kind = taxonomy_kind_of_path("path")
    bound = per_file.select("path", kind.alias("kind"), "_header", "n_data_lines", *header_binding(F.col("_header"), kind))
    return bound.select(
        "path",
        "kind",
        F.col("_header").isNotNull().alias("has_header"),
        "abundance_pos",
        "taxonomy_pos",
        "taxid_pos",
        "n_data_lines",
    )


def _headers_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Header binding of the given files from their line 2."""
    header_lines = lines.where(F.col("line_no") == HEADER_LINE).select("path", F.col("text").alias("_header"))
    kind = taxonomy_kind_of_path("path")
    with_header = files.join(header_lines, "path", "left")
    return with_header.select("*", *header_binding(F.col("_header"), kind)).drop("_header")


def _parse_taxonomy(data: DataFrame) -> DataFrame:
    """Parse data lines already carrying their file's header binding."""
    fields = tsv_fields("text")

    def field(pos_col):
        return F.when(F.col(pos_col).isNotNull(), F.try_element_at(fields, F.col(pos_col)))

    parsed = data.select(
        "*",
        F.size(fields).alias("_n"),
        field("abundance_pos").alias("_abundance"),
        field("taxonomy_pos").alias("_lineage"),
        field("taxid_pos").alias("_taxid"),
    )
    valid_lineage = F.coalesce(lineage_is_valid("_lineage"), F.col("_lineage").isNull())
    abundance = decimal_number("_abundance")
    taxid = whole_number("_taxid")
    bad_number = (F.col("_abundance").isNotNull() & abundance.isNull()) | (F.col("_taxid").isNotNull() & taxid.isNull())
    reason = (
        F.when(F.col("n_header_fields").isNull() | (F.col("_n") != F.col("n_header_fields")), F.lit("field_count"))
        .when(~valid_lineage, F.lit("lineage"))
        .when(bad_number, F.lit("number"))
    )
    return parsed.select(
        "*",
        reason.alias("reason"),
        taxid.alias("ncbi_tax_id"),
        abundance.alias("abundance"),
        *lineage_columns("_lineage"),
    )


def parsed_taxonomy(taxonomy_lines: DataFrame, files: DataFrame, max_files: int | None = None) -> DataFrame:
    """Data lines of the chosen taxonomy files, parsed, with ``reason`` null for good lines.

    ``files`` has ``path`` and any columns to carry (``ref_code``, ``sample_ord``);
    ``max_files`` is a proven upper bound on its rows, when the caller has one.
    """
    bound = bounded_broadcast(_headers_of(taxonomy_lines, files), upper_bound=max_files)
    data = spread_thin_scan(
        taxonomy_lines.where((F.col("line_no") > HEADER_LINE) & (F.col("text") != "")).select(
            "line_id", "path", "line_no", "text"
        )
    )
    return _parse_taxonomy(data.join(bound, "path", "inner"))


def parsed_with_header(lines: DataFrame) -> DataFrame:
    """Data lines parsed by the header of their file, which each carries in column ``header`` beside its ``kind``."""
    return _parse_taxonomy(lines.select("*", *header_binding(F.col("header"), F.col("kind"))))


def combined_taxonomy(parsed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of a combined LSU or SSU table, after any ``keys`` columns to carry."""
    return parsed.where(F.col("reason").isNull()).select(*keys, *TAXONOMY_COLUMNS)


def taxonomy_quarantine(parsed: DataFrame) -> DataFrame:
    """Data lines that could not become a row, with the first reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "path", "line_no", "reason")


def malformed_taxonomy_lines(taxonomy_lines: DataFrame) -> DataFrame:
    """Quarantine over every taxonomy file, chosen or not."""
    files = taxonomy_lines.select("path").distinct()
    return taxonomy_quarantine(parsed_taxonomy(taxonomy_lines, files))


def lineage_ranks(taxonomy_lines: DataFrame) -> DataFrame:
    """Every distinct lineage text of the data lines, split into ranks, with ``valid``.

    Distinct texts are found with an aggregation (combined map-side), so each text
    is parsed once.
    """
    files = taxonomy_lines.select("path").distinct()
    bound = bounded_broadcast(_headers_of(taxonomy_lines, files).where(F.col("taxonomy_pos").isNotNull()))
    data = taxonomy_lines.where(F.col("line_no") > HEADER_LINE).select("path", "text").join(bound, "path", "inner")
    texts = data.select(F.try_element_at(tsv_fields("text"), F.col("taxonomy_pos")).alias("taxonomy"))
    distinct = texts.where(F.col("taxonomy").isNotNull()).distinct()
    valid = F.coalesce(lineage_is_valid("taxonomy"), F.lit(False))
    return distinct.select("taxonomy", *lineage_columns("taxonomy", valid), valid.alias("valid"))


# -------------------------------------------------------------- functional ---


def _count_index(kind: str) -> int:
    return FUNCTIONAL_LAYOUTS[kind][0].index("count") + 1


# Layout of a line whose kind is unknown: three fields, the count first.
DEFAULT_FIELDS, DEFAULT_COUNT_POS = 3, 1


def layout_table(spark) -> DataFrame:
    """``kind, n_fields, count_pos`` of the five functional kinds: a constant five-row table."""
    rows = [(k, len(order), _count_index(k)) for k, (order, _) in FUNCTIONAL_LAYOUTS.items()]
    return spark.createDataFrame(rows, "kind string, n_fields int, count_pos int")


def _parse_functional(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Parse CSV summary lines; ``reason`` is null for good lines.

    A fixed ``kind`` gives the layout, or else each row's ``n_fields`` and
    ``count_pos`` columns do (from ``layout_table``). Taking the layout from a
    joined table keeps the parse after the join: a predicate on a column of the
    joined side cannot move below it into the scan.
    """
    raw = csv_raw_fields("text")
    fields = csv_fields("text", raw)
    n = F.size(fields)
    if kind is not None:
        expected = F.lit(len(FUNCTIONAL_LAYOUTS[kind][0]))
        count_pos = F.lit(_count_index(kind))
    else:
        expected = F.coalesce(F.col("n_fields"), F.lit(DEFAULT_FIELDS))
        count_pos = F.coalesce(F.col("count_pos"), F.lit(DEFAULT_COUNT_POS))
    count = whole_number(F.try_element_at(fields, count_pos))
    reason = (
        F.when(~csv_is_wellformed("text", raw) | (n != expected), F.lit("field_count"))
        .when(count.isNull(), F.lit("bad_count"))
    )
    return lines.select("*", fields.alias("_fields"), reason.alias("reason"), count.alias("abundance"))


def parsed_functional(
    summary_lines: DataFrame, files: DataFrame, kind: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Non-empty lines of the chosen files, parsed.

    ``files`` carries a ``kind`` column (one scan then serves every functional kind)
    or ``kind`` names the kind of all of them; ``max_files`` is a proven upper bound
    on its rows, when the caller has one. The layout columns travel with the
    broadcast file list, so the parse runs in the tasks that ``spread_thin_scan``
    feeds rather than in the scan's own tasks.
    """
    lines = spread_thin_scan(summary_lines.where(F.col("text") != "").select("line_id", "path", "line_no", "text"))
    if "kind" not in files.columns:
        return _parse_functional(lines.join(bounded_broadcast(files, upper_bound=max_files), "path", "inner"), kind=kind)
    with_layout = files.join(F.broadcast(layout_table(files.sparkSession)), "kind", "left")
    return _parse_functional(lines.join(bounded_broadcast(with_layout, upper_bound=max_files), "path", "inner"))


def combined_functional(parsed: DataFrame, kind: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of a combined functional table: any ``keys``, ``ref_code``, the text fields, ``abundance`` last."""
    order, names = FUNCTIONAL_LAYOUTS[kind]
    text_fields = [F.try_element_at(F.col("_fields"), F.lit(order.index(nm) + 1)).alias(nm) for nm in names]
    return parsed.where(F.col("reason").isNull()).select(*keys, "ref_code", *text_fields, "abundance")


def functional_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "path", "line_no", "reason", "text")


def malformed_summary_lines(summary_lines: DataFrame) -> DataFrame:
    """Quarantine over every functional summary line, chosen file or not.

    The kind comes from the file name; its layout is looked up in the five-row
    layout table (a broadcast of constant size).
    """
    lines = spread_thin_scan(
        summary_lines.where(F.col("text") != "").select(
            "line_id", "path", "line_no", "text", summary_kind_of_path("path").alias("kind")
        )
    )
    with_layout = lines.join(F.broadcast(layout_table(summary_lines.sparkSession)), "kind", "left")
    return functional_quarantine(_parse_functional(with_layout))


def sample_totals(taxonomy: DataFrame, functional: DataFrame) -> DataFrame:
    """Per sample and kind: rows, total abundance and distinct features of the combined tables.

    ``taxonomy`` and ``functional`` are parsed lines carrying ``ref_code`` and ``kind``;
    only good lines count. A taxonomy feature is its taxon id, a functional one its
    first identifier (GO id, InterPro accession, KEGG or Pfam entry). The distinct
    count is planned as two aggregations, the first keyed by the feature as well, so
    a sample holding a large share of all rows is still spread over many tasks.
    """
    feature_pos = None
    for kind, (order, names) in FUNCTIONAL_LAYOUTS.items():
        pos = F.lit(order.index(names[0]) + 1)
        cond = F.col("kind") == kind
        feature_pos = F.when(cond, pos) if feature_pos is None else feature_pos.when(cond, pos)
    tax = taxonomy.where(F.col("reason").isNull()).select(
        "ref_code", "kind", F.col("ncbi_tax_id").cast("string").alias("feature"), F.col("abundance").cast("double").alias("abundance")
    )
    fun = functional.where(F.col("reason").isNull()).select(
        "ref_code", "kind", F.try_element_at(F.col("_fields"), feature_pos).alias("feature"),
        F.col("abundance").cast("double").alias("abundance"),
    )
    return tax.unionByName(fun).groupBy("ref_code", "kind").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("abundance").alias("total_abundance"),
        F.count_distinct("feature").alias("n_features"),
    )
