"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file is run over the input tables registered as views under
their own names; tests compare it with the Spark query of the same name. A file may
pull in a shared common-table expression with ``{{name}}`` (from ``_name.sql``) and
is expanded per kind where it holds ``{kind}``.
"""

from __future__ import annotations

import re
from importlib import resources

from ... import FUNCTIONAL_KINDS, TAXONOMY_KINDS

FUNCTIONAL_FIELDS = {
    "go": ("id", "name", "aspect", "count"),
    "go_slim": ("id", "name", "aspect", "count"),
    "ips": ("count", "accession", "description"),
    "ko": ("count", "entry", "name"),
    "pfam": ("count", "entry", "name"),
}


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def expand(text: str) -> str:
    """Replace ``{{name}}`` with the snippet ``_name.sql`` (recursively)."""
    return re.sub(r"\{\{(\w+)\}\}", lambda m: expand(_read(f"_{m.group(1)}.sql")).strip(), text)


def _functional(kind: str) -> str:
    fields = FUNCTIONAL_FIELDS[kind]
    count_pos = fields.index("count") + 1
    names = [f for f in fields if f != "count"]
    select = ", ".join(f"f[{fields.index(n) + 1}] AS {n}" for n in names)
    text = expand(_read("combined_functional.sql"))
    return (
        text.replace("{kind}", kind)
        .replace("{n_fields}", str(len(fields)))
        .replace("{count_pos}", str(count_pos))
        .replace("{select}", select)
    )


def _sample_totals(tables: dict[str, str]) -> str:
    """Rows, total abundance and distinct features per sample and kind, over the seven combined tables."""
    parts = []
    for kind in TAXONOMY_KINDS:
        parts.append(f"SELECT ref_code, '{kind}' AS kind, CAST(ncbi_tax_id AS VARCHAR) AS feature, "
                     f"CAST(abundance AS DOUBLE) AS abundance FROM ({tables[f'combined_{kind.lower()}']})")
    for kind in FUNCTIONAL_KINDS:
        first = [f for f in FUNCTIONAL_FIELDS[kind] if f != "count"][0]
        parts.append(f"SELECT ref_code, '{kind}' AS kind, {first} AS feature, "
                     f"CAST(abundance AS DOUBLE) AS abundance FROM ({tables[f'combined_{kind}']})")
    union = "\nUNION ALL\n".join(parts)
    return (
        f"SELECT ref_code, kind, count(*) AS n_rows, sum(abundance) AS total_abundance, "
        f"count(DISTINCT feature) AS n_features FROM ({union}) GROUP BY ref_code, kind"
    )


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        name = entry.name
        if not name.endswith(".sql") or name.startswith("_") or name.startswith("combined_"):
            continue
        out[name[:-4]] = expand(entry.read_text(encoding="utf-8"))
    for kind in TAXONOMY_KINDS:
        out[f"combined_{kind.lower()}"] = expand(_read("combined_taxonomy.sql")).replace("{kind}", kind)
    for kind in FUNCTIONAL_KINDS:
        out[f"combined_{kind}"] = _functional(kind)
    out["sample_totals"] = _sample_totals(out)
    return out
