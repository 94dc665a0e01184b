"""Taxonomic lineages: ``sk__Bacteria;k__;p__Firmicutes`` split into eight ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank codes of a lineage level and the output column each one fills, in rank order.
RANKS = (
    ("sk", "superkingdom"),
    ("k", "kingdom"),
    ("p", "phylum"),
    ("c", "class"),
    ("o", "order"),
    ("f", "family"),
    ("g", "genus"),
    ("s", "species"),
)
RANK_COLUMNS = tuple(name for _, name in RANKS)

_RANK = "(?:" + "|".join(code for code, _ in RANKS) + ")"
# A level is '<rank>__<name>' with exactly one '__': the name holds no ';' and no
# two underscores in a row (every '_' but a final one is followed by another character).
# The quantifiers are possessive: the regex engine then loops instead of recursing, so
# names of any length are safe.
_LEVEL = _RANK + "__(?:[^;_]++|_(?=[^;_]))*+_?+"
LINEAGE_PATTERN = f"^{_LEVEL}(?:;{_LEVEL})*+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lineage_is_valid(lineage) -> Column:
    """True when every ``;``-separated level is ``rank__name`` with a known rank.

    Empty text, ``Root``, unknown ranks (``x__A``) and a second ``__`` (``s__a__b``)
    are invalid. Null stays null.
    """
    return _c(lineage).rlike(LINEAGE_PATTERN)


def lineage_rank(lineage, code: str) -> Column:
    """Name at rank ``code``: the last level of that rank wins; absent gives null, ``k__`` gives ''."""
    levels = F.split(_c(lineage), ";")
    tag = f"{code}__"
    hits = F.filter(levels, lambda x: x.startswith(tag))
    last = F.try_element_at(hits, F.lit(-1))
    return last.substr(F.lit(len(tag) + 1), F.lit(1 << 30))


def lineage_columns(lineage, valid: Column | None = None) -> list[Column]:
    """The eight rank columns; all null where ``valid`` is false."""
    out = []
    for code, name in RANKS:
        value = lineage_rank(lineage, code)
        if valid is not None:
            value = F.when(valid, value)
        out.append(value.alias(name))
    return out
