"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed and carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def indices(first: Column | int, size: Column) -> Column:
    """``first .. first + size - 1``; an empty array if size is below one."""
    start = F.lit(first) if isinstance(first, int) else first
    return F.when(size > 0, F.sequence(start, start + size - 1)).otherwise(F.array().cast("array<int>"))


def packed(rows: DataFrame, **parts: Column) -> DataFrame:
    """The rows with all their columns in one struct column ``row``, beside named columns of the operator's own.

    Columns of the input can then never clash with those that an operator adds.
    """
    return rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"), *[v.alias(k) for k, v in parts.items()])
