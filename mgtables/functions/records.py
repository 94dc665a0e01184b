"""Delimited records held as text: quote-aware CSV fields and number checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: double-quoted with '""' as an escaped quote, or bare text without
# commas and quotes. Written unrolled with possessive quantifiers, so the regex engine
# neither backtracks nor recurses once per character (long labels stay cheap and safe).
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
CSV_RECORD = f"^{CSV_FIELD}(?:,{CSV_FIELD})*+$"

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_raw_fields(line) -> Column:
    """Fields as written (quotes kept), found left to right.

    The line gets a leading comma so that every field, the first included, is
    matched as ',<field>': a match is never empty, and the regex engine (which moves
    one character on after an empty match) cannot skip the comma after an empty
    first field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(f",({CSV_FIELD})"), 1)


def csv_is_wellformed(line, raw: Column | None = None) -> Column:
    """The whole line splits into CSV fields (quotes closed, nothing left over).

    The found fields tile the line exactly when joining them with commas gives the
    line back, so one regex pass serves both the fields and this check.
    """
    found = csv_raw_fields(line) if raw is None else raw
    return F.array_join(found, ",") == _c(line)


def csv_fields(line, raw: Column | None = None) -> Column:
    """Array of field values with quotes removed and doubled quotes undone."""
    raw = csv_raw_fields(line) if raw is None else raw
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


def whole_number(text) -> Column:
    """Text as a bigint when it is a whole number that fits, else null."""
    t = _c(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def decimal_number(text) -> Column:
    """Text as a double when it is a plain decimal number, else null."""
    t = _c(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def tsv_fields(line) -> Column:
    """Tab-separated fields, empty ones and trailing empty ones kept."""
    return F.split(_c(line), "\t", -1)
