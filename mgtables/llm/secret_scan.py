"""Finds secrets in texts: known forms by pattern, unknown ones by how random a string looks.

Patterns find assignments to password-like names, cloud access keys and long hex strings. Other long strings that hold
a digit are candidates for the entropy test: a window slides over the string, the Shannon entropy of its characters is
updated from the counts of the one character that leaves and the one that enters, and the string is reported if any
window reaches the threshold of its character class. Strings on the allow-list are never reported by that test.

Defined results: a null or empty text has no spans. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mgtables.llm.columns import indices, let, packed

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Whole strings of 20 or more characters with a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"


@dataclass(frozen=True)
class EntropySettings:
    #: Characters in the sliding window.
    window: int = 20
    #: Least bits per character of a hex string, and of any other.
    hex_bits: float = 3.0
    other_bits: float = 3.85
    #: Strings that are no secrets: UUIDs, plain numbers, dates with times, paths of words, placeholders.
    allowed: tuple[str, ...] = (
        r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
        r"^[0-9_=+/-]+$",
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9-]+Z?$",
        r"^/?([a-z]{2,12}/)+[a-z0-9_-]{0,12}$",
        r"(?i)example|placeholder|your[_-]",
    )


def find_spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Leftmost non-overlapping matches as an array of (start, kind number, end, text).

    The texts between the matches give the positions. ``keep`` drops matches by their text afterwards.
    """
    kind_no = KINDS.index(kind)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(between: Column, found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

        def step(state: Column, i: Column) -> Column:
            first = state["at"] + F.length(F.get(between, i))
            end = first + F.length(F.get(found, i))
            span = F.struct(first.alias("start"), F.lit(kind_no).alias("kind"), end.alias("end"), F.get(found, i).alias("text"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        return F.aggregate(indices(0, F.size(found)), start, step, lambda s: s["spans"])

    spans = let(F.split(text, pattern, -1), lambda between: let(matches, lambda found: placed(between, found)))
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["text"]))
    return F.when(text.rlike(pattern), spans).otherwise(_no_spans())


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>")


def top_entropy(string: Column, window: int) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of the string; zero for shorter strings."""
    part = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def slide(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            new, old = F.get(chars, i), F.get(chars, i - window)
            before = F.slice(chars, F.greatest(i - window, F.lit(0)) + 1, F.least(i, F.lit(window)))
            count = lambda c: F.size(F.filter(before, lambda x: x == c))
            enters = let(count(new), lambda n: part(n + 1) - part(n))
            leaves = let(count(old), lambda n: part(n - 1) - part(n))
            total = state["sum"] + F.when(old.isNull(), enters).when(old == new, 0.0).otherwise(enters + leaves)
            return let(total, lambda s: F.struct(
                s.alias("sum"),
                F.when(i >= window - 1, F.greatest(state["top"], math.log2(window) - s / window)).otherwise(state["top"]).alias("top"),
            ))

        return F.aggregate(indices(0, F.size(chars)), F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("top")), step, lambda s: s["top"])

    return let(F.array_remove(F.split(string, ""), ""), slide)


def looks_random(string: Column, settings: EntropySettings = EntropySettings()) -> Column:
    allowed = F.lit(False)
    for pattern in settings.allowed:
        allowed = allowed | string.rlike(pattern)
    least = F.when(string.rlike("^[0-9a-fA-F]+$"), settings.hex_bits).otherwise(settings.other_bits)
    return F.when(allowed, False).otherwise(top_entropy(string, settings.window) >= least)


def scan(docs: DataFrame, settings: EntropySettings = EntropySettings()) -> DataFrame:
    """Every document as a struct ``row`` with ``base`` (pattern spans) and ``spans`` (these and the entropy spans).

    Spans are sorted by start, then in the order of ``KINDS``. An entropy span that meets a pattern span is left out.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 1)) >= 8
    base = F.sort_array(F.concat(find_spans(text, ASSIGN, "assign", long_value), find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex")))
    found = packed(docs, base=base, others=find_spans(text, CANDIDATE, "entropy", lambda s: looks_random(s, settings)))
    apart = F.filter("others", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    return found.select("row", "base", F.sort_array(F.concat("base", apart)).alias("spans"))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
