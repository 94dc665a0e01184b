"""Quality rules: plain text measures, then a language-model ratio of trusted text against the whole corpus.

Two multinomial models over hashed word n-grams are counted: one over a trusted sample, one over every document.
A document's score is the mean log-likelihood ratio of its n-grams, so its length does not matter. It is kept if it
passes the base rules and its score reaches a fixed threshold. The same rows always give the same verdicts.

Defined results: a null or empty text has no words and fails the base rules. Without any trusted text both models
are equal, every score is zero, and the base rules decide alone. Repeated rows and null ids are judged like any other
row. Columns of the input are left alone whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mgtables.llm.columns import indices, let, packed, words


@dataclass(frozen=True)
class QualitySettings:
    #: Hash buckets of the two models.
    buckets: int = 1 << 16
    #: Added to the found and to the expected trusted occurrences of every bucket.
    smoothing: float = 4.0
    #: Most trusted documents that the target model is fitted on, in the order of their hashed ids.
    trusted_limit: int = 20_000
    #: Lowest mean log ratio of a document that is kept.
    least_score: float = -0.1
    min_words: int = 50
    #: Largest share of words in repeated three-word windows, in percent.
    max_repeat_percent: int = 50


def _grams(tokens: Column, buckets: int) -> Column:
    """Buckets of all single words and word pairs."""
    hashed = F.transform(tokens, lambda w: F.xxhash64(F.lower(w)))
    return let(
        hashed,
        lambda h: F.concat(
            F.transform(h, lambda x: F.pmod(x, F.lit(buckets)).cast("int")),
            F.transform(
                indices(0, F.size(h) - 1),
                lambda i: F.pmod(F.xxhash64(F.get(h, i), F.get(h, i + 1)), F.lit(buckets)).cast("int"),
            ),
        ),
    )


def _repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more."""

    def covered(starts: Column) -> Column:
        step = lambda i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - F.get(starts, i), F.lit(3)))
        return F.aggregate(indices(0, F.size(starts)), F.lit(0), lambda n, i: n + step(i))

    def repeated(windows: Column) -> Column:
        same = lambda i, j: F.get(windows, i)["h"] == F.get(windows, j)["h"]
        found = F.filter(
            indices(0, F.size(windows)),
            lambda i: F.coalesce(same(i, i + 1), F.lit(False)) | ((i > 0) & F.coalesce(same(i, F.greatest(i - 1, F.lit(0))), F.lit(False))),
        )
        return F.sort_array(F.transform(found, lambda i: F.get(windows, i)["i"]))

    windows = F.transform(
        indices(0, F.size(tokens) - 2),
        lambda i: F.struct(F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i")),
    )
    return let(F.sort_array(windows), lambda w: let(repeated(w), covered))


def text_measures(text: Column) -> Column:
    """Struct of the plain measures of one text, and its words."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words(text),
        lambda w: F.struct(
            w.alias("words"),
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def ratio_weights(docs: DataFrame, trusted_ids: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """One row with one array: the log ratio of trusted to raw frequency of every bucket.

    ``trusted_ids`` has a column ``doc_id``; its size is bounded by ``trusted_limit`` before it is broadcast. The
    raw model counts every document. Counts are summed within tasks first, so hot buckets do not matter.
    """
    n = settings.buckets
    chosen = (
        trusted_ids.select("doc_id").where("doc_id is not null").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.trusted_limit).withColumn("trusted", F.lit(1))
    )
    grams = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
        .select(F.coalesce("trusted", F.lit(0)).alias("t"), F.explode(_grams(words(F.col("text")), n)).alias("bucket"))
        .select("bucket", F.lit(1).alias("r"), "t")
    )
    empty = docs.sparkSession.range(n).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("r"), F.lit(0).alias("t"))
    counts = grams.unionAll(empty).groupBy("bucket").agg(F.sum("r").alias("r"), F.sum("t").alias("t"))
    # Trusted occurrences against those expected from the raw corpus: an n-gram too rare to expect any says nothing.
    expected = lambda x: x["r"] * F.col("ts") / F.col("rs")
    return counts.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "r", "t"))).alias("all"), F.sum("r").alias("rs"), F.sum("t").alias("ts")
    ).select(
        F.transform("all", lambda x: F.when(F.col("ts") == 0, 0.0).otherwise(
            F.log((x["t"] + settings.smoothing) / (expected(x) + settings.smoothing))).cast("float")).alias("weights")
    )


def judge(docs: DataFrame, trusted_ids: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """Every document as a struct ``row`` with its measures, ``base_failed``, ``score`` and ``kept``."""
    weights = ratio_weights(docs, trusted_ids, settings).scalar()
    measured = packed(docs, m=text_measures(docs["text"])).withColumn("weights", weights)
    total = F.aggregate(_grams(F.col("m.words"), settings.buckets), F.lit(0.0), lambda s, b: s + F.get("weights", b))
    failed = (F.col("m.n_words") < settings.min_words) | (
        100 * F.col("m.n_repeat_words") > settings.max_repeat_percent * F.col("m.n_words")
    )
    score = F.when(F.col("m.n_words") > 0, total / (2 * F.col("m.n_words") - 1)).otherwise(0.0)
    kept = ~failed & (score >= settings.least_score)
    measures = [F.col(f"m.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return measured.select("row", *measures, failed.alias("base_failed"), score.alias("score"), kept.alias("kept"))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, settings: QualitySettings = QualitySettings()) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    judged = judge(docs, trusted_ids, settings)
    # A filter on an exploded column is not moved below it, where it would measure every text again for each condition.
    return judged.select("row", F.explode(F.array("kept")).alias("kept")).where("kept").select("row.*")
