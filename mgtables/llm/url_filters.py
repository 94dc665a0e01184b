"""URL filter: allow and block rules first, then a ratio of two character language models.

URLs that a rule accepts or rejects train a smoothed variable-order Markov model of each class: the chance of a
character is estimated from the longest contexts and falls back on shorter ones where those are rare. Any other URL is
judged by the difference of its two log-likelihoods per character, against a threshold calibrated on rule-judged URLs
that the models have not seen.

Defined results: a null URL, or one without ``://``, has an empty host and path, and no rule fits it; a null or empty
URL is blocked. Without URLs of both classes to learn from, every other URL is allowed. Repeated rows are judged alike.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mgtables.llm.columns import indices, let, packed
from mgtables.session import materialise

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    verdict: str
    #: The rule holds for this host and all its subdomains ...
    host: str
    #: ... where the URL's path starts with this.
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    #: Longest context in characters.
    order: int = 4
    #: Hash buckets of the n-gram counts.
    buckets: int = 1 << 18
    #: Weight of the next shorter context, in observations.
    backoff: float = 2.0
    #: Chance of a character where nothing is known.
    floor: float = 1 / 256
    #: One in so many rule-judged URLs calibrates the threshold instead of training.
    held_out: int = 5


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The fitting rule with the longest text (then the longest host) as a struct of rule and verdict, or null."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r.verdict != BLOCK))
    kind = "struct<rule:string,verdict:string>"
    return F.coalesce(
        F.lit(None).cast(kind),
        *[F.when(fits(r), F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered],
    )


def _keys(chars: Column, i: Column, model: UrlModel) -> Column:
    """Buckets of character i after each length of context, each followed by the bucket of the context alone."""
    keys = []
    for k in range(model.order + 1):
        context = [F.get(chars, i - j) for j in range(k, 0, -1)]
        keys += [F.xxhash64(F.lit(k), *context, F.get(chars, i)), F.xxhash64(F.lit(-1 - k), *context)]
    return F.array(*[F.pmod(key, F.lit(model.buckets)).cast("int") for key in keys])


def _characters(url: Column) -> Column:
    """The URL's characters after its scheme."""
    return F.array_remove(F.split(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", ""), ""), "")


def count_models(judged: DataFrame, model: UrlModel = UrlModel()) -> DataFrame:
    """One row with the n-gram counts of accepted and of rejected URLs (columns url, accepted), by bucket."""
    keys = let(_characters(F.col("url")), lambda c: F.flatten(F.transform(indices(0, F.size(c)), lambda i: _keys(c, i, model))))
    seen = judged.select(F.explode(keys).alias("bucket"), F.col("accepted").cast("int").alias("a")).select("bucket", "a", (1 - F.col("a")).alias("r"))
    empty = judged.sparkSession.range(model.buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("a"), F.lit(0).alias("r"))
    counts = seen.unionAll(empty).groupBy("bucket").agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
    return counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "a", "r"))).alias("all")).select(
        F.transform("all", lambda x: x["a"].cast("float")).alias("accepted"),
        F.transform("all", lambda x: x["r"].cast("float")).alias("rejected"),
    )


def log_ratio(url: Column, accepted: Column, rejected: Column, model: UrlModel = UrlModel()) -> Column:
    """Mean over the URL's characters of log P(accepted) - log P(rejected); null for an empty URL."""

    def chance(counts: Column, keys: Column) -> Column:
        p = F.lit(model.floor)
        for k in range(model.order + 1):
            p = (F.get(counts, F.get(keys, F.lit(2 * k))) + model.backoff * p) / (F.get(counts, F.get(keys, F.lit(2 * k + 1))) + model.backoff)
        return p

    def mean(chars: Column) -> Column:
        step = lambda s, i: s + let(_keys(chars, i, model), lambda b: F.log(chance(accepted, b)) - F.log(chance(rejected, b)))
        return F.aggregate(indices(0, F.size(chars)), F.lit(0.0), step) / F.when(F.size(chars) > 0, F.size(chars))

    return let(_characters(url), mean)


def judge(pages: DataFrame, rules: list[Rule], model: UrlModel = UrlModel()) -> DataFrame:
    """Every page as a struct ``row`` with host, path, rule, ``score`` (null under a rule) and verdict."""
    found = packed(pages, url=pages["url"], host=host_of(pages["url"]), path=path_of(pages["url"]))
    found = found.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    known = found.where("by_rule is not null").select("url", (F.col("by_rule.verdict") == ALLOW).alias("accepted"))
    held_out = F.pmod(F.xxhash64("url", F.lit(1)), F.lit(model.held_out)) == 0

    # Stored once, as both the calibration and the verdicts read it.
    models = materialise(pages.sparkSession, count_models(known.where(~held_out), model), "url-models")
    with_models = lambda df: df.withColumn("a", models.select("accepted").scalar()).withColumn("r", models.select("rejected").scalar())
    score = log_ratio(F.col("url"), F.col("a"), F.col("r"), model)

    # Halfway between the mean scores of the two classes; null unless both occur.
    means = with_models(known.where(held_out)).select("accepted", score.alias("s")).agg(
        ((F.avg(F.when(F.col("accepted"), F.col("s"))) + F.avg(F.when(~F.col("accepted"), F.col("s")))) / 2).alias("least")
    )
    scored = with_models(found).withColumn("score", F.when(F.col("by_rule").isNull(), score)).withColumn("least", means.scalar())
    by_model = F.when(F.length(F.coalesce("url", F.lit(""))) == 0, BLOCK).when(F.col("score") < F.col("least"), BLOCK).otherwise(ALLOW)
    return scored.select(
        "row", "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", by_model).alias("verdict"), "score"
    )
