"""URL filter: host and path rules, and a character language model for URLs without a rule.

The URLs that rules accept and those they reject each train a Markov model over characters.  Its
order varies: a character's probability after two others backs off to the one after a single
character and to the plain one, as far as longer contexts are rare.  A URL's score is the mean
difference of its log-likelihoods for each character, and the threshold lies between the scores of
accepted and rejected URLs.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Characters that the model tells apart; all digits count as 0 and all others as the last sign.
ALPHABET = "^abcdefghijklmnopqrstuvwxyz0./-_?=&#%:~"
SIZE = len(ALPHABET)


@dataclass(frozen=True)
class Rule:
    """Accepts or rejects URLs of ``host`` and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to the path, query or fragment, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The verdict and text of the longest rule that fits, or null; the first of equally long ones."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path))[::-1]:
        inside = (host == rule.host) | host.endswith("." + rule.host)
        named = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))
        found = F.when(inside & path.startswith(rule.path), named).otherwise(found)
    return found


def character_triples(urls: DataFrame) -> DataFrame:
    """A row for each character of ``url`` with the two before it, as one number ``triple``."""
    known = F.regexp_replace(F.regexp_replace(F.lower("url"), "[0-9]", "0"), r"[^a-z0./\-_?=&#%:]", "~")
    places = urls.withColumn("known", F.concat(F.lit("^^"), known)).where(F.length("known") > 2)
    windows = places.select(*urls.columns, F.explode(F.expr(
        "transform(sequence(1, length(known) - 2), i -> substr(known, i, 3))")).alias("window"))
    codes = [F.instr(F.lit(ALPHABET), F.substring("window", i, 1)) - 1 for i in (1, 2, 3)]
    return windows.select(*urls.columns, ((codes[0] * SIZE + codes[1]) * SIZE + codes[2]).cast("long").alias("triple"))


def learn_weights(seen: DataFrame, strength: float = 2.0) -> DataFrame:
    """``triple`` and ``weight``: the log of its last character's probability among accepted URLs over
    that among rejected ones.

    ``seen`` has a row for each ``triple`` of a URL with its ``verdict``.  The result has one row for
    every possible triple, SIZE ** 3 at any scale.
    """
    counts = seen.groupBy("triple").agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")))
    every = seen.sparkSession.range(SIZE**3).withColumnRenamed("id", "triple").join(counts, "triple", "left").fillna(0)
    a, b, c = (F.floor(F.col("triple") / SIZE**n) % SIZE for n in (2, 1, 0))
    every = every.withColumns({"a": a, "b": b, "c": c})

    def chance(n: str) -> Column:
        def total(*by: str) -> Column:
            return F.sum(n).over(W.partitionBy(*by))

        plain = (total("c") + 1) / (total() + SIZE)
        after_one = (total("b", "c") + strength * plain) / (total("b") + strength)
        return (F.col(n) + strength * after_one) / (total("a", "b") + strength)

    return every.select("triple", (F.log(chance("allow")) - F.log(chance("block"))).alias("weight"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``likeness`` and ``verdict`` added or replaced.

    The verdict is that of the longest rule that fits, else the language model's: allow if the URL's
    ``likeness`` (its mean log-likelihood difference) reaches the threshold.  The threshold splits
    the distance between the mean scores of accepted and rejected URLs by their spreads.  Each
    distinct URL counts once.  A null or empty URL has likeness 0; without any accepted or any
    rejected URL the threshold is 0.
    """
    judged = (pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
              .withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules)))
    distinct = judged.select(F.col(url).alias("url"), F.col("_found.verdict").alias("verdict")).dropna(subset="url").distinct()
    characters = character_triples(distinct)
    weights = learn_weights(characters.where("verdict IS NOT NULL"))
    # one row for each triple of a fixed alphabet, so it is small enough to broadcast at any scale
    scored = characters.join(F.broadcast(weights), "triple").groupBy("url", "verdict").agg(F.avg("weight").alias("_likeness"))

    def of(verdict: str, figure: Callable[[Column], Column]) -> Column:
        return figure(F.when(F.col("verdict") == verdict, F.col("_likeness")))

    good, bad = of("allow", F.avg), of("block", F.avg)
    good_spread, bad_spread = (of(v, F.stddev_pop) + 1e-9 for v in ("allow", "block"))
    threshold = scored.agg((good * bad_spread + bad * good_spread) / (good_spread + bad_spread)).scalar()
    likeness = F.coalesce("_likeness", F.lit(0.0))
    by_model = F.when(likeness >= F.coalesce(threshold, F.lit(0.0)), "allow").otherwise("block")
    known = scored.select(F.col("url").alias("_url"), "_likeness")
    return (judged.join(known, F.col(url) == F.col("_url"), "left")
            .withColumns({"rule": F.col("_found.rule"), "likeness": likeness,
                          "verdict": F.coalesce("_found.verdict", by_model)})
            .drop("_found", "_url", "_likeness"))
