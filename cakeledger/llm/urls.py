"""URL filters: hand-written site rules first, association rules mined from labels for the rest.

FP-growth finds combinations of URL tokens that go with the label ``block``. Rules of high
confidence are indexed by their rarest token; a URL is blocked if it holds all tokens of a
rule.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cakeledger.llm.storage import stored

#: (verdict, host, start of the path): short hand-written list; the longest fitting rule decides.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Words in host names that mark a site as unwanted; such sites are the labelled examples.
UNWANTED_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra"]

_BLOCKED = "=block"


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _first_rule(host: Column, path: Column, rules: list[tuple[str, str, str]], value) -> Column:
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: words of the host, and of the path with numbers as one token."""
    words = F.filter(F.split(host, "[.:_-]+"), lambda x: (x != "") & (x != "www"))
    parts = F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    return F.array_distinct(F.concat(
        F.transform(words, lambda x: F.concat(F.lit("host:"), x)),
        F.transform(parts, lambda x: F.when(x.rlike(r"^\p{N}+$"), "path:#").otherwise(F.concat(F.lit("path:"), x)))))


def mine_block_rules(labelled: DataFrame, min_support: float = 0.0005, least_urls: int = 5,
                     min_confidence: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """``(item, items, confidence)`` of rules for ``block`` from ``labelled(tokens, blocked)``, and ``(token, item)``.

    A rule's items stand together in at least ``min_support`` of the blocked URLs and
    ``least_urls`` of them, and ``min_confidence`` of all URLs that hold them are blocked.
    ``item`` is the rule's rarest one. Tokens that always occur together are one item, and one
    that decides alone takes no part in combinations: each would double the combinations
    without telling more.
    """
    least = max(least_urls, math.ceil(min_support * labelled.filter("blocked").count()))
    rows = labelled.select("blocked", F.xxhash64("tokens").cast("decimal(38,0)").alias("row"), F.explode("tokens").alias("token"))
    # Only tokens that enough blocked URLs hold can be in a rule: a few thousand at most.
    counts = stored(rows.groupBy("token").agg(F.count("*").alias("freq"), F.count_if("blocked").alias("hits"), F.sum("row").alias("rows"))
                    .filter(F.col("hits") >= least), "urls")
    items = stored(counts.withColumn("item", F.min("token").over(Window.partitionBy("freq", "hits", "rows")))
                   .select("token", "item", "freq", (F.col("hits") / F.col("freq")).alias("confidence")), "urls")
    alone = items.filter(F.col("confidence") >= min_confidence).select("item", F.array("item").alias("items"), "confidence").distinct()
    weaker = [row.item for row in items.filter(F.col("token") == F.col("item")).filter(F.col("confidence") < min_confidence).collect()]
    sets = labelled.select(F.filter("tokens", lambda x: x.isin(weaker)).alias("tokens"), "blocked")
    baskets = sets.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(_BLOCKED)))
                          .otherwise(F.col("tokens")).alias("items")).persist()
    try:
        total = baskets.count()
        rules = (FPGrowth(minSupport=min(1.0, (least - 0.5) / max(total, 1)), minConfidence=min_confidence).fit(baskets)
                 .associationRules.filter(F.col("consequent") == F.array(F.lit(_BLOCKED))).filter(F.size("antecedent") > 1))
        combined = stored(rules.select(F.array_sort("antecedent").alias("items"), "confidence"), "urls")
    finally:
        baskets.unpersist()
    rarest = (combined.withColumn("item", F.explode("items")).join(items.select("item", "freq").distinct(), "item")
              .groupBy("items", "confidence").agg(F.min_by("item", F.struct("freq", "item")).alias("item")))
    return alone.unionByName(rarest.select("item", "items", "confidence")), items.select("token", "item")


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: list[tuple[str, str, str]] | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined`` for every row of ``pages``.

    ``rules`` (by default ``SITE_RULES``) decide where one fits. Elsewhere ``mined`` decides:
    whether rules from ``labelled(url, blocked)`` fit the URL; where none does, a URL that is
    itself labelled as blocked is. Without ``labelled``, the pages' own hosts with a word of
    ``UNWANTED_WORDS`` are the blocked examples. A null URL,
    or one without ``://``, has an empty host and path and is allowed. Repeated rows are
    judged alike.
    """
    rules = SITE_RULES if rules is None else rules
    parsed = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
                          F.col(url_col).alias("url"))
    tokens = url_tokens(F.col("host"), F.col("path"))
    if labelled is None:
        unwanted = F.array(*(F.lit(f"host:{word}") for word in UNWANTED_WORDS))
        examples = parsed.select(tokens.alias("tokens")).withColumn("blocked", F.arrays_overlap("tokens", unwanted))
        parsed = parsed.withColumn("known", F.arrays_overlap(tokens, unwanted))
    else:
        examples = labelled.select(url_tokens(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"),
                                   F.coalesce("blocked", F.lit(False)).alias("blocked"))
        known = labelled.filter("blocked").select("url").distinct().withColumn("known", F.lit(True))
        parsed = parsed.join(known, "url", "left")
    mined, items = mine_block_rules(examples.filter(F.size("tokens") > 0))
    # URLs of one site share their tokens, so each set of tokens is matched once.
    held = (parsed.select(tokens.alias("tokens")).distinct().withColumn("token", F.explode("tokens")).join(items, "token")
            .groupBy("tokens").agg(F.collect_set("item").alias("held")))
    blocked = (held.withColumn("item", F.explode("held")).join(mined, "item")
               .filter(F.size(F.array_except("items", "held")) == 0)
               .groupBy("tokens").agg(F.max("confidence").alias("confidence")))
    host, path = F.col("host"), F.col("path")
    return (parsed.withColumn("tokens", tokens).join(blocked, "tokens", "left")
            .withColumn("mined", F.col("confidence").isNotNull())
            .select(F.col("id").alias(id_col), "host", "path",
                    _first_rule(host, path, rules, lambda r: r[1] + r[2]).alias("rule"),
                    F.coalesce(_first_rule(host, path, rules, lambda r: r[0]),
                               F.when(F.col("mined") | F.col("known"), "block").otherwise("allow")).alias("verdict"), "mined"))
