"""URL filters: a list of host and path rules, then rules mined from labels.

A listed rule fits its host and all subdomains where the path starts with the
rule's path; the longest fitting rule decides. All other URLs are judged by
association rules: FP-growth finds combinations of URL tokens that often occur
with a bad label, and those on enough bad pages and with enough confidence block a
URL that holds the whole combination. An inverted index from a rule's rarest token to the
rule keeps the rules to try per URL few.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.runtime import cut_lineage

# A combination on fewer bad pages may be chance; on so many it counts, however large the crawl.
MIN_PAGES = 30
MIN_CONFIDENCE = 0.7
# Not a token: tokens hold letters and digits only.
BAD = "=bad"


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty without ``://``."""
    start = F.position(F.lit("://"), F.col(url))
    rest = F.when(start > 0, F.substr(F.col(url), start + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("host", F.coalesce(host, F.lit(""))).withColumn(
        "path", F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def listed_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (host, path, verdict) that fits, as host and path, and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def url_tokens(url: Column) -> Column:
    """Distinct lower-case runs of letters and digits; every number counts as the same token."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"\p{Nd}+", "0")
    return F.array_remove(F.array_distinct(F.split(plain, r"[^\p{L}0]+")), "")


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES,
               min_confidence: float = MIN_CONFIDENCE) -> list[tuple[tuple[str, ...], float]]:
    """Token combinations that foretell a bad label, from rows (url, bad); with their confidence.

    Rules that hold a shorter rule's tokens add nothing and are dropped. Without
    labelled rows there are no rules. Single tokens are judged first: combinations
    are only sought among those that are on enough bad pages but no rule themselves.
    Tokens that stand on exactly the same pages count as one, and a rule holds all of
    them: the words that all URLs of a site share would otherwise combine in endless ways.
    """
    pages = labelled.select(url_tokens(F.col("url")).alias("items"), F.coalesce("bad", F.lit(False)).alias("bad"))
    tokens = pages.select(F.explode("items").alias("token"), "bad", F.xxhash64("items").cast("decimal(20,0)").alias("page")).groupBy("token").agg(
        F.count_if("bad").alias("bad"), F.count("*").alias("n"), F.sum("page").alias("pages")).filter(F.col("bad") >= min_pages).collect()
    rules = [((t["token"],), t["bad"] / t["n"]) for t in sorted(tokens) if t["bad"] >= min_confidence * t["n"]]
    together: dict[tuple, list[str]] = {}
    for t in sorted(tokens):
        if t["bad"] < min_confidence * t["n"]:
            together.setdefault((t["pages"], t["n"], t["bad"]), []).append(t["token"])
    open_tokens = {same[0]: same for same in together.values()}
    if len(open_tokens) < 2:
        return rules

    @F.pandas_udf("array<string>")
    def still_open(items: pd.Series) -> pd.Series:
        return items.map(lambda own: [t for t in own if t in open_tokens])

    baskets = cut_lineage(pages.select(still_open("items").alias("items"), "bad").filter(F.size("items") > 0).select(
        F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")))
    # Half a page less, so that rounding doesn't ask for one more.
    sets = cut_lineage(FPGrowth(minSupport=(min_pages - 0.5) / baskets.count()).fit(baskets).freqItemsets.select(
        F.array_sort("items").alias("items"), "freq"))
    bad = sets.filter(F.array_contains("items", BAD)).select(
        F.array_remove("items", BAD).alias("items"), F.col("freq").alias("bad"))
    found = bad.join(sets, "items").filter(F.col("bad") >= min_confidence * F.col("freq")).collect()
    longer: list[tuple[tuple[str, ...], float]] = []
    for r in sorted(found, key=lambda r: (len(r["items"]), r["items"])):
        if not any(set(kept) <= set(r["items"]) for kept, _ in longer):
            longer.append((tuple(r["items"]), r["bad"] / r["freq"]))
    return rules + [(tuple(sorted(t for item in items for t in open_tokens[item])), c) for items, c in longer]


def rule_confidence(rules: list[tuple[tuple[str, ...], float]]):
    """Column function: the highest confidence of the mined rules that a token array fulfils, else 0."""
    uses = Counter(t for tokens, _ in rules for t in tokens)
    index: dict[str, list[tuple[frozenset, float]]] = {}
    for tokens, confidence in rules:
        index.setdefault(min(tokens, key=lambda t: (uses[t], t)), []).append((frozenset(tokens), confidence))

    @F.pandas_udf("double")
    def confidence(tokens: pd.Series) -> pd.Series:
        def best(own) -> float:
            held = set(own)
            return max((c for t in held for need, c in index.get(t, ()) if need <= held), default=0.0)

        return tokens.map(best).astype("float64")

    return confidence


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, rule, verdict and confidence to ``pages`` (page_id, url).

    ``labels`` has (page_id, bad) for some pages. A listed rule's verdict
    stands; other URLs are blocked if a mined rule fits them and allowed if not.
    NULL urls have no host, fit no rule and are allowed. Repeated rows are
    judged alike; columns named like the added ones are replaced.
    """
    confidence = rule_confidence(mine_rules(pages.select("page_id", "url").join(labels, "page_id")))
    name, verdict = listed_rule(rules)
    mined = F.when(F.col("confidence") > 0, "block").otherwise("allow")
    return (
        with_parts(pages).withColumn("confidence", confidence(url_tokens(F.col("url"))))
        .withColumn("rule", name).withColumn("verdict", F.coalesce(verdict, mined)))
