"""Inputs that would take too much memory or time if handled piece by piece. All texts and URLs are made up."""

import tracemalloc

from pyspark.sql import functions as F

from segmentary.llm import secret_scan, url_rules


def test_a_long_line_with_escapes_takes_little_memory():
    text = "a%20b " * 50_000 + "token%3Dabcdef1234"
    tracemalloc.start()
    try:
        found = secret_scan.find_secrets(text)
        assert tracemalloc.get_traced_memory()[1] < 30 * len(text)
    finally:
        tracemalloc.stop()
    assert found == [{"kind": "assign", "start": 300_000, "end": len(text), "depth": 1}]


def test_words_that_all_urls_of_a_site_share_combine_once(spark):
    """The site's 30 words are on good pages too; only those with "buy" are bad, and so are few others with "buy"."""
    words = [f"{a}{b}" for a in "abcdef" for b in "vwxyz"]
    site = "http://" + "/".join(words)
    url = (F.when(F.col("id") < 80, f"{site}/buy").when(F.col("id") < 200, site)
           .when(F.col("id") < 300, "http://fine/buy").otherwise("http://fine"))
    pages = spark.range(400).select(url.alias("url"), (F.col("id") < 80).alias("bad"))
    assert url_rules.mine_rules(pages) == [(tuple(sorted([*words, "buy"])), 1.0)]
