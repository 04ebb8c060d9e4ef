"""Mixing, decontamination and sharding of whole documents, also of rows without their own id. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from segmentary.llm import decontaminate, mixing, queries, sharding


def text(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_registered_queries_return_what_the_texts_hold(spark, tmp_path):
    rows = [(k, text(k, 5 + 37 * k % 300), f"s{k % 3}") for k in range(300)] + [(900, text(9, 6000), "s0"), (901, None, "s1"), (902, "", None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    mix = {r.doc_id: r for r in queries.source_mix(spark, f"{tmp_path}").collect()}
    sizes = {k: len((t or "").split()) for k, t, _ in rows}
    assert {k: r["size"] for k, r in mix.items()} == sizes
    assert all(r.taken % max(1, r["size"]) == 0 and r.taken <= 3 * r["size"] for r in mix.values())
    for source in ("s0", "s1", "s2"):
        own = [mix[k] for k, _, s in rows if s == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target
    shards = queries.shuffled_shards(spark, f"{tmp_path}").collect()
    assert {r.doc_id: r["size"] for r in shards} == {k: len(t or "") + 16 for k, t, _ in rows}


def test_leaks_are_dropped_by_row(spark):
    item = text(1, 30)
    rows = [(None, f"{text(2, 9)} {item} {text(3, 9)}", {"a": 1}), (None, text(4, 60), None), (5, item, {}), (5, text(5, 60), {"b": 2})]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, meta map<string,int>")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = {r.text for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert kept == {rows[1][1], rows[3][1]}
    assert sharding.shuffle_into_shards(docs, 3).count() == mixing.mixed_documents(docs.withColumn("source", F.lit("a"))).count() == 4


def test_large_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(2)
    for good, bad, n in ((30, 50, 20), (5, 400, 60), (300, 200, 450)):
        draws = np.array([sharding.draw_log_concave(rng, good, bad, n) for _ in range(8000)])
        exact = rng.hypergeometric(good, bad, n, 400_000)
        seen, expected = (np.bincount(x, minlength=good + 1) / len(x) for x in (draws, exact))
        assert np.abs(seen.cumsum() - expected.cumsum()).max() < 0.02
    large = [sharding.draw_log_concave(rng, 10**10, 3 * 10**10, 10**9) for _ in range(200)]
    assert abs(np.mean(large) - 2.5e8) < 2000 and 8000 < np.std(large) < 19000
