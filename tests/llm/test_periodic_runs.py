"""Periodic runs against a plain search."""

import random

import numpy as np

from segmentary.llm import periodic_runs


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            if end > i and length >= max(6, 4 * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, end + q - p)) for p in range(1, q)):
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(50))]
        period = rng.randrange(1, 12)
        words += (words[-period:] * 9)[:rng.randrange(80)] + [rng.randrange(2) for _ in range(rng.randrange(9))]
        assert periodic_runs.find_runs(np.array(words, np.uint64)) == plain_runs(words), words


def test_long_texts_and_odd_rows(spark):
    clause = " ".join(f"w{k}" for k in range(1000))
    rows = [(1, "no run here"), (2, None), (3, ""), (4, "a b " * 3 + "a"), (5, "a\tb\n" * 4 + " c  d"),
            (6, "é " * 200_000), (7, f"start {clause} {clause} {clause} {clause} end"), (None, "x x x x x x")]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(
        spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, runs string")).collect()}
    runs = {k: [tuple(x) for x in r.runs] for k, r in found.items()}
    assert runs == {1: [], 2: [], 3: [], 4: [], 5: [(0, 8, 2)], 6: [(0, 200_000, 1)], 7: [(1, 4000, 1000)], None: [(0, 6, 1)]}
    assert [found[k].collapsed for k in (1, 2, 3, 5, 6, 7)] == ["no run here", "", "", "a b c d", "é", f"start {clause} end"]
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_the_run_with_most_periods_is_reported(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "z " + "c " * 7 + "y " + "d " * 7)], "doc_id bigint, text string")
    row = periodic_runs.run_digests(docs).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 9, 7, 1, 7000)
