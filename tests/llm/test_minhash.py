"""MinHash groups against all pairs. The texts are made up for the tests."""

import random
from itertools import combinations

import pytest

from segmentary.llm import minhash


def copies(n, edits, seed):
    """A made-up text of 80 words and copies of it with a few words changed."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(80)]
    for k in range(n):
        text = list(base)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(80)] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


def by_all_pairs(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    texts = [*copies(60, 5, 1), *copies(3, 1, 2), *copies(2, 0, 3), None, "", " \n", "one two", "One  TWO", "one two three four"]
    texts += [t.upper() for t in copies(2, 0, 4)] + [" ".join(copies(40, 40, 5))]
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_groups(docs).collect()}
    assert found == by_all_pairs(rows)


def test_crowded_buckets_lose_no_link(spark, rows, monkeypatch):
    for name, size in (("CROWDED", 12), ("PART", 6), ("LEADERS", 1)):
        monkeypatch.setattr(minhash, name, size)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_groups(docs).collect()}
    assert found == by_all_pairs(rows)


def test_empty_tables_and_missing_ids(spark):
    assert minhash.near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e"), (5, "a b c d e"), (5, "q"), (None, None)], "doc_id bigint, text string")
    found = sorted(minhash.near_duplicate_groups(docs).collect(), key=str)
    assert [tuple(r) for r in found] == [(5, 1, 5), (5, 2, 5), (None, 0, None), (None, 2, 5)]
