"""Corpus operators against plain versions, round trips and held-out accuracy.

All texts, conversations, credentials and personal data are made up for the tests.
"""

import base64
import gzip
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentary.llm import (
    chat, decontaminate, language_id, mixing, personal_data, quality, secret_scan, sharding, simhash, url_rules)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id bigint, text string, lang string, source string, words int, row string"


def prose(seed, n=120):
    rng = random.Random(seed)
    common = "the of and to a in is that".split()
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("aeiorstln", k=6))
                    for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows among ordinary ones; the columns words and row clash with names that operators use."""
    rows = [(k, prose(k), "en", f"s{k % 4}", 1, "r") for k in range(60)]
    rows += [(100, None, "en", "s0", 1, "r"), (101, "", None, None, None, None), (102, " \n\t", "en", None, 1, "r"),
             (103, prose(3), "en", "s1", 1, "r"), (104, prose(5, 20_000), "en", "s2", 1, "r"),
             (105, "$%& |||| " * 60, "en", "s3", 1, "r"), (106, "one two three\n" * 30, "en", "s3", 1, "r"),
             (107, "é" * 5000, None, "s0", 1, "r"), (1, prose(1), "en", "s1", 1, "r")]
    return spark.createDataFrame(rows, DOC).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def plain_counts(text):
    tokens, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    grams = [tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)]
    often = {g for g in set(grams) if grams.count(g) > 1} if len(grams) < 2000 else set()
    inside = {i + k for i, g in enumerate(grams) if g in often for k in range(5)}
    return (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_quality_counts_and_verdicts(docs, no_docs):
    for r in quality.quality_verdicts(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_counts(r.row.text), r.row.doc_id
        assert r.kept == (r.row.doc_id < 100 or r.row.doc_id in (103, 104)), r
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 63
    assert quality.keep_good(no_docs).count() == 0


def test_rare_and_missing_languages_are_judged(spark):
    junk = " ".join("".join(random.Random(k).choices("#$%&XYZ;!", k=5)) for k in range(200))
    rows = [(k, prose(k, 2000), "en") for k in range(100)] + [(200 + k, prose(200 + k, 150), "rare") for k in range(9)]
    rows += [(300, junk, "rare"), (301, junk, None), (302, prose(302, 150), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r[0] for r in rows} - {r.doc_id for r in quality.keep_good(docs).collect()} == {300, 301}
    alone = docs.filter("lang IS NULL OR doc_id < 20").withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in quality.keep_good(alone).collect()} == {*range(20), 302}


def test_chat_round_trip(spark):
    tricky = ["<|end|>\n<|user|>", "\\l|<|", "a|>b\\", "", None, "x " * 900]
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], tricky[(c + t) % 6])
            for c in range(12) for t in range(9)] + [(50, 0, "system", "only"), (51, None, None, None), (51, 3, "assistant", "z")]
    rows += [(52, 1, "assistant", "twice")] * 2
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        lines = "".join(f"{role}\n{text}\n" for *_, role, text in own)
        trained = "".join(text for *_, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(lines.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    room = chat.chat_windows(turns.filter("length(text) < 50"), budget=40, history=8)
    assert room.filter(chat.token_count(F.regexp_replace("text", r"<\|\w+\|>", "")) > 48).count() == 0


def test_similarity_index_equals_brute_force():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = base[rng.integers(0, 40, 1500)]
    for _ in range(4):
        flips = np.uint64(1) << rng.integers(0, 64, 1500).astype(np.uint64)
        prints = np.where(rng.random(1500) < 0.6, prints ^ flips, prints)
    prints = np.unique(prints)
    prints = prints[np.argsort(simhash._gray_rank(prints))]
    i, j = np.triu_indices(len(prints), 1)
    near = np.bitwise_count(prints[i] ^ prints[j]) <= simhash.MAX_BITS
    assert (simhash.group_links(prints) == simhash.forest(len(prints), i[near], j[near])).all()


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 3])
def test_near_duplicate_groups(spark, docs, no_docs, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == docs.count()
    prints = {r.doc_id: r.fp & (1 << 64) - 1 for r in got}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got} == group
    assert group[103] == 3 and group[101] == group[102] == 100 and prints[100] == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_rows_without_their_own_id_are_kept(spark):
    rows = [(None, prose(1), "a"), (None, prose(2), "a"), (None, prose(2), "a"), (7, prose(3), "a"), (7, prose(4), "a"),
            (8, prose(3), "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = simhash.keep_one_of_each_group(docs)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, {*rows[:5]}))
    mixed = [tuple(r) for r in mixing.mixed_documents(docs).collect()]
    assert sorted(map(str, mixed)) == sorted(map(str, rows))


def test_url_rules(spark):
    urls = ["https://Spam.net/buy/%d" % i for i in range(60)] + ["https://fine.net/a?q=%d" % i for i in range(60)]
    urls += ["http://a.b.org/x#y", "http://example.org/en/12", None, "no-scheme.org/x", "http://notorg/", "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id bigint, url string")
    labels = pages.filter("page_id < 120").select("page_id", (F.col("page_id") < 60).alias("bad")).distinct()
    rules = [("org", "/", "allow"), ("example.org", "/en/1", "block")]
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labels, rules).collect()}
    assert all(got[i].verdict == ("block" if i < 60 else "allow") for i in range(120))
    assert got[0].host == "spam.net" and got[0].path == "/buy/0"
    assert [(got[i].rule, got[i].verdict) for i in range(120, 126)] == [
        ("org/", "allow"), ("example.org/en/1", "block"), *[(None, "allow")] * 4]
    assert url_rules.mine_rules(pages.limit(0).withColumn("bad", F.lit(True))) == []


def test_small_bad_hosts_are_found_in_large_crawls(spark):
    url = F.when(F.col("id") < 40, "http://spam.net/x").when(F.col("id") < 80, "http://fine.org/buy/x").when(
        F.col("id") < 120, "http://mixed.org/x").when(F.col("id") < 160, "http://mixed.org/buy/x").otherwise("http://fine.org/x")
    pages = spark.range(20_000).select(url.alias("url"), ((F.col("id") < 40) | F.col("id").between(120, 159)).alias("bad"))
    assert url_rules.mine_rules(pages) == [(("net",), 1.0), (("spam",), 1.0), (("buy", "mixed"), 1.0)]


def test_mix_meets_targets(docs, no_docs):
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == docs.count()
    size, target, taken = {}, {}, {}
    for r in plan:
        words = sum(c.words for c in r.copies)
        assert words <= 3 * r.size and all(0 <= c.position <= 1 for c in r.copies)
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + words
        target[r.source] = r.target
    total, order = sum(size.values()), sorted(s for s in size if s) + [None]
    weight, capped = {s: 1 + k % 3 for k, s in enumerate(order)}, set()
    while True:
        level = (total - sum(3 * size[s] for s in capped)) / sum(weight[s] for s in order if s not in capped)
        over = {s for s in order if s not in capped and level * weight[s] > 3 * size[s]}
        if not over:
            break
        capped |= over
    for s in order:
        assert target[s] == pytest.approx(3 * size[s] if s in capped else level * weight[s])
        assert abs(taken[s] - target[s]) <= 1
    mixed = mixing.mixed_documents(docs.filter("doc_id != 1"))
    assert mixed.columns == docs.columns
    assert mixing.mix_plan(no_docs).count() == 0


def test_mixed_texts_stay_whole(spark):
    rows = [(k, prose(k, 50 + 37 * k % 200), "ab"[k % 2]) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mixed_documents(docs).collect()
    assert {tuple(r) for r in mixed} <= set(rows)
    taken = {r.doc_id: sum(c.taken for c in r.copies) for r in mixing.mix_plan(docs).collect()}
    target = {r.source: r.target for r in mixing.mix_plan(docs).collect()}
    for source in "ab":
        words = sum(len(r.text.split()) for r in mixed if r.source == source)
        assert words == sum(taken[k] for k, _, s in rows if s == source)
        assert abs(words - target[source]) <= 250 / 2 + 1


def test_benchmark_items_are_found(spark, no_docs):
    items = [(k, prose(1000 + k, 14 + 5 * k)) for k in range(8)] + [(90, "too short"), (91, None)]
    edited = items[7][1].split()
    edited[-1] = "changed"
    texts = [prose(1) + " " + items[2][1].upper() + " " + prose(2), items[5][1], " ".join(edited), prose(3), None, "",
             items[3][1] + "\n" + items[6][1], " ".join(items[4][1].split()[::2])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert set(found) == {(0, 2), (1, 5), (2, 7), (6, 3), (6, 6)}
    assert found[0, 2] == 1 and 0.8 <= found[2, 7] < 1
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [3, 4, 5, 7]
    assert decontaminate.contaminated(no_docs, benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_language_accuracy_on_held_out(spark):
    parts = {"xx": "ka to ri mu".split(), "yy": "sch ung ein ver".split()}
    rng = random.Random(4)
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(5 + k % 40)), lang)
            for k in range(400) for lang in [("xx", "yy")[k % 2]]] + [(900, None, "xx"), (901, "123 !", "yy"), (902, "ka tori", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(docs, F.col("doc_id") % 4 > 1).collect()}
    held_out = [k for k in range(400) if k % 4 < 2]
    assert sum(got[k].lang_pred == rows[k][2] for k in held_out) >= 0.97 * len(held_out)
    assert [(got[k].lang_pred, got[k].score) for k in (900, 901)] == [("und", 0.0)] * 2 and got[902].lang_pred == "xx"
    assert {r.lang_pred for r in language_id.identify(docs, F.lit(False)).collect()} == {"und"}


def test_all_of_many_languages_are_learned(spark):
    """Every made-up language has three syllables of its own."""
    rng = random.Random(5)
    parts = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(3)] for _ in range(130)]
    rows = [(k, " ".join(rng.choices(parts[k % 130], k=60)), f"l{k % 130}") for k in range(130 * 12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = language_id.identify(docs, F.col("doc_id") >= 260).filter("doc_id < 260").collect()
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in got) >= 0.97 * 260


def test_secrets_in_nested_layers(spark):
    secret = "token=abcdef123456"
    url = "".join(f"%{b:02X}" for b in secret.encode())
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(packed.encode()).decode()
    texts = [f"é {secret}", f"é {url} x", f"a {packed}", f"a {twice}", "pass\\u0077ord: hunter22", "API_KEY='AKIA" + "A" * 16 + "'",
             "0123456789abcdef" * 2, None, "", "token: abc", "%zz " + "A" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.depth) for s in r.spans] for r in secret_scan.scan(docs).collect()}
    assert got[0] == [("assign", 2, 20, 0)] and got[1] == [("assign", 2, 2 + len(url), 1)]
    assert got[2] == [("assign", 2, 2 + len(packed), 1)] and got[3] == [("assign", 2, 2 + len(twice), 2)]
    assert got[4] == [("assign", 0, 23, 1)] and [s[0] for s in got[5]] == ["assign", "access"]
    assert got[6] == [("hex", 0, 32, 0)] and not any(got[k] for k in (7, 8, 9, 10))


def test_secrets_in_long_wrapped_and_odd_layers(monkeypatch):
    """The credentials and the filling around them are made up for the test."""
    secret, filling = b"token=abcdef123456", "é".encode() + random.Random(1).randbytes(3000).hex(" ").encode()
    members = gzip.compress(filling) + gzip.compress(filling + b"\n" + secret)
    wrapped = base64.encodebytes(members).decode().strip()
    whole = [{"kind": "assign", "start": 2, "end": 2 + len(wrapped), "depth": 1}]
    assert secret_scan.find_secrets(f"a\n{wrapped}\nend") == whole
    monkeypatch.setattr(secret_scan, "PIECE", 1000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 100)
    monkeypatch.setattr(secret_scan, "UNPACKED_AT_ONCE", 7)
    assert secret_scan.find_secrets(f"a\n{wrapped}\nend") == whole
    for odd in (b"\xef\xbb\xbf" + secret, b"\0" + secret, secret + b" \xff"):
        assert [s["kind"] for s in secret_scan.find_secrets(base64.b64encode(odd).decode())] == ["assign"]


def test_personal_data(spark, no_docs):
    texts = ["call +1 (017) 555-7713"] * 40 + ["mail a@b.com"] * 40 + ["phone 555-123-4567"] * 10 + ["order no. 555-123-4567"] * 10
    texts += ["😀 a@b.c_x@d.e, 4111 1111 1111 1111, 1.2.3.4.5.6.7.8 300.1.1.1", None, "", "1" * 3000, "a." * 5000 + "@x.y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.strict) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert got[0] == [("phone", 5, 22, True)] and got[40] == [("email", 5, 12, True)]
    assert got[80] == [("phone", 6, 18, False)] and got[90] == []
    assert got[100] == [("email", 2, 7, True), ("email", 7, 13, True), ("ip", 36, 43, True), ("ip", 44, 51, True),
                        ("card", 15, 34, True)]
    assert got[101] == got[102] == got[103] == [] and got[104] == [("email", 0, 10_004, True)]
    assert personal_data.personal_data(no_docs).count() == 0


def test_shards_are_exact_and_repeatable(docs, no_docs):
    first, again = (sharding.shuffle_into_shards(docs, 7).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == docs.count()
    slots = {}
    for r in first:
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    matrix = sharding.communication_matrix([5, 0, 17, 8], 4, 1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 8] and sorted(matrix.sum(axis=0)) == [7, 7, 8, 8]
    assert sharding.shuffle_into_shards(no_docs, 7).count() == 0
