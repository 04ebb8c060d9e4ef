"""Near-duplicate documents by MinHash, for word shingles with a Jaccard similarity of 0.8 or more.

1. A document's set holds its distinct four-word shingles. Documents with equal sets
   are one entry from here on, so thousands of copies cost no more than one.
2. An entry's signature holds the minima of 160 universal hash functions over its
   set, in 32 bands of five. Entries that agree on a band share a bucket; two with
   a similarity of 0.8 miss each other in all bands with a chance of 3 in a million.
   Buckets with the same members are read once.
3. In a bucket, pairs are taken by falling agreement of their signatures and
   confirmed on their full sets. A pair that confirmed links already join is passed
   over, and a bucket gives back at most one row for each member, not all pairs.
4. Links become groups by alternating large-star and small-star steps.

A crowded bucket is split. Each part is compared with itself and with a few leaders
of the bucket, which joins nearly all of a large group. What is then still apart from
the bucket's largest group is compared with all its members, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.llm.simhash import forest
from segmentary.llm.tokens import mix, shingle_set, word_hashes
from segmentary.operators.components import connected_components
from segmentary.runtime import cut_lineage

SHINGLE = 4
PERCENT = 80
BANDS = 32
BAND_ROWS = 5
# Signatures of pairs that are similar enough agree less with a chance of 1 in 10^8.
LEAST_AGREEMENT = 0.62
CROWDED = 2048
PART = 1024
LEADERS = 256
_SHINGLES_AT_ONCE = 512
_random = np.random.default_rng(4)
_FACTORS = _random.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)
_SIGNED = "set_a bigint, set_b bigint, n_shingles bigint, bands array<bigint>, signature binary"


def text_set(text: bytes | None) -> np.ndarray:
    """Hashes of the distinct shingles of a text with A-Z lower-cased; none without words."""
    return shingle_set(word_hashes(text, fold_case=True), SHINGLE)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over a set that isn't empty."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    room = np.empty(len(_FACTORS) * min(len(keys), _SHINGLES_AT_ONCE), np.uint32)
    for start in range(0, len(keys), _SHINGLES_AT_ONCE):
        part = keys[start:start + _SHINGLES_AT_ONCE]
        values = room[:len(low) * len(part)].reshape(len(low), -1)
        np.multiply(_FACTORS, part, out=values)
        np.add(values, _TERMS, out=values)
        np.minimum(low, values.min(axis=1), out=low)
    return low


def _signed(text: bytes | None) -> tuple:
    shingles = text_set(text)
    if not len(shingles):
        return 0, 0, 0, [], b""
    both = [mix(shingles + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64) for k in (1, 2)]
    low = minima(shingles)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in low.reshape(BANDS, BAND_ROWS).T:
        bands = mix(bands + row)
    return *both, len(shingles), bands.view(np.int64), (low >> np.uint32(8)).astype(np.uint8).tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, two hashes of the text, two of its set, the set's size, bands and signature for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(_signed(t.as_buffer().to_pybytes() if t.is_valid else None) for t in batch.column("text")))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(list(c), t) for c, t in zip(found, types)]
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], *columns], [*batch.schema.names[:3], "set_a", "set_b", "n_shingles", "bands", "signature"])

    return _with_text_key(docs.select("doc_id", "text")).mapInArrow(run, f"doc_id bigint, text_a bigint, text_b bigint, {_SIGNED}")


def _with_text_key(docs: DataFrame) -> DataFrame:
    keys = [F.xxhash64(F.lit(k), "text").alias(c) for k, c in enumerate(("text_a", "text_b"))]
    return docs.select(*[c for c in docs.columns if c != "text"], *keys, "text")


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= PERCENT * (len(both) - shared)


def bucket_links(prints: np.ndarray, sets: list[np.ndarray], group: np.ndarray) -> list[tuple[int, int]]:
    """Groups of a bucket, numbered from 0, that confirmed links join: (group, smallest group that it reaches)."""
    pairs, agreement = [], []
    for i in range(len(prints) - 1):
        same = (prints[i + 1:] == prints[i]).mean(axis=1, dtype=np.float32)
        near = np.flatnonzero((same >= LEAST_AGREEMENT) & (group[i + 1:] != group[i]))
        pairs.append(np.stack([np.full(len(near), i), near + i + 1]))
        agreement.append(same[near])
    if not pairs:
        return []
    a, b = np.concatenate(pairs, axis=1)[:, np.argsort(-np.concatenate(agreement), kind="stable")]
    reached = np.arange(group.max() + 1)
    while len(a):
        found = [(i, j) for i, j in zip(a[:len(prints)].tolist(), b[:len(prints)].tolist()) if _similar(sets[i], sets[j])]
        a, b = a[len(prints):], b[len(prints):]
        if found:
            u, v = group[np.array(found).T]
            reached = forest(len(reached), reached[u], reached[v])[reached]
            apart = reached[group[a]] != reached[group[b]]
            a, b = a[apart], b[apart]
    return [(g, r) for g, r in enumerate(reached.tolist()) if g != r]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _all_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (u, v) between groups in rows (bucket, part, group, signature, text) that come sorted by bucket and part."""
    for _, members in groupby(_rows(batches), key=itemgetter(0, 1)):
        _, _, groups, prints, texts = zip(*members)
        names, group = np.unique(groups, return_inverse=True)
        if len(names) == 1:
            continue
        links = bucket_links(np.array([np.frombuffer(p, np.uint8) for p in prints]), [text_set(t.encode()) for t in texts], group)
        if links:
            u, v = names[np.array(links).T]
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])


def _links(parts: DataFrame, entries: DataFrame) -> DataFrame:
    """Links between the groups of every (bucket, part) of ``parts`` (bucket, part, id, group)."""
    full = parts.join(entries, "id").select("bucket", "part", "group", "signature", "text")
    found = full.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(_all_links, "u bigint, v bigint")
    return cut_lineage(found.distinct().select(F.lit(0).alias("run"), "u", "v"))


def _buckets(sets: DataFrame) -> DataFrame:
    """(bucket, id, n) for buckets of two or more; of buckets with the same members, one is kept."""
    members = sets.select("id", F.explode("bands").alias("bucket"))
    several = members.groupBy("bucket").agg(
        F.count("*").alias("n"), *[F.bit_xor(F.xxhash64(F.lit(k), "id")).alias(f"_{k}") for k in range(2)]).filter("n > 1")
    distinct = several.groupBy("n", "_0", "_1").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    return members.join(distinct, "bucket")


def _parts(buckets: DataFrame) -> DataFrame:
    """Deal crowded buckets into parts; a bucket's leaders, a random choice, are in each of its parts."""
    count = F.when(F.col("n") > CROWDED, F.ceil(F.col("n") / PART)).otherwise(1).cast("int")
    chance = F.pmod(F.xxhash64(F.lit(7), "id"), F.col("n"))
    own = F.array(F.pmod(F.xxhash64("id"), count).cast("int"))
    part = F.when(chance < LEADERS, F.sequence(F.lit(0), count - 1)).otherwise(own)
    return buckets.select("bucket", F.explode(part).alias("part"), "id", F.col("id").alias("group"))


def _rest_parts(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """For crowded buckets: the members outside the largest group against all members, in blocks."""
    members = buckets.filter(F.col("n") > CROWDED).join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    sizes = members.groupBy("bucket", "n", "group").count()
    largest = sizes.groupBy("bucket", "n").agg(F.max_by("group", "count").alias("largest"), F.max("count").alias("most"))
    open_buckets = largest.filter("most < n").select(
        "bucket", "largest", F.ceil(F.col("n") / PART).cast("int").alias("columns"),
        F.ceil((F.col("n") - F.col("most")) / PART).cast("int").alias("lines"))
    rows = members.join(open_buckets, "bucket")
    column, line = (F.pmod(F.xxhash64(F.lit(k), "id"), F.col(c)).cast("int") for k, c in ((1, "columns"), (2, "lines")))
    as_member = F.transform(F.sequence(F.lit(0), F.col("lines") - 1), lambda r: r * F.col("columns") + column)
    as_rest = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: line * F.col("columns") + c)
    places = F.when(F.col("group") == F.col("largest"), as_member).otherwise(F.array_union(as_member, as_rest))
    return rows.select("bucket", F.explode(places).alias("part"), "id", "group")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id in the document's group. NULL and empty
    texts have no shingle and stand alone. Repeated rows are in one group; a NULL
    doc_id comes back with the smallest doc_id of its group, if there is one.
    """
    found = cut_lineage(signatures(docs))
    keys = ["set_a", "set_b", "n_shingles"]
    # Copies share a set, so that this count of distinct sets is taken where the rows lie first.
    sets = cut_lineage(found.filter("n_shingles > 0").groupBy(*keys).agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("text_a", "text_b", "bands", "signature")).alias("s"),
    ).select(*keys, "first_id", "s.*", F.monotonically_increasing_id().alias("id")))
    buckets = cut_lineage(_buckets(sets))
    needed = sets.join(buckets.select("id").distinct(), "id", "left_semi").select("id", "text_a", "text_b", "signature")
    entries = cut_lineage(_with_text_key(docs.select("text")).groupBy("text_a", "text_b").agg(F.first("text").alias("text")).join(
        needed, ["text_a", "text_b"]).select("id", "signature", "text"))
    edges = _links(_parts(buckets), entries)
    groups = _groups(edges)
    if not buckets.filter(F.col("n") > CROWDED).isEmpty():
        rest = _links(_rest_parts(buckets, groups), entries)
        if not rest.isEmpty():
            groups = _groups(cut_lineage(edges.unionByName(rest)))
    labelled = sets.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    smallest = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    result = found.join(labelled.join(smallest, "group").select(*keys, "component_id"), keys, "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", alone.alias("component_id"))


def _groups(edges: DataFrame) -> DataFrame:
    nodes = edges.select("run", F.explode(F.array("u", "v")).alias("node")).distinct()
    return cut_lineage(connected_components(nodes, edges).select(F.col("node").alias("id"), F.col("component").alias("group")))
