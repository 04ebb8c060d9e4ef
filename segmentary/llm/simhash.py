"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints are majority votes over the 64-bit hashes of three-word shingles.
Two fingerprints link when they differ in at most three bits, and linked ones
form groups.

The index's top level needs no comparison: of four 16-bit parts, two linked
fingerprints share at least one, so fingerprints meet under each of their four
masked patterns. A crowded pattern is refined by a part of its other bits in the
same way, which bounds every group. Inside a group, fingerprints sorted by Gray
rank form a tree whose nodes keep the bits that all their members share. Pairs
of nodes are compared from the root down; the differences between shared bits
add up, and a pair of nodes with more than three is dropped with all its
members. Each group gives back a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.llm.text import ROW_KEY, keyed
from segmentary.operators.components import connected_components
from segmentary.runtime import cut_lineage

SHINGLE = 3
MAX_BITS = 3
SEED = 42
# Patterns with more fingerprints are refined; four refinements leave 20 free bits at most.
CROWDED = 50_000
REFINEMENTS = 4
LEAF = 16
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes | None) -> int:
    """SimHash of a UTF-8 text with A-Z lower-cased; 0 if it has no word."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) < SHINGLE:
        return xxhash.xxh64_intdigest(b" ".join(tokens), SEED)
    n = len(tokens) - SHINGLE + 1
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        part = tokens[start:start + HASHES_AT_ONCE + SHINGLE - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED)
                           for s in zip(*(part[k:] for k in range(SHINGLE)))], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, ids: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``ids`` and fp for every row of ``docs`` (ids, text); all are bigints, and fp holds the 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            prints = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None) for t in texts],
                              dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ids), pa.array(prints.view(np.int64))], [*ids, "fp"])

    return docs.select(*ids, "text").mapInArrow(run, ", ".join(f"{c} bigint" for c in (*ids, "fp")))


def _gray_rank(x: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` nodes reaches over the links a-b."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    return label


def _tree(fps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the leaves up: the bits that all members of a node share, and their values."""
    ones = np.bitwise_and.reduceat(fps, np.arange(0, len(fps), LEAF))
    some = np.bitwise_or.reduceat(fps, np.arange(0, len(fps), LEAF))
    levels = [(~(ones ^ some), ones)]
    while len(ones) > 1:
        starts = np.arange(0, len(ones), 4)
        ones, some = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(some, starts)
        levels.append((~(ones ^ some), ones))
    return levels


def group_links(fps: np.ndarray) -> np.ndarray:
    """Component label of each of a group's fingerprints, which come in Gray order."""
    n, levels = len(fps), _tree(fps)
    label = np.arange(n)
    zero = np.zeros(1, dtype=np.int64)
    # Pairs of nodes with the shared bits compared so far and the differences found in them.
    work = [(len(levels) - 1, zero, zero, np.zeros(1, dtype=np.uint64), np.zeros(1, dtype=np.uint8))]
    while work:
        depth, a, b, seen, apart = work.pop()
        shared, value = levels[depth]
        both = shared[a] & shared[b]
        apart = apart + np.bitwise_count((value[a] ^ value[b]) & both & ~seen)
        near = apart <= MAX_BITS
        a, b, seen, apart = a[near], b[near], both[near], apart[near]
        fan, below = (4, len(levels[depth - 1][0])) if depth else (LEAF, n)
        i, j = (np.repeat(x, fan * fan) * fan for x in (a, b))
        i += np.tile(np.repeat(np.arange(fan), fan), len(a))
        j += np.tile(np.arange(fan), fan * len(a))
        good = (i <= j) & (j < below) if depth else (i < j) & (j < below)
        if not depth:
            i, j = i[good], j[good]
            close = np.bitwise_count(fps[i] ^ fps[j]) <= MAX_BITS
            i, j = label[i[close]], label[j[close]]
            label = forest(n, i, j)[label]
            continue
        seen, apart = np.repeat(seen, fan * fan)[good], np.repeat(apart, fan * fan)[good]
        i, j = i[good], j[good]
        step = PAIRS_AT_ONCE // (LEAF * LEAF)
        for s in range(0, len(i), step):
            cut = slice(s, s + step)
            work.append((depth - 1, i[cut], j[cut], seen[cut], apart[cut]))
    return label


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (u, v) within groups; rows come sorted by group, and a group may span batches."""
    def links(mask: np.ndarray, value: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        fp = fp.view(np.uint64)
        new = np.r_[True, (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])]
        group = np.cumsum(new)
        order = np.lexsort((_gray_rank(fp), group))
        fp, starts = fp[order], np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(fp)])
        # Small groups are single leaves: compare each member with those 1, 2, ... places on.
        small = np.repeat(sizes <= LEAF, sizes)
        a, b = [], []
        for k in range(1, LEAF):
            i = np.flatnonzero(small[:-k] & (group[k:] == group[:-k])) if k < len(fp) else np.zeros(0, dtype=int)
            i = i[np.bitwise_count(fp[i] ^ fp[i + k]) <= MAX_BITS]
            a.append(i)
            b.append(i + k)
        label = forest(len(fp), np.concatenate(a), np.concatenate(b))
        for s, size in zip(starts[sizes > LEAF], sizes[sizes > LEAF]):
            label[s:s + size] = s + group_links(fp[s:s + size])
        linked = label != np.arange(len(fp))
        return pa.RecordBatch.from_arrays(
            [pa.array(fp[linked].view(np.int64)), pa.array(fp[label[linked]].view(np.int64))], ["u", "v"])

    rest = [np.zeros(0, dtype=np.int64)] * 3
    for batch in batches:
        rows = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns)]
        if not len(rows[0]):
            continue
        last = int(np.argmax((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])))
        rest = [r[last:] for r in rows]
        if last:
            yield links(*(r[:last] for r in rows))
    if len(rest[0]):
        yield links(*rest)


def _bits(free: int, part: int, parts: int = 4) -> int:
    """Mask of one of ``parts`` near equal runs of the set bits of ``free``."""
    places = [i for i in range(64) if free >> i & 1]
    return sum(1 << i for i in places[len(places) * part // parts:len(places) * (part + 1) // parts])


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints ``fp`` within ``MAX_BITS`` of each other."""
    groups, masks, done = prints.select(F.lit(0).cast("bigint").alias("mask"), "fp"), [0], []
    for level in range(REFINEMENTS + 1):
        finer = {m: [m | _bits(~m & (1 << 64) - 1, k) for k in range(4)] for m in masks}
        options = F.create_map(*[x for m, subs in finer.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(s)) for s in subs]))])
        groups = groups.select(F.explode(options[F.col("mask")]).alias("mask"), "fp").withColumn(
            "value", F.col("fp").bitwiseAND(F.col("mask")))
        masks = sorted({s for subs in finer.values() for s in subs})
        if level == REFINEMENTS:
            done.append(groups)
            break
        crowded = cut_lineage(groups.groupBy("mask", "value").count().filter(F.col("count") > CROWDED).drop("count"))
        if crowded.isEmpty():
            done.append(groups)
            break
        done.append(groups.join(crowded, ["mask", "value"], "left_anti"))
        groups = cut_lineage(groups.join(crowded, ["mask", "value"]))
    links = None
    for part in done:
        found = part.select("mask", "value", "fp").repartition("mask", "value").sortWithinPartitions(
            "mask", "value").mapInArrow(_links, "u bigint, v bigint")
        links = found if links is None else links.unionByName(found)
    return links.distinct()


def with_components(prints: DataFrame) -> DataFrame:
    """Add ``component``, the same for all fingerprints of a group, to rows with distinct ``fp``."""
    edges = cut_lineage(near_links(prints).select(F.lit(0).alias("run"), "u", "v"))
    nodes = edges.select("run", F.explode(F.array("u", "v")).alias("node")).distinct()
    groups = connected_components(nodes, edges).select(F.col("node").alias("fp"), "component")
    return prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id in the document's group. Documents
    without words share fingerprint zero. Equal fingerprints are indexed once, so
    thousands of copies cost no more than one.
    """
    found = cut_lineage(fingerprints(docs))
    members = with_components(cut_lineage(found.groupBy("fp").agg(F.min("doc_id").alias("first_id"))))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = members.join(smallest, "component").select("fp", "component_id")
    return found.join(labels, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns: the one with the smallest doc_id.

    Rows are told apart by all their columns, so doc_id may be NULL, which comes
    last, or shared by different texts.
    """
    rows = keyed(docs)
    found = fingerprints(rows.select(*ROW_KEY, "row.doc_id", "row.text"), [*ROW_KEY, "doc_id"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)).alias("first")
    members = with_components(cut_lineage(found.groupBy("fp").agg(first)))
    chosen = members.groupBy("component").agg(F.min("first").alias("first")).select("first.*").select(*ROW_KEY)
    return rows.join(chosen, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY).select("row.*")
