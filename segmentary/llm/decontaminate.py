"""Benchmark decontamination by SimHash over windows as long as the benchmark's items.

Words are lower-cased runs of letters and digits. For every item length, windows
of that many words slide over the documents. A window's SimHash is looked up in
a multi-index: the 64 bits are cut into four blocks, and a fingerprint within
``RADIUS`` bits of an item's has a block within a fourth of the radius, so no
such pair is missed. An exact similarity of the shingles, weighted by how often
each occurs, then decides.

A window can only be similar enough if enough of its shingles occur in items of
its length, so only such windows are fingerprinted; all others are ruled out by
a lookup per word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.llm.text import ROW_KEY, keyed

SHINGLE = 5
SIMILARITY = 0.8
# Two windows with similarity 0.8 differ in about 10 of 64 bits; 19 is three deviations more.
RADIUS = 19
BLOCKS = 4
# Items are matched in sets of about this many words; each set is sent to all tasks.
WORDS_AT_ONCE = 1_000_000
TABLE_BITS = 22
SHINGLES_AT_ONCE = 1 << 16


def word_hashes(text: Column) -> Column:
    tokens = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(tokens, lambda w: F.xxhash64(w))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of every run of ``SHINGLE`` words, from the words' hashes."""
    n = max(0, len(words) - SHINGLE + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE):
        out = (out ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def window_prints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(shingles) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, dtype=np.int32, out=sums[1:])
    votes = sums[starts + size] - sums[starts]
    return np.packbits(2 * votes > size, axis=1, bitorder="little").view("<u8").ravel()


class ItemIndex:
    """A set of benchmark items with their shingles and the block index of their fingerprints."""

    def __init__(self, items: list[tuple[int, list[int]]]):
        shingles = [shingle_hashes(np.array(words, dtype=np.int64).view(np.uint64)) for _, words in items]
        found = [k for k, s in enumerate(shingles) if len(s)]
        self.ids = [items[k][0] for k in found]
        self.shingles = [shingles[k] for k in found]
        self.weights = [Counter(s.tolist()) for s in self.shingles]
        owned = sorted({(h, len(s)) for s in self.shingles for h in s.tolist()})
        # Sorted shingles, each repeated for every item length that it occurs in.
        self.known = np.array([h for h, _ in owned], dtype=np.uint64)
        self.lengths = np.array([n for _, n in owned], dtype=np.int64)
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[self.known >> np.uint64(64 - TABLE_BITS)] = True
        prints = np.array([window_prints(s, np.zeros(1, dtype=int), len(s))[0] for s in self.shingles], dtype=np.uint64)
        self.prints = prints
        width = 64 // BLOCKS
        near = [0] + [sum(1 << b for b in c) for r in range(1, RADIUS // BLOCKS + 1) for c in combinations(range(width), r)]
        self.near = np.array(near, dtype=np.uint64)
        self.blocks = []
        for k in range(BLOCKS):
            values = self.block(prints, k)
            order = np.argsort(values, kind="stable")
            self.blocks.append((values[order], order))

    @staticmethod
    def block(prints: np.ndarray, k: int) -> np.ndarray:
        width = 64 // BLOCKS
        return (prints >> np.uint64(k * width)) & np.uint64((1 << width) - 1)

    def candidates(self, fingerprint: np.uint64) -> np.ndarray:
        """Items whose fingerprint is within ``RADIUS`` bits."""
        found = []
        for k, (values, order) in enumerate(self.blocks):
            wanted = self.block(fingerprint, k) ^ self.near
            low, high = np.searchsorted(values, wanted), np.searchsorted(values, wanted, side="right")
            found += [order[a:b] for a, b in zip(low[high > low], high[high > low])]
        items = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=int)
        return items[np.bitwise_count(self.prints[items] ^ fingerprint) <= RADIUS]

    def hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of shingles that occur in an item, once for each length of such items."""
        place = np.flatnonzero(self.table[shingles >> np.uint64(64 - TABLE_BITS)])
        low = np.searchsorted(self.known, shingles[place])
        count = np.searchsorted(self.known, shingles[place], side="right") - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(place, count), self.lengths[np.repeat(low, count) + within]

    @staticmethod
    def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[int, np.uint64]]:
        """Each start with its window's fingerprint; a stretch of the text at a time is expanded to bits."""
        for part in np.split(starts, np.flatnonzero(np.diff(starts // SHINGLES_AT_ONCE)) + 1):
            yield from zip(part.tolist(), window_prints(shingles[part[0]:part[-1] + size], part - part[0], size))

    def matches(self, shingles: np.ndarray, place: np.ndarray, length: np.ndarray) -> dict[int, tuple[float, int]]:
        """Items found in a document: the best similarity and the first word of its window."""
        best: dict[int, tuple[float, int]] = {}
        for item_size in np.unique(length).tolist():
            size = min(item_size, len(shingles))
            needed = SIMILARITY / (1 + SIMILARITY) * (size + item_size)
            own = place[length == item_size]
            if len(own) < needed:
                continue
            hit = np.zeros(len(shingles) + 1, dtype=np.int64)
            hit[own + 1] = 1
            sums = np.cumsum(hit)
            starts = np.flatnonzero(sums[size:] - sums[:-size] >= needed - 1e-9)
            if not len(starts):
                continue
            for start, fingerprint in self.fingerprints(shingles, starts, size):
                window = Counter(shingles[start:start + size].tolist())
                for item in self.candidates(fingerprint).tolist():
                    common = sum((window & self.weights[item]).values())
                    similarity = common / (size + len(self.shingles[item]) - common)
                    if similarity >= SIMILARITY and similarity > best.get(item, (0.0, 0))[0]:
                        best[item] = (similarity, start)
        return best


def contaminated(docs: DataFrame, benchmark: DataFrame, ids: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(*ids, item_id, similarity, first_word) for each benchmark item found in ``docs``.

    ``docs`` has text and ``ids``, which are bigints; ``benchmark`` has (item_id, text). Items with
    fewer than five words have no shingle and match nothing, as do NULL and empty
    texts. The best window counts, the first one of equals; a document shorter than an item
    is compared as a whole. Repeated rows repeat their matches.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).distinct()
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    n_sets = max(1, -(-total // WORDS_AT_ONCE))
    rows = docs.select(*ids, word_hashes(F.col("text")).alias("words"))
    out = None
    for k in range(n_sets):
        part = items.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(n_sets)) == k).orderBy("item_id", "words")
        found = rows.mapInArrow(_search(ItemIndex([(r["item_id"], r["words"]) for r in part.collect()]), ids),
                                ", ".join(f"{c} bigint" for c in ids) + ", item_id bigint, similarity double, first_word bigint")
        out = found if out is None else out.unionByName(found)
    return out


def _search(index: ItemIndex, ids: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            shingles = shingle_hashes(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            found = []
            if len(index.ids) and len(shingles):
                place, length = index.hits(shingles)
                row = np.searchsorted(ends, place, side="right") - 1
                # A shingle that runs over a document's end belongs to none.
                whole = place + SHINGLE <= ends[row + 1]
                place, length, row = place[whole], length[whole], row[whole]
                cuts = np.flatnonzero(np.diff(row)) + 1
                for p, n in zip(np.split(place, cuts), np.split(length, cuts)):
                    if len(p):
                        r = int(np.searchsorted(ends, p[0], side="right")) - 1
                        own = shingles[ends[r]:ends[r + 1] - SHINGLE + 1]
                        found += [(r, index.ids[i], s, w)
                                  for i, (s, w) in sorted(index.matches(own, p - ends[r], n).items())]
            row, *columns = [pa.array([f[c] for f in found], kind) for c, kind in enumerate(
                (pa.int64(), pa.int64(), pa.float64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(row) for c in ids), *columns], [*ids, "item_id", "similarity", "first_word"])

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` in which no benchmark item is found, with all their columns.

    Rows are told apart by all their columns, so doc_id may be NULL or shared.
    """
    rows = keyed(docs)
    leaks = contaminated(rows.select(*ROW_KEY, "row.text"), benchmark, ROW_KEY).select(*ROW_KEY).distinct()
    return rows.join(leaks, ROW_KEY, "left_anti").select("row.*")
