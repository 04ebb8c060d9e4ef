"""Periodic runs: stretches of a text that repeat the same words again and again.

A run is a stretch of words with smallest period q (words q apart are equal) and a
length of at least ``COPIES`` periods and ``LEAST`` words, which can't be extended.

Words q apart agree over at least three periods in such a run. Lags are searched by
powers of two: for lags from s to 2s, an index of 2s-grams gives each occurrence and
the next one as a seed, because such a gram comes back after exactly one period. Each
seed is extended both ways along its lag, unless the table of the furthest word
covered for that lag shows that an earlier seed did so. An index only keeps positions whose
shorter gram occurs again, so ordinary texts are done after the first few sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.llm.tokens import word_hashes

COPIES = 4
LEAST = 6
Run = tuple[int, int, int]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        differs = np.flatnonzero(a[done:min(n, done + step)] != b[done:min(n, done + step)])
        if len(differs):
            return done + int(differs[0])
        done, step = done + step, step * 2
    return n


def _index(ranks: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of ``at`` whose gram of ``2 * size`` words occurs again, its rank and the next occurrence (or -1)."""
    at = at[at + size < len(ranks)]
    first, second = ranks[at], ranks[at + size]
    at, first, second = (x[second >= 0] for x in (at, first, second))
    key = first * len(ranks) + second
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    same = key[1:] == key[:-1]
    again = np.zeros(len(at), bool)
    again[1:] |= same
    again[:-1] |= same
    follower = np.full(len(at), -1)
    follower[:-1][same] = at[1:][same]
    rank = np.zeros(len(at), np.int64)
    np.cumsum(~same, out=rank[1:])
    return at[again], rank[again], follower[again]


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs (start, length, period) of a sequence of numbers, by start, then period."""
    n, runs = len(words), []
    if n < LEAST:
        return runs
    ranks = np.unique(words, return_inverse=True)[1]
    at, size = np.arange(n), 1
    while len(at) and COPIES * size <= n:
        at, rank, follower = _index(ranks, at, size)
        lag = follower - at
        seeds = np.flatnonzero((follower >= 0) & (lag >= size) & (lag < 2 * size))
        seeds = seeds[np.argsort(at[seeds], kind="stable")]
        covered: dict[int, int] = {}
        for start, period in zip(at[seeds].tolist(), lag[seeds].tolist()):
            if start < covered.get(period, 0):
                continue
            end = start + period + _agreement(words[start:], words[start + period:])
            start -= _agreement(words[:start][::-1], words[:start + period][::-1])
            covered[period] = end - period
            if end - start >= max(LEAST, COPIES * period):
                runs.append((start, end - start, period))
        ranks = np.full(n, -1)
        ranks[at] = rank
        size *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(text: bytes, runs: list[Run]) -> bytes:
    """The words of ``text`` joined by one space, with only the first period of every run."""
    tokens = text.split()
    if runs:
        edges = np.zeros(len(tokens) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        tokens = [tokens[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(tokens)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` holds (start, length, period) in words, by start, then period;
    ``collapsed`` is the text with the repetitions taken out. NULL and empty texts
    have no run and collapse to an empty text. Rows are independent of each other.
    """
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for value in batch.column("text"):
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                runs = find_runs(word_hashes(text))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(collapse(text, runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, runs_type), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    def longer(a: F.Column, b: F.Column) -> F.Column:
        return b["length"] * a["period"] > a["length"] * b["period"]

    # Runs come by start, then period, so the first of equal ones is kept.
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(longer(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
