"""Uniform shuffle into shards of exact size by a communication matrix.

Rows are spread over buckets by a hash. How many rows each bucket sends to each
shard is drawn from the multivariate hypergeometric distribution, the law that
these counts follow under a uniform random permutation, so all rows and columns
of the matrix sum up exactly. Each bucket permutes its rows and deals them out by
its row of the matrix; inside its shard, a keyed permutation of the slots mixes
the rows again.

Only counts pass through the driver: one number per bucket and shard.
"""

from __future__ import annotations

from math import exp, lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentary.llm.text import hashable, pack

ROWS_PER_BUCKET = 1_000_000
# numpy draws for fewer rows than this.
NUMPY_BELOW = 10**9


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """Hypergeometric draw; beyond numpy's range by rejection, which is exact too."""
    if not n or not good:
        return 0
    if good + bad < NUMPY_BELOW:
        return int(rng.hypergeometric(good, bad, n))
    return draw_log_concave(rng, good, bad, n)


def draw_log_concave(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """Hypergeometric draw by rejection from a flat top with exponential tails (Devroye 1987)."""
    def log_weight(x: int) -> float:
        return -sum(map(lgamma, (x + 1, good - x + 1, n - x + 1, bad - n + x + 1)))

    mode = (n + 1) * (good + 1) // (good + bad + 2)
    top = log_weight(mode)
    log_ways = lgamma(good + bad + 1) - lgamma(n + 1) - lgamma(good + bad - n + 1)
    peak = exp(top + lgamma(good + 1) + lgamma(bad + 1) - log_ways)
    width = 1 + peak / 2
    while True:
        flat = rng.random() <= width / (1 + width)
        y = (rng.random() * width if flat else width + rng.exponential()) / peak
        x = mode + int(rng.choice((-1, 1))) * round(y)
        if max(0, n - bad) <= x <= min(good, n) and rng.random() * min(1.0, exp(width - peak * y)) <= exp(log_weight(x) - top):
            return x


def communication_matrix(bucket_rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each bucket sends to each shard; shard sizes differ by one at most."""
    total = sum(bucket_rows)
    left = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(bucket_rows), n_shards), dtype=np.int64)
    for b, rows in enumerate(bucket_rows):
        rest = sum(left)
        for s in range(n_shards):
            rest -= left[s]
            matrix[b, s] = n = _draw(rng, left[s], rest, rows) if rest else rows
            rows -= n
            left[s] -= n
    return matrix


def permute(x: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Keyed permutation of 0 to size - 1: a Feistel network, walked until it lands inside."""
    half = np.array([max(1, (int(n - 1).bit_length() + 1) // 2) for n in np.unique(size)], dtype=np.uint64)
    half = half[np.searchsorted(np.unique(size), size)]
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = x.astype(np.uint64), np.ones(len(x), dtype=bool)
    while open_.any():
        left, right = out[open_] >> half[open_], out[open_] & mask[open_]
        for r in range(1, 7):
            mixed = (right + np.uint64(r * 0x9E3779B97F4A7C15 % 2**64)) ^ key[open_]
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask[open_])
        out[open_] = (left << half[open_]) | right
        open_ = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 29) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to the rows of ``df``.

    Replaces columns of these names. Any row counts, NULL values included;
    equal rows are dealt separately. The order depends on the rows and the seed
    alone. Rows come out sorted by shard and slot, a range of slots to a partition.
    """
    kept = df.drop("shard", "slot")
    spark = df.sparkSession
    total = kept.count()
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_BUCKET))
    rows = pack(kept).withColumn("order", F.xxhash64(*hashable(kept, "row"), F.lit(seed)))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("order", F.lit(1)), F.lit(n_buckets)))
    counts = {r["bucket"]: r["count"] for r in rows.groupBy("bucket").count().collect()}
    matrix = communication_matrix([counts.get(b, 0) for b in range(n_buckets)], n_shards, seed)
    ends, offsets = matrix.cumsum(axis=1), matrix.cumsum(axis=0) - matrix
    sizes = matrix.sum(axis=0)
    deals = spark.createDataFrame(
        pd.DataFrame({"bucket": np.arange(n_buckets), "ends": ends.tolist(),
                      "shift": (offsets - (ends - matrix)).tolist()}),
        "bucket bigint, ends array<bigint>, shift array<bigint>")

    @F.pandas_udf("bigint")
    def final_slot(place: pd.Series, shard: pd.Series) -> pd.Series:
        s = shard.to_numpy()
        key = (s.astype(np.uint64) + np.uint64(seed)) * np.uint64(0xD6E8FEB86659FD93)
        return pd.Series(permute(place.to_numpy(), sizes[s], key))

    place = F.row_number().over(Window.partitionBy("bucket").orderBy("order")) - 1
    dealt = (
        rows.withColumn("place", place).join(F.broadcast(deals), "bucket")
        .withColumn("shard", F.size(F.filter("ends", lambda e: e <= F.col("place"))))
        .withColumn("slot", final_slot(F.col("place") + F.col("shift")[F.col("shard")], F.col("shard")))
    )
    block = F.floor(F.col("slot") / F.lit(max(1, total // n_buckets)))
    return dealt.select("row", "shard", "slot").repartition(n_buckets, "shard", block).sortWithinPartitions(
        "shard", "slot").select("row.*", "shard", "slot")
