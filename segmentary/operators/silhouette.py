"""Exact silhouette of many clusterings, by blocks of points.

For point i in group L: ``a`` is its mean distance to the other members of L,
``b`` the smallest mean distance to the members of another group, and
``s = (b - a) / max(a, b)``; ``s = 0`` when L has a single member. Every
distinct label, noise included, is a group. Distances are plain Euclidean.

The score needs every pairwise distance, O(n^2) per clustering. Points of
each run are hashed into a few blocks of bounded size and every pair of blocks of a run is one task: a vectorized distance block
reduced at once to one row per point and large label, and one for all small labels
together. Only those rows are shuffled; no task holds more than two blocks. For very large
runs, ``silhouette_estimate`` scores a uniform sample of points against all
points instead. ``shared_silhouettes`` scores many clusterings of the same points
and computes each distance once for all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.runtime import keep

# Blocks per side of a clustering, until they hold MAX_BLOCK points each.
MAX_BLOCKS = 8
MAX_BLOCK = 50_000
# The same for single clusterings, and the share of the points (one in so many) above which a label is split.
FULL_BLOCK, LARGE_SHARE = 100_000, 16
# Distances that are computed together: points of one side by points of the other.
ROWS, COLUMNS = 64, 2048
# Tasks that the pairs of blocks of many clusterings are dealt to, at least.
BLOCK_TASKS = 128
SUMS_SCHEMA = "run long, id long, label long, other long, dist_sum double, n long, b double"


def _label_sums(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per point of ``left`` and label of ``right``: sum of distances; with the labels, their sizes here and whether they are split."""
    right = right.sort_values("r_label")
    labels, first, counts = np.unique(right["r_label"].to_numpy(), return_index=True, return_counts=True)
    a, b = np.stack(left["v"].to_numpy()), np.stack(right["r_v"].to_numpy())
    a_sq = (a * a).sum(1)
    # One product gives the squared distances: a^2 - 2ab + b^2.
    left_side = np.column_stack([-2.0 * a, a_sq, np.ones(len(a))])
    right_side = np.column_stack([b, np.ones(len(b)), (b * b).sum(1)]).T
    sums = np.zeros((len(a), len(labels)))
    # Few distances at a time, so that they stay in the processor's cache.
    for i in range(0, len(a), ROWS):
        rows = slice(i, i + ROWS)
        near = 1e-10 * (1.0 + a_sq[rows])
        for j in range(0, len(b), COLUMNS):
            columns = slice(j, j + COLUMNS)
            square = left_side[rows] @ right_side[:, columns]
            # Exact differences where the expansion loses precision (near-equal points).
            at = np.nonzero(square.min(1) < near)[0]
            if len(at):
                p, q = np.nonzero(square[at] < near[at, None])
                square[at[p], q] = ((a[rows][at[p]] - b[columns][q]) ** 2).sum(1)
            # The labels that these columns belong to.
            k, end = np.searchsorted(first, [j, j + square.shape[1] - 1], side="right") - [1, 0]
            starts = np.maximum(first[k:end] - j, 0)
            sums[rows, k:end] += np.add.reduceat(np.sqrt(square, out=square), starts, axis=1)
    return sums, labels, counts, right["r_split"].to_numpy()[first]


def _block_sums(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """One row per point for all labels that are whole in ``right``, and one for each that is split."""
    names = [c.split()[0] for c in SUMS_SCHEMA.split(", ")]
    if left.empty or right.empty:
        return pd.DataFrame({c: [] for c in names})
    sums, labels, counts, split = _label_sums(left, right)
    own = left["label"].to_numpy()[:, None] == labels[None, :]
    base = left[["run", "id", "label"]].reset_index(drop=True)
    parts = [base.assign(other=labels[k], dist_sum=sums[:, k], n=counts[k]) for k in np.nonzero(split)[0]]
    if not split.all():
        own, sums, counts = own[:, ~split], sums[:, ~split], counts[~split]
        b = np.where(own, np.inf, sums / counts).min(1)
        parts.append(base.assign(dist_sum=(own * sums).sum(1), n=(own * counts).sum(1), b=np.where(np.isinf(b), np.nan, b)))
    out = pd.concat(parts).reindex(columns=names)
    return out.astype({"other": "Int64", "b": "Float64"})


def block_count(n: str, block_size: int) -> Column:
    """Blocks for ``n`` points: of ``block_size`` points, and larger ones above ``MAX_BLOCKS`` of them.

    Every point travels once per block of the other side, so their number stays small
    until a block of ``FULL_BLOCK`` points is full.
    """
    wanted = F.least(F.ceil(F.col(n) / F.lit(block_size)), F.lit(MAX_BLOCKS))
    return F.greatest(F.lit(1), wanted, F.ceil(F.col(n) / F.lit(max(FULL_BLOCK, block_size)))).cast("int")


def silhouette_sums(points: DataFrame, targets: DataFrame | None = None,
                    block_size: int = 2048) -> DataFrame:
    """Distances of each point to its own label and to the others, as ``silhouette_values`` reads them.

    ``points``: (run, id, label, v) with ``v`` the coordinate array. The
    sums are taken for the points of ``targets`` (default: all points)
    against all points of the same run. Returns (run, id, label, other, dist_sum, n, b).
    A row with ``other`` has the sum of distances to that label and its number of points. A row
    without has those of the point's own label, if any, and in ``b`` the smallest mean
    distance to another one, over many labels together: the rows don't grow in number with the labels.
    """
    targets = points if targets is None else targets
    sizes = points.groupBy("run").agg(F.count(F.lit(1)).alias("_n"))
    tsizes = targets.groupBy("run").agg(F.count(F.lit(1)).alias("_tn"))
    blocks = sizes.join(tsizes, "run").select(
        "run", "_n",
        block_count("_n", block_size).alias("_nb"), block_count("_tn", block_size).alias("_tb"),
    )
    blocks = F.broadcast(blocks)
    # Only labels with a large share of the points are split between blocks.
    large = points.groupBy("run", "label").agg(F.count(F.lit(1)).alias("_size")).join(blocks, "run").filter(
        (F.col("_size") > F.col("_n") / LARGE_SHARE) | (F.col("_size") > FULL_BLOCK)).select("run", "label", F.lit(True).alias("_large"))
    split = F.coalesce("_large", F.lit(False))
    # At most LARGE_SHARE labels a run, and one for every FULL_BLOCK points.
    pts = points.join(blocks, "run").join(F.broadcast(large), ["run", "label"], "left").withColumn(
        "_blk", F.pmod(F.when(split, F.xxhash64("id")).otherwise(F.xxhash64("label")), F.col("_nb")).cast("int"))
    tgt = targets.join(blocks, "run").withColumn(
        "_blk", F.pmod(F.xxhash64("id"), F.col("_tb")).cast("int")
    )
    left = tgt.select(
        "run", "id", F.col("label").cast("long").alias("label"), "v", F.col("_blk").alias("bl"),
        F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("br"),
    )
    right = pts.select(
        F.col("run").alias("r_run"), F.col("label").cast("long").alias("r_label"), F.col("v").alias("r_v"), split.alias("r_split"),
        F.col("_blk").alias("r_br"),
        F.explode(F.sequence(F.lit(0), F.col("_tb") - 1)).alias("r_bl"),
    )
    grouped = left.groupBy("run", "bl", "br").cogroup(right.groupBy("r_run", "r_bl", "r_br"))
    return grouped.applyInPandas(_block_sums, SUMS_SCHEMA)


def silhouette_values(sums: DataFrame) -> DataFrame:
    """Per run and point: label, a, b and s, from the rows of ``silhouette_sums``."""
    per_label = sums.groupBy("run", "id", "label", "other").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("n").alias("n"), F.min("b").alias("b"))
    own = F.coalesce(F.col("other") == F.col("label"), F.lit(True))
    per_point = per_label.groupBy("run", "id", "label").agg(
        F.sum(F.when(own, F.col("dist_sum"))).alias("own_sum"),
        F.sum(F.when(own, F.col("n"))).alias("own_n"),
        F.min(F.when(own, F.col("b")).otherwise(F.col("dist_sum") / F.col("n"))).alias("b"),
    )
    a = F.when(F.col("own_n") > 1, F.col("own_sum") / (F.col("own_n") - 1))
    s = (
        F.when(F.col("own_n") <= 1, F.lit(0.0))
        .when(F.col("b").isNull(), F.lit(None))
        .when(F.greatest(F.col("a"), F.col("b")) == 0, F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b")))
    )
    return per_point.withColumn("a", F.coalesce(a, F.lit(0.0))).withColumn("s", s).select(
        "run", "id", F.col("label").cast("int").alias("label"), "a", "b", "s"
    )


def silhouette_scores(values: DataFrame, labels: DataFrame) -> DataFrame:
    """Per run: mean s; NULL with fewer than two groups or one group per point."""
    shape = labels.groupBy("run").agg(
        F.count_distinct("label").alias("n_groups"), F.count(F.lit(1)).alias("n_points")
    )
    mean = values.groupBy("run").agg(F.avg("s").alias("mean_s"))
    valid = (F.col("n_groups") >= 2) & (F.col("n_groups") < F.col("n_points"))
    return shape.join(mean, "run", "left").select(
        "run", F.when(valid, F.col("mean_s")).alias("score")
    )


def silhouette(points: DataFrame, block_size: int = 2048) -> DataFrame:
    """(run, score) for points (run, id, label, v)."""
    labels = points.select("run", "id", "label")
    values = silhouette_values(silhouette_sums(points, block_size=block_size))
    return silhouette_scores(values, labels)


def sample_size(error: float = 0.02, failure: float = 0.01) -> int:
    """Points needed so the sample mean of s (in [-1, 1]) is within ``error``
    with probability ``1 - failure`` (Hoeffding's bound)."""
    return math.ceil(2.0 * math.log(2.0 / failure) / (error * error))


def _shared_block_sums(n_groups: int, with_label: bool):
    """Distance sums of a block pair for many clusterings.

    Points with equal labels in every clustering are summed up together, so a distance
    is computed once for each difference of labels that a pair of points has.
    """
    def sums(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = ["g", "run", "id", "label", *[f"d{k}" for k in range(n_groups)]]
        if left.empty or right.empty:
            return pd.DataFrame({c: [] for c in names})
        own = np.stack(left["labels"].to_numpy())
        mine, my_kind = np.unique(own, axis=0, return_inverse=True)
        kinds, kind = np.unique(np.stack(right["r_labels"].to_numpy()), axis=0, return_inverse=True)
        order = np.argsort(kind, kind="stable")
        a, b, kind = np.stack(left["v"].to_numpy()), np.stack(right["r_v"].to_numpy())[order], kind[order]
        a_sq = (a * a).sum(1)
        # One product gives the squared distances: a^2 - 2ab + b^2.
        left_side = np.column_stack([-2.0 * a, a_sq, np.ones(len(a))])
        right_side = np.column_stack([b, np.ones(len(b)), (b * b).sum(1)]).T
        n_runs = own.shape[1]
        column = np.arange(n_runs) * n_groups + kinds + 1
        total = np.zeros((len(a), n_runs * n_groups))
        for m, labels in enumerate(mine):
            members = np.nonzero(my_kind == m)[0]
            gaps = np.abs(kinds - labels) if with_label else np.zeros_like(kinds)
            for gap in np.unique(gaps):
                of_kind, run = np.nonzero(gaps == gap)
                used = np.unique(of_kind)
                others = slice(None) if len(used) == len(kinds) else np.nonzero(np.isin(kind, used))[0]
                v, first = right_side[:, others], np.searchsorted(kind[others], used)
                spread = np.zeros((len(used), total.shape[1]))
                spread[np.searchsorted(used, of_kind), column[of_kind, run]] = 1.0
                for at in range(0, len(members), ROWS):
                    rows = members[at:at + ROWS]
                    by_kind = np.zeros((len(rows), len(used)))
                    near = 1e-10 * (1.0 + a_sq[rows])
                    # Few distances at a time, so that they stay in the processor's cache.
                    step = ROWS * COLUMNS // len(rows)
                    for j in range(0, v.shape[1], step):
                        some = v[:, j:j + step]
                        square = left_side[rows] @ some
                        # Exact differences where the expansion loses precision (near-equal points).
                        close = np.nonzero(square.min(1) < near)[0]
                        if len(close):
                            p, q = np.nonzero(square[close] < near[close, None])
                            square[close[p], q] = ((a[rows[close[p]]] - some[:a.shape[1], q].T) ** 2).sum(1)
                        if gap:
                            square += float(gap) ** 2
                        k, end = np.searchsorted(first, [j, j + square.shape[1] - 1], side="right") - [1, 0]
                        by_kind[:, k:end] += np.add.reduceat(
                            np.sqrt(square, out=square), np.maximum(first[k:end] - j, 0), axis=1)
                    total[rows] += by_kind @ spread
        found = pd.DataFrame(total.reshape(-1, n_groups), columns=names[4:])
        found.insert(0, "label", own.reshape(-1))
        found.insert(0, "id", np.repeat(left["id"].to_numpy(), n_runs))
        found.insert(0, "run", np.tile(left["runs"].iloc[0], len(left)))
        found.insert(0, "g", left["g"].iloc[0])
        return found

    return sums


def shared_silhouettes(points: DataFrame, labels: DataFrame, max_clusters: int, with_label: bool = False,
                       sample: int | None = None, seed: int = 17, block_size: int = MAX_BLOCK) -> DataFrame:
    """(g, run, score): mean silhouettes of many clusterings of the same point sets.

    ``points``: (g, id, v); ``labels``: (g, run, id, label), every run with a label from
    -1 to ``max_clusters - 1`` for each point of its set ``g``. Points travel once
    with the labels of all runs, and their distances are computed once. ``with_label``
    adds the label value as one more coordinate.

    With ``sample``, sets of more points score a uniform random sample of about that
    size, drawn anew for every set, against all of their points.
    """
    per_point = labels.groupBy("g", "id").agg(F.array_sort(F.collect_list(F.struct("run", "label"))).alias("l"))
    rows = points.join(per_point, ["g", "id"]).select(
        "g", "id", "v", F.col("l.run").alias("runs"), F.col("l.label").alias("labels"))
    # One row per point set.
    sizes = rows.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    rows = keep(rows.join(F.broadcast(sizes), "g"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    # The points that are scored come in more blocks, one task each.
    scored, left_blocks = rows, F.greatest(blocks, F.least(F.lit(MAX_BLOCKS), F.ceil(F.col("_n") / F.lit(2048)))).cast("int")
    if sample is not None:
        rate = F.lit(1.05 * sample) / F.col("_n")
        u = F.pmod(F.xxhash64("id", "g", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        scored = rows.filter((F.col("_n") <= sample) | (u < rate))
        left_blocks = F.least(left_blocks, F.lit(math.ceil(1.05 * sample / 2048)))

    def block(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    left = scored.select("g", "id", "v", "runs", "labels", block(left_blocks).alias("bl"),
                         F.explode(F.sequence(F.lit(0), blocks - 1)).alias("br"))
    right = rows.select(F.col("g").alias("r_g"), F.col("v").alias("r_v"), F.col("labels").alias("r_labels"),
                        block(blocks).alias("r_br"), F.explode(F.sequence(F.lit(0), left_blocks - 1)).alias("r_bl"))
    groups = range(max_clusters + 1)
    schema = "g int, run int, id long, label int, " + ", ".join(f"d{k} double" for k in groups)
    # Few rows, but much work in each pair of blocks: every pair gets a task of its own where possible.
    tasks = max(BLOCK_TASKS, int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    left, right = left.repartition(tasks, "g", "bl", "br"), right.repartition(tasks, "r_g", "r_bl", "r_br")
    sums = (
        left.groupBy("g", "bl", "br").cogroup(right.groupBy("r_g", "r_bl", "r_br"))
        .applyInPandas(_shared_block_sums(max_clusters + 1, with_label), schema)
        .groupBy("g", "run", "id", "label").agg(*[F.sum(f"d{k}").alias(f"d{k}") for k in groups])
    )
    # Group sizes: one row per clustering.
    counts = labels.groupBy("g", "run").agg(
        *[F.count(F.when(F.col("label") == k - 1, True)).alias(f"n{k}") for k in groups],
        F.count_distinct("label").alias("n_groups"), F.count(F.lit(1)).alias("n_points"))
    own = [F.col("label") == k - 1 for k in groups]
    own_n = F.coalesce(*[F.when(own[k], F.col(f"n{k}")) for k in groups])
    a = F.coalesce(*[F.when(own[k], F.col(f"d{k}")) for k in groups]) / F.greatest(own_n - 1, F.lit(1))
    b = F.least(*[F.when(~own[k] & (F.col(f"n{k}") > 0), F.col(f"d{k}") / F.col(f"n{k}")) for k in groups])
    s = F.when((own_n <= 1) | (F.greatest(a, b) == 0), 0.0).otherwise((b - a) / F.greatest(a, b))
    valid = (F.col("n_groups") >= 2) & (F.col("n_groups") < F.col("n_points"))
    return sums.join(F.broadcast(counts), ["g", "run"]).groupBy("g", "run").agg(
        F.avg(F.when(valid, s)).alias("score"))


def silhouette_estimate(points: DataFrame, error: float = 0.02, failure: float = 0.01,
                        seed: int = 17, block_size: int = 2048) -> DataFrame:
    """(run, estimate, n_sampled): mean s of a uniform sample scored against all points.

    Each point is kept independently when a seeded hash of its id falls
    below ``1.05 * need / n``, so the sample is uniform and its size is
    ``need`` (from ``sample_size``) with a small margin; a run smaller than
    that is scored whole, which makes the estimate exact.
    """
    need = sample_size(error, failure)
    sizes = points.groupBy("run").agg(F.count(F.lit(1)).alias("_n"))
    rate = F.least(F.lit(1.0), F.lit(1.05 * need) / F.col("_n"))
    u = (F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    sample = (
        points.join(F.broadcast(sizes), "run")
        .filter((F.col("_n") <= F.lit(need)) | (u < rate))
        .select("run", "id", "label", "v")
    )
    values = silhouette_values(silhouette_sums(points, targets=sample, block_size=block_size))
    return values.groupBy("run").agg(
        F.avg("s").alias("estimate"), F.count(F.lit(1)).alias("n_sampled")
    )
