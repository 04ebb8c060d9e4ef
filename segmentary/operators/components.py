"""Connected components of many small graphs at once, as DataFrame rounds.

Nodes are ``(run, node)`` pairs with ``node`` a long; every run is an
independent graph. The algorithm alternates the large-star and small-star
steps of Kiveris et al. (SoCC 2014) until the edge set stops changing; at
that point every component is a star around its smallest node.

Every task first replaces the edges it holds by one star per component, which settles
all graphs at once where none has more edges than a task has room for.

Each round is a few shuffles on ``(run, node)``; its result is checkpointed
to the reliable checkpoint folder, so lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.runtime import cut_lineage

# Edges that one task contracts, and its share where many small graphs are dealt to tasks.
TASK_EDGES, SHARE = 500_000, 100_000


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the numbers below ``n`` that links between ``a`` and ``b`` connect each of them with."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        # The larger root of every edge joins the smaller one, then all paths are shortened.
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges (run, u, v) from every node u to the smallest node v that the task's own edges link it with."""
    edges = pd.concat([pd.DataFrame({"run": [], "u": [], "v": []}, dtype="int64"), *batches])
    if edges.empty:
        return
    ends = np.vstack([edges[["run", "u"]].to_numpy(), edges[["run", "v"]].to_numpy()])
    order = np.lexsort((ends[:, 1], ends[:, 0]))
    new = np.ones(len(ends), bool)
    new[1:] = (ends[order[1:]] != ends[order[:-1]]).any(axis=1)
    nodes, number = ends[order[new]], np.empty(len(ends), "int64")
    number[order] = np.cumsum(new) - 1
    a, b = number[:len(edges)], number[len(edges):]
    root = smallest_linked(len(nodes), a, b)
    yield pd.DataFrame({"run": nodes[:, 0], "u": nodes[:, 1], "v": nodes[root, 1]})


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("run", "u", "v").unionByName(
        edges.select("run", F.col("v").alias("u"), F.col("u").alias("v"))
    )
    low = both.groupBy("run", "u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(low, ["run", "u"]).select(
        "run", F.col("v").alias("u"), F.col("m").alias("v")
    )
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        "run", F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    )
    low = oriented.groupBy("run", "u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    joined = oriented.join(low, ["run", "u"])
    neighbours = joined.select("run", F.col("v").alias("u"), F.col("m").alias("v"))
    selves = low.select("run", "u", F.col("m").alias("v"))
    return neighbours.unionByName(selves).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes``: (run, node). ``edges``: (run, u, v), undirected. Returns
    (run, node, component). Raises if ``max_rounds`` is reached.
    """
    current = cut_lineage(edges.select("run", "u", "v").unionByName(
        nodes.select("run", F.col("node").alias("u"), F.col("node").alias("v"))))
    # One row per graph.
    runs, total, largest = current.groupBy("run").count().agg(
        F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    # Graphs that a task has room for are dealt whole, which settles them at once.
    whole = largest <= TASK_EDGES
    tasks = max(1, min(runs, -(-total // SHARE)) if whole else -(-total // TASK_EDGES))
    stars = current.repartition(tasks, "run", *([] if whole else [F.least("u", "v")])).mapInPandas(
        _local_stars, "run long, u long, v long")
    if whole:
        return stars.select("run", F.col("u").alias("node"), F.col("v").alias("component")).join(
            nodes.select("run", "node").distinct(), ["run", "node"], "left_semi")
    current = cut_lineage(stars.distinct())
    size = current.count()
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(current)))
        nxt_size = nxt.count()
        # Both edge sets are distinct, so a different size is a change; only
        # equal sizes need the row-by-row comparison.
        changed = nxt_size != size
        if not changed:
            diff = current.withColumn("_a", F.lit(True)).join(
                nxt.withColumn("_b", F.lit(True)), ["run", "u", "v"], "full_outer"
            )
            changed = diff.filter(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() > 0
        current, size = nxt, nxt_size
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence each component is a star: (node, centre) with centre <= node.
    star = current.select("run", F.greatest("u", "v").alias("node"), F.least("u", "v").alias("c"))
    comp = star.groupBy("run", "node").agg(F.min("c").alias("component"))
    return nodes.select("run", "node").distinct().join(comp, ["run", "node"], "left").select(
        "run", "node", F.coalesce("component", "node").alias("component")
    )
