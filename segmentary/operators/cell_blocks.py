"""Comparing neighbouring cells of a grid block by block.

A block is a cube of ``BLOCK`` cells a side. Each row of a cell also goes to the blocks
that begin within ``halo`` cells of it, so that a task finds all neighbours of its own
cells among the rows it holds. ``near_rows`` lists them for all blocks of a task at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.operators.components import smallest_linked

# Cells are packed into one number with AXIS_BITS for each coordinate, which starts at -OFFSET.
AXIS_BITS, OFFSET = 21, 1 << 20
BLOCK, LOCAL_BITS = 24, 6
# Cells at most this far apart on each axis can hold points within eps of each other, in up to three dimensions.
REACH = 2
# Points that a task compares with others at once, and distances that it holds.
PART, CHUNK = 50_000, 1 << 20


def _held(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    """All rows of a task, None if there are none."""
    held = [b for b in batches if len(b)]
    return pd.concat(held, ignore_index=True) if held else None


def in_blocks(rows: DataFrame, k: int, halo: int, tasks: int) -> DataFrame:
    """Deal ``rows`` (space, cell, ...) to tasks by block; adds ``block``, ``own`` and the place ``at`` in the block."""
    own, at, block = F.lit(True), F.lit(0), F.lit(0).cast("long")
    out = rows
    for i in range(k):
        c = F.shiftright("cell", AXIS_BITS * (k - 1 - i)).bitwiseAND(F.lit((1 << AXIS_BITS) - 1))
        first, last = (F.floor((c + F.lit(d)) / F.lit(BLOCK)).cast("int") for d in (-halo, halo))
        out = out.withColumn(f"_b{i}", F.explode(F.sequence(first, last)))
        inside = (c - F.col(f"_b{i}") * BLOCK).cast("int")
        own = own & (inside >= 0) & (inside < BLOCK)
        at = at * (1 << LOCAL_BITS) + inside + halo
        block = block * (1 << AXIS_BITS) + F.col(f"_b{i}") + 1
    return out.select(*rows.columns, own.alias("own"), at.cast("long").alias("at"), block.alias("block")).repartition(
        tasks, "space", "block")


def near_rows(rows: pd.DataFrame, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers whose cells are at most ``REACH`` apart on each axis, every pair once."""
    place = rows.groupby(["space", "block"]).ngroup().to_numpy() * (1 << LOCAL_BITS * k) + rows["at"].to_numpy()
    order = np.argsort(place, kind="stable")
    cells, first, n = np.unique(place[order], return_index=True, return_counts=True)
    for offsets in product(range(-REACH, REACH + 1), repeat=k):
        step = sum(d << LOCAL_BITS * (k - 1 - i) for i, d in enumerate(offsets))
        if step < 0:
            continue
        other = np.minimum(np.searchsorted(cells, cells + step), len(cells) - 1)
        a = np.nonzero(cells[other] == cells + step)[0]
        b = other[a]
        size = n[a] * n[b]
        pair = np.repeat(np.arange(len(a)), size)
        number = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
        left, right = first[a][pair] + number // n[b][pair], first[b][pair] + number % n[b][pair]
        if step == 0:
            left, right = left[left < right], right[left < right]
        yield order[left], order[right]


def hits_by_cell(cells: DataFrame, rows: DataFrame, dims: Sequence[str], tasks: int) -> DataFrame:
    """(space, id, cell, ncell, hits): how many points of each ``ncell`` lie within eps, where any do.

    ``rows``: (space, id, cell, ncell, nn, eps, *dims). Cells of over ``PART`` points are dealt
    to several tasks, so there may be several rows for a point and cell, to be added up.
    """
    parts = F.ceil(F.col("nn") / PART).cast("int")
    asked = rows.select("space", F.col("ncell").alias("cell"), "nn").distinct()
    members = cells.select("space", "id", "cell", *dims).join(asked, ["space", "cell"]).select(
        "space", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("cell"), F.col("cell").alias("ncell"),
        F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), F.lit(None).cast("double").alias("eps"), *dims)
    asking = rows.select("space", "id", "cell", "ncell", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "eps", *dims)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = _held(batches)
        if both is None:
            return
        x, eps = both[list(dims)].to_numpy(), both["eps"].to_numpy()
        hits, asks = np.zeros(len(both), "int64"), both["eps"].notna().to_numpy()
        for at in both.groupby(["space", "ncell", "part"]).indices.values():
            points, others = at[asks[at]], x[at[~asks[at]]].T.copy()
            some = max(1, CHUNK // max(1, others.shape[1]))
            for i in range(0, len(points), some):
                p = points[i:i + some]
                square = sum((x[p, axis, None] - others[axis]) ** 2 for axis in range(len(dims)))
                hits[p] = (np.sqrt(square) <= eps[p, None]).sum(1)
        yield both.assign(hits=hits)[hits > 0][["space", "id", "cell", "ncell", "hits"]]

    return asking.unionByName(members).repartition(tasks, "space", "ncell", "part").mapInPandas(
        count, "space int, id long, cell long, ncell long, hits long")


def cell_links(stats: DataFrame, k: int, top: int, tasks: int) -> DataFrame:
    """How neighbouring cells relate, judged by their bounding boxes alone.

    ``stats``: (space, eps, cell, n, lo0, hi0, ...). A cell of at least ``top`` points is
    dense. Returns rows (kind, space, eps, cell, ncell, nn, nlo0, nhi0, ...):

    * ``same``: two dense cells that a chain of surely linked ones connects;
    * ``open``: two dense cells that may be linked, with no such chain in this block;
    * ``thin``: a cell that isn't dense and a dense one, at most eps apart.
    """
    lows, highs = [f"lo{i}" for i in range(k)], [f"hi{i}" for i in range(k)]

    def relate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = _held(batches)
        if c is None:
            return
        lo, hi, eps = c[lows].to_numpy(), c[highs].to_numpy(), c["eps"].to_numpy()
        own, dense = c["own"].to_numpy(), c["n"].to_numpy() >= top
        near = []
        for a, b in near_rows(c, k):
            gap = sum(np.maximum(np.maximum(lo[b, i] - hi[a, i], lo[a, i] - hi[b, i]), 0.0) ** 2 for i in range(k))
            within = (np.sqrt(gap) <= eps[a]) & (dense[a] | dense[b])
            near.append((a[within], b[within]))
        a, b = (np.concatenate(side) for side in zip(*near))
        u, v = a[dense[a] & dense[b]], b[dense[a] & dense[b]]
        # Every side of a bounding box has a point on it, which proves most links from the boxes alone.
        spans = np.maximum(hi[v] - lo[u], hi[u] - lo[v]) ** 2
        sides = np.minimum.reduce([np.abs(q[v] - p[u]) for p in (lo, hi) for q in (lo, hi)]) ** 2
        sure = np.zeros(len(u), bool)
        for i in range(k):
            sure |= np.sqrt(sum(sides[:, j] if j == i else spans[:, j] for j in range(k))) <= eps[u]
        root = smallest_linked(len(c), u[sure], v[sure])
        linked = np.nonzero(root != np.arange(len(c)))[0]
        unsure = own[u] & (root[u] != root[v])
        thin, other = np.concatenate([a, b]), np.concatenate([b, a])
        apart = own[thin] & ~dense[thin]
        for kind, x, y in (("same", linked, root[linked]), ("open", u[unsure], v[unsure]), ("thin", thin[apart], other[apart])):
            yield pd.DataFrame({
                "kind": kind, "space": c["space"].to_numpy()[x], "eps": eps[x], "cell": c["cell"].to_numpy()[x],
                "ncell": c["cell"].to_numpy()[y], "nn": c["n"].to_numpy()[y],
                **{f"n{name}{i}": side[y, i] for i in range(k) for name, side in (("lo", lo), ("hi", hi))}})

    boxes = ", ".join(f"nlo{i} double, nhi{i} double" for i in range(k))
    return in_blocks(stats.select("space", "eps", "cell", "n", *lows, *highs), k, REACH, tasks).mapInPandas(
        relate, f"kind string, space int, eps double, cell long, ncell long, nn long, {boxes}")


def thin_links(points: DataFrame, dims: Sequence[str], lowest: int, top: int, tasks: int) -> DataFrame:
    """Neighbour counts of the points of thin cells, and the cells they link or reach.

    ``points``: (space, id, position, cell, eps, *dims, hits, dense), all points of cells that
    aren't dense, with the number of neighbours in dense cells and the list of these cells.
    Counts end at ``top``. Returns rows (kind, space, id, position, cell, ncell, cnt):

    * ``point``: a point with its count;
    * ``link``: two cells that are linked for every min_samples from ``lowest`` up to cnt;
    * ``reach``: a point with fewer than ``top`` neighbours, and a cell that holds a neighbour with cnt of them.
    """
    names = ["kind", "space", "id", "position", "cell", "ncell", "cnt"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = _held(batches)
        if p is None:
            return
        x, eps, own = p[list(dims)].to_numpy(), p["eps"].to_numpy(), p["own"].to_numpy()
        near = []
        for a, b in near_rows(p, len(dims)):
            within = np.sqrt(sum((x[a, i] - x[b, i]) ** 2 for i in range(len(dims)))) <= eps[a]
            near.append((a[within], b[within]))
        a, b = (np.concatenate(side) for side in zip(*near))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        cnt = np.minimum(1 + p["hits"].to_numpy() + np.bincount(a, minlength=len(p)), top)
        a, b = a[own[a]], b[own[a]]
        cell, mine = p["cell"].to_numpy(), np.nonzero(own)[0]
        dense = p["dense"].to_numpy()[mine]
        to_dense = np.repeat(mine, [len(d) for d in dense])
        # All neighbours: the point, the other's cell and the other's count.
        point = np.concatenate([a, to_dense])
        other = np.concatenate([cell[b], *dense]).astype("int64")
        counts = np.concatenate([cnt[b], np.full(len(to_dense), top)])
        found = pd.DataFrame({"space": p["space"].to_numpy()[point], "id": p["id"].to_numpy()[point], "position": 0,
                              "cell": cell[point], "ncell": other, "cnt": counts})
        yield p[own].assign(kind="point", ncell=0, cnt=cnt[own])[names]
        links = found.assign(id=0, cnt=np.minimum(cnt[point], counts))[(cell[point] != other)]
        reached = found[(cnt[point] < top) & (counts > cnt[point])]
        for kind, rows in (("link", links), ("reach", reached)):
            yield rows[rows["cnt"] >= lowest].groupby(names[1:-1], as_index=False)["cnt"].max().assign(kind=kind)[names]

    return in_blocks(points, len(dims), 2 * REACH, tasks).mapInPandas(
        link, "kind string, space int, id long, position long, cell long, ncell long, cnt long")
