"""Exact density clustering (DBSCAN) as Spark joins and aggregations.

Semantics: points within Euclidean distance ``<= eps`` are neighbours, each
point its own neighbour; a point with at least ``min_samples`` neighbours is
core; core points linked through chains of core neighbours form a cluster;
clusters are numbered from 0 in the order of their first core point; a
non-core point within ``eps`` of core points takes the lowest of their labels;
every other point is noise (-1).

Method (the grid method of Gan and Tao, SIGMOD 2015):

1. Points fall in cubic cells of side just under ``eps / sqrt(3)``, so any
   two points of one cell are neighbours. A cell with a core point is one
   node of the cluster graph: all its core points share a cluster.
2. All points of a cell with at least ``min_samples`` points are core. Such cells are
   linked from their bounding boxes, and by points only where no chain of other links
   connects them. The work follows the number of cells, not that of neighbour pairs.
3. Each point of the other, thin cells is related to the non-empty cells within reach
   of its own. When every point of such a cell lies within ``eps`` (the point's largest
   distance to the cell's bounding box is ``<= eps``) the whole cell counts at once; only
   partly covered cells are checked point by point. The same relation gives neighbour
   counts; for every pair of cells the largest ``min(count_p, count_q)`` over their
   neighbouring pairs, which says for every ``min_samples`` at once whether the two cells
   are linked; and the lowest core label within reach of each non-core point.
4. Connected components of the cell graph (``components``), numbered by
   the smallest position of a core point.

Many clusterings run together: ``space`` identifies a point set with its
``eps`` (one per fold and eps of the parameter search) and each requested
``min_samples`` gives one run per space. No step gathers a cell, a cluster
or a run into one task: every aggregation is keyed by point or cell pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentary.functions.columns import euclidean
from segmentary.operators.cell_blocks import cell_links, hits_by_cell, thin_links
from segmentary.operators.cell_tree import count_neighbours
from segmentary.operators.components import connected_components
from segmentary.operators.ordering import rank_in_order
from segmentary.runtime import broadcast_if_small, cut_lineage, keep

DIMS = ("PC1", "PC2", "PC3")
_OFFSET = 1 << 20  # cell coordinates are packed into 21 bits each
# Rows of cells that are broadcast at most.
SMALL_TABLE = 200_000
_SHRINK = 1.0 - 1e-9  # cells are a little smaller than eps / sqrt(3)


def _cell_key(cols) -> F.Column:
    key = None
    for i, c in enumerate(cols):
        part = F.shiftleft((c + F.lit(_OFFSET)).cast("long"), 21 * (len(cols) - 1 - i))
        key = part if key is None else key.bitwiseOR(part)
    return key


def assign_cells(points: DataFrame, spaces: DataFrame, dims=DIMS) -> DataFrame:
    """Add the cell side ``h``, ``eps`` and cell coordinates to every point.

    ``points``: (space, id, position, *dims); ``spaces``: (space, eps).
    """
    k = len(dims)
    if k > 3:
        raise ValueError("density clustering supports at most three dimensions")
    sp = spaces.select("space", "eps", (F.col("eps") / F.lit(math.sqrt(k)) * F.lit(_SHRINK)).alias("h"))
    out = points.join(F.broadcast(sp), "space")
    for i, d in enumerate(dims):
        out = out.withColumn(f"c{i}", F.floor(F.col(d) / F.col("h")).cast("long"))
    bound = F.lit(_OFFSET - 3)
    check = None
    for i in range(k):
        ok = F.abs(F.col(f"c{i}")) < bound
        check = ok if check is None else check & ok
    out = out.withColumn(
        "cell",
        F.when(check, _cell_key([F.col(f"c{i}") for i in range(k)])).otherwise(
            F.raise_error(F.lit("point too far from the origin for the cell grid"))
        ),
    )
    return out


def _stencil(k: int, reach: int) -> F.Column:
    """Literal array of the integer offsets within ``reach`` on every axis."""
    offs = [()]
    for _ in range(k):
        offs = [o + (d,) for o in offs for d in range(-reach, reach + 1)]
    return F.array(*[
        F.struct(*[F.lit(v).alias(f"o{i}") for i, v in enumerate(o)]) for o in offs
    ])


def _values(values: list[int], keep=None) -> F.Column:
    """Explode a literal list of ints, optionally keeping those passing ``keep``."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.explode(F.filter(arr, keep) if keep is not None else arr)


def _box_distance(dims) -> F.Column:
    """Distance from a point to the bounding box nlo0, nhi0, ..."""
    gaps = [F.greatest(F.col(f"nlo{i}") - F.col(d), F.col(d) - F.col(f"nhi{i}"), F.lit(0.0)) for i, d in enumerate(dims)]
    return euclidean(gaps, [F.lit(0.0)] * len(dims))


def cell_stats(cells: DataFrame, dims=DIMS) -> DataFrame:
    """Per (space, cell): eps, number of points, smallest position and bounding box."""
    box = [f(d).alias(f"{name}{i}") for i, d in enumerate(dims) for name, f in (("lo", F.min), ("hi", F.max))]
    first = [F.min("position").alias("first")] if "position" in cells.columns else []
    # eps is one value per space, so grouping by it too only carries it along.
    return cut_lineage(cells.groupBy("space", "eps", "cell").agg(F.count(F.lit(1)).alias("n"), *first, *box))


def neighbour_relation(points: DataFrame, cell_pairs: DataFrame, dims=DIMS) -> DataFrame:
    """Relate every point to the cells within ``eps`` of it.

    ``cell_pairs`` come from ``cell_links``. Returns (space, id, cell, ncell, nn, eps,
    *dims, full) for every point and non-empty cell ``ncell`` holding at least one point
    possibly within eps, ``full`` when all of them are. A point's own cell is always full.
    """
    far = [F.greatest(F.col(d) - F.col(f"nlo{i}"), F.col(f"nhi{i}") - F.col(d)) for i, d in enumerate(dims)]
    return points.select("space", "id", "cell", *dims).join(cell_pairs, ["space", "cell"]).filter(
        _box_distance(dims) <= F.col("eps")).select(
        "space", "id", "cell", "ncell", "nn", "eps", *dims,
        (euclidean(far, [F.lit(0.0)] * len(dims)) <= F.col("eps")).alias("full"))


def neighbour_counts(points: DataFrame, spaces: DataFrame, dims=DIMS) -> DataFrame:
    """(space, id, cnt): points within the space's eps of each point, itself included."""
    return cut_lineage(count_neighbours(
        points.select("space", "id", *dims).join(F.broadcast(spaces.select("space", "eps")), "space"), dims))


def _tasks(rows: int | None, each: int) -> int:
    """Tasks for ``rows`` rows: a few, and one more for ``each`` of them."""
    return 7 + (rows or 0) // each


def dense_groups(cells: DataFrame, dense: DataFrame, near: DataFrame, tasks: int, dims=DIMS) -> tuple[DataFrame, DataFrame]:
    """Join neighbouring cells whose points are all core.

    ``near`` comes from ``cell_links``. Returns (space, cell, node), where linked cells share
    a ``node``, and the links (space, cell, ncell) between different nodes. Points are
    compared only for pairs of cells that no chain of sure links connects.
    """
    run = F.col("space").cast("long").alias("run")
    nodes = connected_components(
        dense.select(run, F.col("cell").alias("node")),
        near.filter("kind = 'same'").select(run, F.col("cell").alias("u"), F.col("ncell").alias("v")))
    groups = cut_lineage(nodes.select(
        F.col("run").cast("int").alias("space"), F.col("node").alias("cell"), F.col("component").alias("node")))
    box = [f"n{side}{i}" for i in range(len(dims)) for side in ("lo", "hi")]
    apart = cut_lineage(near.filter("kind = 'open'").join(groups, ["space", "cell"]).join(
        groups.select("space", F.col("cell").alias("ncell"), F.col("node").alias("nnode")), ["space", "ncell"]
    ).filter(F.col("node") != F.col("nnode")).select("space", "cell", "ncell", "nn", *box))
    if apart.isEmpty():
        return groups, apart.select("space", "cell", "ncell")
    rows = cells.join(apart, ["space", "cell"]).filter(_box_distance(dims) <= F.col("eps")).select(
        "space", "id", "cell", "ncell", "nn", "eps", *dims)
    return groups, hits_by_cell(cells, rows, dims, tasks).select("space", "cell", "ncell").distinct()


def dbscan_runs(points: DataFrame, spaces: DataFrame, min_samples: list[int],
                dims=DIMS, cap_counts: bool = False) -> DataFrame:
    """Cluster every space for every ``min_samples``.

    ``points``: (space, id, position, *dims), ``id`` unique within a space and
    ``position`` its order key; ``spaces``: (space, eps). Returns
    (space, min_samples, id, cnt, is_core, label).

    With ``cap_counts`` the reported ``cnt`` is ``min(count, max(min_samples))``, which
    is all that labels and core flags need; exact counts are an extra pass.
    """
    ms_values = sorted(set(int(m) for m in min_samples))
    top = ms_values[-1]
    cells = assign_cells(points, spaces, dims)
    stats = cell_stats(cells, dims)
    dense, sparse = stats.filter(F.col("n") >= top), stats.filter(F.col("n") < top)
    n_cells, n_points, n_thin = stats.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum(F.when(F.col("n") < top, F.col("n")))).first()
    point_tasks, thin_tasks = _tasks(n_points, 50_000), _tasks(n_thin, 20_000)
    near = cut_lineage(cell_links(stats, len(dims), top, _tasks(n_cells, 20_000)))
    groups, dense_links = dense_groups(cells, dense, near, point_tasks, dims)

    # Only points of cells with fewer than ``top`` points need to be counted: first those near them in dense cells.
    few = cut_lineage(cells.join(sparse.select("space", "cell"), ["space", "cell"], "left_semi").select(
        "space", "id", "position", "cell", "eps", *dims))
    rel = cut_lineage(neighbour_relation(few, near.filter("kind = 'thin'"), dims))
    in_dense = rel.filter("full").select("space", "id", "ncell", F.col("nn").alias("hits")).unionByName(
        hits_by_cell(cells, rel.filter("not full"), dims, point_tasks).select("space", "id", "ncell", "hits")
    ).groupBy("space", "id").agg(F.sum("hits").alias("hits"), F.collect_set("ncell").alias("dense"))
    found = cut_lineage(thin_links(few.join(in_dense, ["space", "id"], "left").select(
        *few.columns, F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("dense", F.array().cast("array<long>")).alias("dense")), dims, ms_values[0], top, thin_tasks))
    pt = found.filter("kind = 'point'")
    links = found.filter("kind = 'link'").select("space", F.col("cell").alias("u"), F.col("ncell").alias("v"), F.col("cnt").alias("t"))
    links = links.unionByName(dense_links.select(
        "space", F.col("cell").alias("u"), F.col("ncell").alias("v"), F.lit(top).cast("long").alias("t")))

    # One graph per (space, ms): both numbers fill half of the run's 64 bits.
    # Cells that are linked for every min_samples are one node.
    node_of = groups.unionByName(sparse.select("space", "cell", F.col("cell").alias("node")))
    run_id = F.shiftleft(F.col("space").cast("long"), 32).bitwiseOR(F.col("ms").cast("long")).alias("run")
    first_core = cut_lineage(
        pt.select("space", "cell", "position", _values(ms_values, lambda m: m <= F.col("cnt")).alias("ms"))
        .unionByName(dense.select("space", "cell", F.col("first").alias("position"), _values(ms_values).alias("ms")))
        .join(node_of, ["space", "cell"]).groupBy("space", "ms", "node").agg(F.min("position").alias("first_core")))
    edges = (
        links.join(node_of.select("space", F.col("cell").alias("u"), F.col("node").alias("nu")), ["space", "u"])
        .join(node_of.select("space", F.col("cell").alias("v"), F.col("node").alias("nv")), ["space", "v"])
        .groupBy("space", "nu", "nv").agg(F.max("t").alias("t"))
        .select("space", "nu", "nv", _values(ms_values, lambda m: m <= F.col("t")).alias("ms"))
        .select(run_id, F.col("nu").alias("u"), F.col("nv").alias("v")))
    comps = connected_components(first_core.select(run_id, "node"), edges).select(
        F.shiftright("run", 32).cast("int").alias("space"),
        F.col("run").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("ms"), "node", "component")
    comps = cut_lineage(comps.join(first_core, ["space", "ms", "node"]))
    first = comps.groupBy("space", "ms", "component").agg(F.min("first_core").alias("first_core"))
    # Labels number the components of each run by their first core point.
    # A global range-partitioned ranking keeps a run with many clusters out
    # of a single task; each run then subtracts its own smallest rank.
    ranked = rank_in_order(first, ["space", "ms", "first_core"], "_rank")
    base = ranked.groupBy("space", "ms").agg(F.min("_rank").alias("_base"))
    numbered = ranked.join(F.broadcast(base), ["space", "ms"]).withColumn(
        "label", (F.col("_rank") - F.col("_base")).cast("int"))
    # Per cell: the label for each min_samples that gives it core points.
    cell_labels = cut_lineage(
        comps.join(numbered.select("space", "ms", "component", "label"), ["space", "ms", "component"])
        .groupBy("space", "node").agg(F.map_from_entries(F.collect_list(F.struct("ms", "label"))).alias("labels"))
        .join(node_of, ["space", "node"]).select("space", "cell", "labels"))

    # Border points: lowest label among core points within eps.
    border = (
        found.filter("kind = 'reach'").join(pt.select("space", "id", F.col("cnt").alias("own")), ["space", "id"])
        .select("space", "id", "ncell", _values(ms_values, lambda m: (m > F.col("own")) & (m <= F.col("cnt"))).alias("ms"))
        .join(cell_labels.withColumnRenamed("cell", "ncell"), ["space", "ncell"])
        .groupBy("space", "ms", "id").agg(F.min(F.col("labels")[F.col("ms")]).alias("border_label")))
    is_core = F.col("cnt") >= F.col("ms")
    counted = (
        pt.select("space", "id", "cell", "cnt", _values(ms_values).alias("ms"))
        .join(cell_labels, ["space", "cell"], "left").join(border, ["space", "ms", "id"], "left")
        .select("space", F.col("ms").alias("min_samples"), "id", "cnt", is_core.alias("is_core"),
                F.when(is_core, F.col("labels")[F.col("ms")]).otherwise(
                    F.coalesce("border_label", F.lit(-1))).cast("int").alias("label")))
    dense_labels = cell_labels.join(dense.select("space", "cell"), ["space", "cell"], "left_semi")
    out = cells.select("space", "id", "cell").join(broadcast_if_small(dense_labels, SMALL_TABLE), ["space", "cell"]).select(
        "space", "id", F.explode("labels").alias("min_samples", "label")).select(
        "space", "min_samples", "id", F.lit(top).cast("long").alias("cnt"), F.lit(True).alias("is_core"), "label"
    ).unionByName(counted)
    if cap_counts:
        return out
    return out.drop("cnt").join(neighbour_counts(points, spaces, dims), ["space", "id"]).select(
        "space", "min_samples", "id", "cnt", "is_core", "label")


def core_labels(points: DataFrame, keys: list[str], cores: DataFrame, eps: float, dims=DIMS) -> DataFrame:
    """(*keys, label): the lowest label among the ``cores`` within ``eps`` of each point, -1 if none.

    ``points``: (*keys, *dims), ``cores``: (*dims, label), the core points of one
    clustering. All core points of a cell have the same label, so whole cells are
    compared first, and core points only where a cell that is partly within
    ``eps`` could still lower a label.
    """
    spaces = points.sparkSession.createDataFrame([(0, float(eps))], "space int, eps double")
    at = [f"c{i}" for i in range(len(dims))]
    mine = cut_lineage(assign_cells(points.select(F.lit(0).alias("space"), *keys, *dims), spaces, dims))
    theirs = assign_cells(cores.select(F.lit(0).alias("space"), "label", *dims), spaces, dims)
    cells = theirs.groupBy(F.col("cell").alias("ncell"), *[F.col(c).alias(f"n{c}") for c in at]).agg(
        F.min("label").alias("label"), *[F.min(d).alias(f"lo_{d}") for d in dims], *[F.max(d).alias(f"hi_{d}") for d in dims])
    near = mine.select("cell", *at).distinct().withColumn("o", F.explode(_stencil(len(dims), math.ceil(math.sqrt(len(dims))))))
    near = near.select("cell", *[(F.col(c) + F.col(f"o.o{i}")).alias(f"n{c}") for i, c in enumerate(at)]).join(
        cells, [f"n{c}" for c in at])
    gap = [F.greatest(F.col(f"lo_{d}") - F.col(d), F.col(d) - F.col(f"hi_{d}"), F.lit(0.0)) for d in dims]
    far = [F.greatest(F.col(d) - F.col(f"lo_{d}"), F.col(f"hi_{d}") - F.col(d)) for d in dims]
    zeros = [F.lit(0.0)] * len(dims)
    reach = mine.join(near, "cell").filter(euclidean(gap, zeros) <= F.lit(float(eps))).select(
        *keys, *dims, "ncell", "label", (euclidean(far, zeros) <= F.lit(float(eps))).alias("full"))
    reach = keep(reach)
    sure = reach.filter("full").groupBy(*keys).agg(F.min("label").alias("sure"))
    still_open = reach.filter(~F.col("full")).join(sure, keys, "left").filter(
        F.col("sure").isNull() | (F.col("label") < F.col("sure")))
    targets = theirs.select(F.col("cell").alias("ncell"), *[F.col(d).alias(f"q_{d}") for d in dims])
    checked = still_open.join(targets, "ncell").filter(
        euclidean(list(dims), [f"q_{d}" for d in dims]) <= F.lit(float(eps))).select(*keys, "label")
    lowest = sure.select(*keys, F.col("sure").alias("label")).unionByName(checked).groupBy(*keys).agg(
        F.min("label").alias("label"))
    out = cut_lineage(mine.select(*keys).join(lowest, keys, "left").select(
        *keys, F.coalesce("label", F.lit(-1)).cast("int").alias("label")))
    reach.unpersist()
    return out


def radius_pairs(points: DataFrame, eps: float, dims=DIMS, left: DataFrame | None = None,
                 weight: str | None = None) -> DataFrame:
    """Every ordered pair (id_a, id_b) within ``eps``, itself included, with the distance.

    ``points``: (space, id, *dims). Cells of side ``eps`` put every neighbour
    of a point in the 3^k cells around its own, so the join is an equi-join
    on cell coordinates. ``left`` restricts the first member of the pairs;
    ``weight`` names a column of ``points`` carried along as ``w_b``.
    """
    k = len(dims)
    side = float(eps)

    def with_cells(df):
        out = df
        for i, d in enumerate(dims):
            out = out.withColumn(f"c{i}", F.floor(F.col(d) / F.lit(side)).cast("long"))
        return out

    a = with_cells(points if left is None else left).select(
        "space", F.col("id").alias("id_a"), *[F.col(d).alias(f"a_{d}") for d in dims],
        F.explode(_stencil(k, 1)).alias("o"), *[f"c{i}" for i in range(k)],
    ).select(
        "space", "id_a", *[f"a_{d}" for d in dims],
        *[(F.col(f"c{i}") + F.col(f"o.o{i}")).alias(f"c{i}") for i in range(k)],
    )
    carried = [F.col(weight).alias("w_b")] if weight else []
    b = with_cells(points).select(
        "space", F.col("id").alias("id_b"), *[F.col(d).alias(f"b_{d}") for d in dims],
        *[f"c{i}" for i in range(k)], *carried,
    )
    dist = euclidean([f"a_{d}" for d in dims], [f"b_{d}" for d in dims])
    joined = a.join(b, ["space", *[f"c{i}" for i in range(k)]])
    return joined.select("space", "id_a", "id_b", dist.alias("distance"),
                         *(["w_b"] if weight else [])).filter(F.col("distance") <= F.lit(side))


def k_distances(points: DataFrame, k: int, dims=DIMS, levels: int = 24) -> DataFrame:
    """(space, id, kdist): distance to the k-th nearest point, the point itself first.

    NULL when a space holds fewer than k points. Exact, in one pass:

    * Points with identical coordinates collapse into one site weighted by
      their number, so repeated points (for instance customers with equal
      profiles) never pair with each other; a site of weight at least k has
      k-distance 0.
    * A pyramid of grids, each with cells half the side of the one before,
      covers each space's bounding box. A site's radius is the diameter of
      the finest cell around it holding at least k points: the ball of that
      radius holds the whole cell, hence its k nearest points. Sites in dense
      regions get small radii, sparse ones large radii.
    * Each site is paired with the sites within its radius (cells of twice
      that side, the 3^d around its own), and the k-th distance is read from
      the running weight in distance order.
    """
    d = len(dims)
    sizes = points.groupBy("space").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.min(c).alias(f"_lo{i}") for i, c in enumerate(dims)],
        F.greatest(*[F.max(c) - F.min(c) for c in dims]).alias("_ext"),
    )
    # One row per space, so the broadcast is bounded by the number of spaces.
    bounds = F.broadcast(sizes.filter(F.col("_n") >= k).select(
        "space", *[f"_lo{i}" for i in range(d)],
        (F.greatest(F.col("_ext"), F.lit(1e-300)) * F.lit(2.0)).alias("_top"),
    ))
    sites = cut_lineage(points.groupBy("space", *dims).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("w")
    ))
    members = points.select("space", "id", *dims).join(
        sites.select("space", *dims, F.col("id").alias("site")), ["space", *dims]
    ).select("space", "id", "site")
    ready = cut_lineage(sites.join(bounds, "space"))
    zero = ready.filter(F.col("w") >= k).select("space", F.col("id").alias("site"),
                                                F.lit(0.0).alias("kdist"))
    open_sites = ready.filter(F.col("w") < k)

    def cell(level: F.Column, i: int, col: str) -> F.Column:
        side = F.col("_top") / F.pow(F.lit(2.0), level.cast("double"))
        return F.floor((F.col(col) - F.col(f"_lo{i}")) / side).cast("long")

    lv = F.col("level")
    all_levels = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    grid = ready.select("space", "id", "w", *dims, *[f"_lo{i}" for i in range(d)], "_top", all_levels)
    grid = grid.select("space", "id", "w", "level", *[cell(lv, i, c).alias(f"g{i}") for i, c in enumerate(dims)])
    counts = grid.groupBy("space", "level", *[f"g{i}" for i in range(d)]).agg(F.sum("w").alias("cw"))
    # Level 0 holds the whole space (at least k points), so every site has a level.
    finest = (
        grid.join(open_sites.select("space", "id"), ["space", "id"], "left_semi")
        .join(counts, ["space", "level", *[f"g{i}" for i in range(d)]])
        .filter(F.col("cw") >= F.lit(k))
        .groupBy("space", "id").agg(F.max("level").alias("level"))
    )
    # Pairing grid: one level coarser than the site's cell, so every point
    # within the cell diameter lies in the 3^d pairing cells around the site.
    left = cut_lineage(open_sites.join(finest, ["space", "id"]).select(
        "space", F.col("id").alias("id_a"), *[F.col(c).alias(f"a_{c}") for c in dims],
        (lv - F.lit(1)).alias("pl"),
        # The cell diameter, a little enlarged so that rounding in the cell
        # assignment never leaves a cell member outside; distances stay exact.
        (F.col("_top") / F.pow(F.lit(2.0), lv.cast("double")) * F.lit(math.sqrt(d) * (1.0 + 1e-9)))
        .alias("radius"),
        *[cell(lv - F.lit(1), i, c).alias(f"p{i}") for i, c in enumerate(dims)],
    ))
    used = left.select("space", "pl").distinct()
    # Sites are repeated only at the pairing levels in use (at most ``levels`` per space).
    right = ready.join(F.broadcast(used), "space").select(
        "space", "pl", F.col("id").alias("id_b"), F.col("w").alias("w_b"),
        *[F.col(c).alias(f"b_{c}") for c in dims],
        *[cell(F.col("pl"), i, c).alias(f"p{i}") for i, c in enumerate(dims)],
    )
    shifted = left.select(
        "space", "id_a", "radius", "pl", *[f"a_{c}" for c in dims],
        *[f"p{i}" for i in range(d)], F.explode(_stencil(d, 1)).alias("o"),
    ).select(
        "space", "id_a", "radius", "pl", *[f"a_{c}" for c in dims],
        *[(F.col(f"p{i}") + F.col(f"o.o{i}")).alias(f"p{i}") for i in range(d)],
    )
    dist = euclidean([f"a_{c}" for c in dims], [f"b_{c}" for c in dims])
    pairs = (
        shifted.join(right, ["space", "pl", *[f"p{i}" for i in range(d)]])
        .select("space", "id_a", "id_b", "w_b", "radius", dist.alias("distance"))
        .filter(F.col("distance") <= F.col("radius"))
    )
    within = Window.partitionBy("space", "id_a")
    upto = within.orderBy("distance", "id_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = pairs.select(
        "space", "id_a", "distance", F.sum("w_b").over(upto).alias("_cum"),
    )
    found = (
        ranked.filter(F.col("_cum") >= F.lit(k))
        .groupBy("space", "id_a").agg(F.min("distance").alias("kdist"))
        .select("space", F.col("id_a").alias("site"), "kdist")
    )
    per_site = cut_lineage(zero.unionByName(found))
    return members.join(per_site, ["space", "site"], "left").select("space", "id", "kdist")
