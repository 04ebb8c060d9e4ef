"""Fitting segments: scale, project, cluster; and the parameter search.

``fit_segments`` is the estimator of the job with fixed parameters.
``grid_search`` scores every (eps, min_samples) candidate on five
contiguous folds, refitting scaling and components per fold, and
``tuned_segments`` refits the winner on all customers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.operators.density import dbscan_runs
from segmentary.operators.features import FeatureTable
from segmentary.operators.reports import PCS, components
from segmentary.operators.scaling import Projection, fit_projection
from segmentary.operators.silhouette import sample_size, shared_silhouettes
from segmentary.runtime import cut_lineage, keep


@dataclass
class FittedSegments:
    """A fitted model: scaling statistics, basis and per-customer assignments.

    ``assignments``: psid, position, x, z, PC1..PCk, is_core, label.
    DBSCAN cannot label unseen customers, so ``transform`` joins on the key.
    """

    features: list[str]
    projection: Projection
    assignments: DataFrame
    eps: float
    min_samples: int

    def labels(self) -> DataFrame:
        return self.assignments.select("psid", *components(self.assignments), "label")

    def transform(self, customers: DataFrame) -> DataFrame:
        """Attach labels to ``customers`` (a frame with psid); NULL if unseen."""
        return customers.join(self.assignments.select("psid", "label"), "psid", "left")


def project_table(spark: SparkSession, table: FeatureTable, k: int = 3):
    """Fit scaling and PCA with 1 to 3 components on all customers; return (projection, projected rows)."""
    if not 1 <= k <= len(PCS):
        raise ValueError("segments are found in one to three components")
    points = table.matrix().withColumn("g", F.lit(0))
    projection, scaled = fit_projection(spark, points, len(table.features), k)
    projected = cut_lineage(projection.project(scaled))
    return projection, projected


def cluster_projected(spark: SparkSession, projected: DataFrame, eps: float, min_samples: int) -> DataFrame:
    """DBSCAN over projected rows (g = 0); returns the rows with is_core and label."""
    spaces = spark.createDataFrame([(0, float(eps))], "space int, eps double")
    pts = projected.select(F.col("g").alias("space"), F.col("position").alias("id"), "position", *components(projected))
    res = dbscan_runs(pts, spaces, [int(min_samples)], components(projected), cap_counts=True)
    res = res.select(F.col("space").alias("g"), F.col("id").alias("position"), "is_core", "label")
    return projected.join(res, ["g", "position"])


def fit_segments(spark: SparkSession, table: FeatureTable, eps: float = 0.5,
                 min_samples: int = 10, k: int = 3) -> FittedSegments:
    """Scale, project on ``k`` components and cluster with fixed parameters."""
    projection, projected = project_table(spark, table, k)
    assigned = cut_lineage(cluster_projected(spark, projected, eps, min_samples))
    return FittedSegments(table.features, projection, assigned, float(eps), int(min_samples))


# The parameter grid of the search: eps 0.1 to 1.0 in steps of 0.1, and
# min_samples 6 to 10, on three components.
EPS_GRID = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
MIN_SAMPLES_GRID = (6, 7, 8, 9, 10)
K_GRID = (3,)
N_FOLDS = 5
# The count gate: a clustering scores only with this many segments (noise excluded).
GATE = (4, 7)


def candidates(spark: SparkSession, eps_grid=EPS_GRID, ms_grid=MIN_SAMPLES_GRID, k_grid=K_GRID) -> DataFrame:
    """candidate_id, eps, min_samples, n_components; ids run over eps first, n_components last."""
    rows = [(i, float(e), int(m), int(k)) for i, (e, m, k) in enumerate(product(eps_grid, ms_grid, k_grid))]
    return spark.createDataFrame(rows, "candidate_id int, eps double, min_samples int, n_components int")


def fold_of(position: F.Column, n: int, folds: int = N_FOLDS) -> F.Column:
    """Fold of a 1-based position: consecutive runs, the first ``n % folds`` one longer."""
    q, r = divmod(n, folds)
    p0 = position - F.lit(1)
    head = F.lit(r * (q + 1))
    first = (p0 / F.lit(q + 1)).cast("long")
    rest = F.lit(r) + ((p0 - head) / F.lit(max(q, 1))).cast("long")
    return F.when(p0 < head, first).otherwise(rest).cast("int")


def contiguous_folds(table: FeatureTable, folds: int = N_FOLDS) -> DataFrame:
    """psid, position, fold for every customer."""
    n = table.wide.count()
    return table.wide.select("psid", "position", fold_of(F.col("position"), n, folds).alias("fold"))


def space_vectors(projected: DataFrame, space: str, label: str = "label") -> F.Column:
    """Coordinates a silhouette is measured in: ``components`` (PC1..PC3) or
    ``augmented`` (every z-score, the components and the label value)."""
    pcs = F.array(*components(projected))
    if space == "components":
        return pcs
    if space == "augmented":
        return F.concat(F.col("z"), pcs, F.array(F.col(label).cast("double")))
    raise ValueError("space must be 'components' or 'augmented'")


def gated(n_clusters: F.Column, gate=GATE) -> F.Column:
    return (n_clusters >= F.lit(gate[0])) & (n_clusters <= F.lit(gate[1]))


@dataclass
class SearchResult:
    fold_scores: DataFrame  # fold, candidate_id, eps, min_samples, n_clusters, n_noise, score
    scores: DataFrame  # candidate_id, eps, min_samples, mean_score, folds_passed

    def best(self) -> DataFrame:
        return best_candidate(self.scores)


def best_candidate(scores: DataFrame) -> DataFrame:
    """The highest mean score, the lowest candidate id among equal scores."""
    return scores.orderBy(F.desc("mean_score"), F.asc("candidate_id")).limit(1).select(
        "candidate_id", "eps", "min_samples", "mean_score"
    )


def fold_runs(spark: SparkSession, table: FeatureTable, eps_grid=EPS_GRID,
              ms_grid=MIN_SAMPLES_GRID, folds: int = N_FOLDS, k_grid=K_GRID,
              only: DataFrame | None = None):
    """Cluster every fold's training customers for every candidate.

    Returns (projected, runs). ``projected`` holds a point set g for every fold and
    number of components: (g, psid, position, x, z, PC1..PCk), where components
    beyond the set's number are 0 and so don't change a distance. ``runs`` holds
    (g, fold, candidate_id, eps, min_samples, position, label). ``only`` limits the
    work to the (fold, candidate_id) pairs it lists.
    """
    if not all(1 <= k <= len(PCS) for k in k_grid):
        raise ValueError("segments are found in one to three components")
    pairs = {(f, c) for f in range(folds) for c in range(len(eps_grid) * len(ms_grid) * len(k_grid))}
    if only is not None:
        pairs &= {(r["fold"], r["candidate_id"]) for r in only.collect()}
    # A clustering space is a point set and an eps; all min_samples share it.
    wanted = sorted({(f * len(k_grid) + c % len(k_grid), c // (len(ms_grid) * len(k_grid))) for f, c in pairs})
    spaces = spark.createDataFrame(
        [(g * len(eps_grid) + e, g, g // len(k_grid), k_grid[g % len(k_grid)], float(eps_grid[e])) for g, e in wanted],
        "space int, g int, fold int, n_components int, eps double")
    n = table.wide.count()
    order = table.matrix().withColumn("fold", fold_of(F.col("position"), n, folds))
    needed = sorted({f for f, _ in pairs})
    train = order.select(
        "psid", "position", "x",
        F.explode(F.filter(F.array(*[F.lit(g) for g in needed]),
                           lambda g: g != F.col("fold"))).alias("g"),
    )
    projection, scaled = fit_projection(spark, train, len(table.features), max(k_grid))
    fitted = projection.project(scaled)
    sets = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(k).alias("k")) for i, k in enumerate(k_grid)]))
    projected = cut_lineage(fitted.withColumn("s", sets).select(
        (F.col("g") * len(k_grid) + F.col("s.i")).alias("g"), "psid", "position", "x", "z",
        *[F.when(F.col("s.k") > i, F.col(c)).otherwise(0.0).alias(c) for i, c in enumerate(components(fitted))]))
    # Clustering rereads the positions of the points, so they are kept without the features.
    placed = keep(projected.select("g", "position", *components(projected)))
    pts = placed.join(F.broadcast(spaces.select("space", "g")), "g").select(
        "space", F.col("position").alias("id"), "position", *components(projected))
    labels = dbscan_runs(pts, spaces.select("space", "eps"), list(ms_grid), components(projected), cap_counts=True)
    runs = labels.join(F.broadcast(spaces), "space").join(
        F.broadcast(candidates(spark, eps_grid, ms_grid, k_grid)), ["eps", "min_samples", "n_components"])
    if only is not None:
        runs = runs.join(F.broadcast(only.select("fold", "candidate_id")), ["fold", "candidate_id"], "left_semi")
    # One row per customer, fold and candidate: kept in columns, which takes a fraction of the room of a checkpoint.
    return projected, keep(runs.select(
        "g", "fold", "candidate_id", "eps", "min_samples", F.col("id").alias("position"), "label"))


def score_runs(spark: SparkSession, projected: DataFrame, runs: DataFrame,
               space: str = "augmented", gate=GATE, sample: int | None = None) -> DataFrame:
    """Per fold and candidate: n_clusters, n_noise and the gated silhouette.

    ``sample`` limits how many customers of a fold the silhouettes are measured for.
    """
    summary = runs.groupBy("g", "fold", "candidate_id", "eps", "min_samples").agg(
        F.count_distinct(F.when(F.col("label") >= 0, F.col("label"))).cast("int").alias("n_clusters"),
        F.count(F.when(F.col("label") == -1, True)).alias("n_noise"),
    )
    passing = summary.filter(gated(F.col("n_clusters"), gate)).select("g", "candidate_id")
    labels = runs.join(F.broadcast(passing), ["g", "candidate_id"], "left_semi").select(
        "g", F.col("candidate_id").alias("run"), F.col("position").alias("id"), "label")
    pcs = F.array(*components(projected))
    vectors = {"components": pcs, "augmented": F.concat(F.col("z"), pcs)}[space]
    sil = shared_silhouettes(projected.select("g", F.col("position").alias("id"), vectors.alias("v")), labels,
                             gate[1], with_label=space == "augmented", sample=sample)
    sil = sil.withColumnRenamed("run", "candidate_id")
    return summary.join(sil, ["g", "candidate_id"], "left").select(
        "fold", "candidate_id", "eps", "min_samples", "n_clusters", "n_noise",
        F.when(gated(F.col("n_clusters"), gate), F.coalesce(F.col("score"), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("score"),
    )


def summarize_folds(fold_scores: DataFrame, gate=GATE) -> DataFrame:
    """Per candidate: mean gated score over folds and how many folds passed the gate."""
    return fold_scores.groupBy("candidate_id", "eps", "min_samples").agg(
        # Rounded, so that equal clusterings tie whatever order their scores were added in.
        F.round(F.avg("score"), 12).alias("mean_score"),
        F.sum(F.when(gated(F.col("n_clusters"), gate), 1).otherwise(0)).cast("int").alias("folds_passed"),
    )


def grid_search(spark: SparkSession, table: FeatureTable, space: str = "augmented",
                eps_grid=EPS_GRID, ms_grid=MIN_SAMPLES_GRID, folds: int = N_FOLDS,
                sample: int | None = None, k_grid=K_GRID) -> SearchResult:
    """Score every candidate on every fold's training customers."""
    projected, runs = fold_runs(spark, table, eps_grid, ms_grid, folds, k_grid)
    fold_scores = cut_lineage(score_runs(spark, projected, runs, space, sample=sample))
    runs.unpersist()
    return SearchResult(fold_scores, cut_lineage(summarize_folds(fold_scores)))


def sampled_grid_search(spark: SparkSession, table: FeatureTable, space: str = "augmented",
                        error: float = 0.02, failure: float = 0.01) -> SearchResult:
    """``grid_search`` with estimated silhouettes: linear, not quadratic, in the customers.

    With probability ``1 - failure`` every candidate's mean score is within ``error``
    of the exact one: Hoeffding's bound for all candidates together, over the
    independent samples of the folds. Folds no larger than a sample are scored exactly.
    """
    candidate_count = len(EPS_GRID) * len(MIN_SAMPLES_GRID)
    sample = -(-sample_size(error, failure / candidate_count) // N_FOLDS)
    return grid_search(spark, table, space, sample=sample)


def tuned_segments(spark: SparkSession, table: FeatureTable, space: str = "augmented"):
    """Run the search, then refit the winner on all customers."""
    search = grid_search(spark, table, space)
    best = search.best().collect()[0]
    model = fit_segments(spark, table, best["eps"], best["min_samples"])
    return search, model
