"""Model-side jobs over a folder of raw tables.

Each function takes ``(spark, source_dir)`` and returns a DataFrame; the
fixed-parameter ones use eps 0.5 and min_samples 10 unless told otherwise.
The parameter search is the expensive step, so one search result is kept
per session, source folder and variant, and reused while the raw files are
unchanged (their sizes and modification times are part of the key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.operators import density, reports, scaling
from segmentary.operators import silhouette as sil
from segmentary.operators.silhouette_bounds import silhouette_within
from segmentary.operators.features import FeatureTable
from segmentary.plans import segmentation as seg
from segmentary.plans.feature_jobs import build_feature_table
from segmentary.plans.segmenter import Segmenter
from segmentary.runtime import cut_lineage, run_dir
from segmentary.sources import feature_io
from segmentary.sources.tables import SCHEMAS, table_stamp

EPS = 0.5
MIN_SAMPLES = 10
PCS = seg.PCS

_cache: dict = {}


def _fingerprint(spark: SparkSession, source_dir: str, *extra) -> tuple:
    stamps = tuple(table_stamp(spark, source_dir, name) for name in SCHEMAS)
    return (spark.sparkContext.applicationId, source_dir, stamps, extra)


def features_of(spark: SparkSession, source_dir: str, agg: str = "mean",
                loaded_before: str | None = None) -> FeatureTable:
    key = _fingerprint(spark, source_dir, "features", agg, loaded_before)
    if key not in _cache:
        _cache[key] = build_feature_table(spark, source_dir, agg=agg, loaded_before=loaded_before)
    return _cache[key]


def model_of(spark: SparkSession, source_dir: str, eps: float = EPS,
             min_samples: int = MIN_SAMPLES) -> seg.FittedSegments:
    key = _fingerprint(spark, source_dir, "fit", float(eps), int(min_samples))
    if key not in _cache:
        _cache[key] = seg.fit_segments(spark, features_of(spark, source_dir), eps, min_samples)
    return _cache[key]


def search_of(spark: SparkSession, source_dir: str, space: str = "augmented", agg: str = "mean",
              loaded_before: str | None = None, sampled: bool = False) -> seg.SearchResult:
    """The parameter search; ``sampled`` estimates its silhouettes, for tables too large for exact ones."""
    key = _fingerprint(spark, source_dir, "search", space, agg, loaded_before, sampled)
    if key not in _cache:
        search = seg.sampled_grid_search if sampled else seg.grid_search
        _cache[key] = search(spark, features_of(spark, source_dir, agg, loaded_before), space)
    return _cache[key]


def tuned_model_of(spark: SparkSession, source_dir: str, space: str = "augmented", agg: str = "mean",
                   loaded_before: str | None = None, sampled: bool = False) -> seg.FittedSegments:
    key = _fingerprint(spark, source_dir, "tuned", space, agg, loaded_before, sampled)
    if key not in _cache:
        best = search_of(spark, source_dir, space, agg, loaded_before, sampled).best().collect()[0]
        table = features_of(spark, source_dir, agg, loaded_before)
        _cache[key] = seg.fit_segments(spark, table, best["eps"], best["min_samples"])
    return _cache[key]


# Fixed-parameter model ------------------------------------------------------

def feature_scaling_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, population deviation and scale of every feature."""
    table = features_of(spark, source_dir)
    stats = seg.project_table(spark, table)[0].stats
    names = table.features
    return stats.select(
        F.explode(F.arrays_zip(
            F.array(*[F.lit(f) for f in names]).alias("feature"), "mean", "std_pop", "scale"
        )).alias("s")
    ).select(F.col("s.feature").alias("feature"), "s.mean", "s.std_pop", "s.scale")


def standardized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """z-score of every customer feature."""
    table = features_of(spark, source_dir)
    _, projected = seg.project_table(spark, table)
    return projected.select(
        "psid",
        F.explode(F.arrays_zip(F.array(*[F.lit(f) for f in table.features]).alias("feature"), "z")).alias("e"),
    ).select("psid", F.col("e.feature").alias("feature"), F.col("e.z").alias("z"))


def restored_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature values in original units, from the z-scores and the scaling alone."""
    return scaling.restore(standardized_features(spark, source_dir), feature_scaling_stats(spark, source_dir))


def pca_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadings, eigenvalues and explained ratios of the three leading components."""
    table = features_of(spark, source_dir)
    basis = seg.project_table(spark, table)[0].basis
    return basis.select(
        "component", "eigenvalue", "explained_ratio",
        F.explode(F.arrays_zip(F.array(*[F.lit(f) for f in table.features]).alias("feature"),
                               "loadings")).alias("e"),
    ).select("component", F.col("e.feature").alias("feature"), F.col("e.loadings").alias("loading"),
             "eigenvalue", "explained_ratio")


def pca_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's three component scores."""
    _, projected = seg.project_table(spark, features_of(spark, source_dir))
    return projected.select("psid", *PCS)


def _points(spark: SparkSession, source_dir: str) -> DataFrame:
    _, projected = seg.project_table(spark, features_of(spark, source_dir))
    return projected.select(F.lit(0).alias("space"), F.col("position").alias("id"), "psid", *PCS)


def radius_neighbour_pairs(spark: SparkSession, source_dir: str, eps: float = EPS) -> DataFrame:
    """Every ordered pair of customers within eps in component space."""
    # Points are named by their customer, so that the pairs, far more than customers, need no join for the keys.
    points = cut_lineage(_points(spark, source_dir).select("space", F.col("psid").alias("id"), *PCS))
    return density.radius_pairs(points, eps).select(
        F.col("id_a").alias("psid_a"), F.col("id_b").alias("psid_b"), "distance")


def neighbour_counts(spark: SparkSession, source_dir: str, eps: float = EPS) -> DataFrame:
    """Customers within eps of each customer, itself included."""
    points = cut_lineage(_points(spark, source_dir))
    spaces = spark.createDataFrame([(0, float(eps))], "space int, eps double")
    counts = density.neighbour_counts(points, spaces)
    return points.join(counts, "id").select("psid", F.col("cnt").cast("long").alias("n_neighbours"))


def core_points(spark: SparkSession, source_dir: str, eps: float = EPS,
                min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Whether each customer has at least min_samples neighbours."""
    return neighbour_counts(spark, source_dir, eps).withColumn("is_core", F.col("n_neighbours") >= min_samples)


def k_distance_curve(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Distance to the k-th nearest customer, ranked from the largest."""
    pts = cut_lineage(_points(spark, source_dir))
    kd = density.k_distances(pts.select("space", "id", *PCS), k)
    with_keys = kd.join(pts.select("space", "id", "psid"), ["space", "id"]).select("psid", "kdist")
    with_keys = with_keys.withColumn("_nk", F.coalesce(-F.col("kdist"), F.lit(float("inf"))))
    from segmentary.operators.ordering import rank_in_order

    return rank_in_order(with_keys, ["_nk", "psid"], "rank").select("psid", "kdist", "rank")


def fit_segments(spark: SparkSession, source_dir: str, eps: float = EPS,
                 min_samples: int = MIN_SAMPLES, out_dir: str | None = None) -> DataFrame:
    """Label every customer with fixed parameters; writes the assignments table."""
    model = model_of(spark, source_dir, eps, min_samples)
    out = out_dir or run_dir(spark, "fit")
    write_model(spark, model, out)
    return model.labels()


def write_model(spark: SparkSession, model: seg.FittedSegments, out: str) -> None:
    """Write assignments, scaling statistics and component basis into ``out``."""
    model.labels().write.mode("overwrite").parquet(f"{out}/assignments")
    model.projection.stats.write.mode("overwrite").parquet(f"{out}/scaling")
    model.projection.basis.write.mode("overwrite").parquet(f"{out}/basis")


def segments_in_two_components(spark: SparkSession, source_dir: str, eps: float = EPS,
                               min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Points and centroids of segments found in the two leading components."""
    model = seg.fit_segments(spark, features_of(spark, source_dir), eps, min_samples, k=2)
    return reports.scatter_points(model.assignments)


def segment_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean component position of each segment and of the noise group."""
    return reports.segment_centroids(model_of(spark, source_dir).assignments)


def segment_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per segment and in the noise group."""
    return reports.segment_sizes(model_of(spark, source_dir).assignments)


def segment_count_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many segments and noise customers a clustering has."""
    return reports.segment_count_summary(model_of(spark, source_dir).assignments)


def segment_scaled_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean z-score of each feature per segment."""
    model = model_of(spark, source_dir)
    return reports.segment_scaled_profile(model.assignments, model.features)


def noise_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlier customers with their distance to the nearest segment centroid."""
    return reports.noise_customers(model_of(spark, source_dir).assignments)


def scatter_points(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data behind the scatter plots: points and centroids; also written to file."""
    df = reports.scatter_points(model_of(spark, source_dir).assignments)
    out = out_dir or run_dir(spark, "scatter")
    df.write.mode("overwrite").parquet(f"{out}/scatter")
    return df


def segment_density_grid(spark: SparkSession, source_dir: str, eps: float = EPS, min_samples: int = MIN_SAMPLES,
                         n: int = 200, out_dir: str | None = None) -> DataFrame:
    """The cluster plot as counts per cell and segment; writes the centroids beside it."""
    model = model_of(spark, source_dir, eps, min_samples)
    return write_density_grid(model, out_dir or run_dir(spark, "density-grid"), n)


def write_density_grid(model: seg.FittedSegments, out: str, n: int = 200) -> DataFrame:
    """Write and return the density grid of ``model``; the centroids of all segments but noise go beside it."""
    reports.segment_centroids(model.assignments).filter("label >= 0").write.mode("overwrite").parquet(f"{out}/centroids")
    reports.density_grid(model.assignments, n).write.mode("overwrite").parquet(f"{out}/grid")
    return model.assignments.sparkSession.read.parquet(f"{out}/grid")


def _silhouette_points(model: seg.FittedSegments, space: str) -> DataFrame:
    a = model.assignments
    return a.select(F.lit(0).cast("long").alias("run"), F.col("position").alias("id"), "label",
                    seg.space_vectors(a, space).alias("v"))


def silhouette_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean silhouette in component space, noise as one group."""
    pts = _silhouette_points(model_of(spark, source_dir), "components")
    return sil.silhouette(pts).select("score")


def silhouette_augmented(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean silhouette over z-scores, components and the label value."""
    pts = _silhouette_points(model_of(spark, source_dir), "augmented")
    return sil.silhouette(pts).select("score")


def silhouette_per_point(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's silhouette value in component space."""
    model = model_of(spark, source_dir)
    pts = _silhouette_points(model, "components")
    values = sil.silhouette_values(sil.silhouette_sums(pts))
    keys = model.assignments.select(F.col("position").alias("id"), "psid")
    return values.join(keys, "id").select("psid", "label", "a", "b", "s")


def silhouette_within_bounds(spark: SparkSession, source_dir: str, error: float = 0.02) -> DataFrame:
    """Each customer's silhouette value within ``error``, also where there are too many to compare all pairs."""
    model = model_of(spark, source_dir)
    values = silhouette_within(_silhouette_points(model, "components").drop("run"), len(PCS), error)
    keys = model.assignments.select(F.col("position").alias("id"), "psid")
    return values.join(keys, "id").select("psid", F.col("label").cast("int").alias("label"), "s")


def silhouette_per_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean silhouette per segment and for the noise group."""
    return silhouette_per_point(spark, source_dir).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_s")
    )


def silhouette_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled estimate of the component-space silhouette."""
    pts = _silhouette_points(model_of(spark, source_dir), "components")
    return sil.silhouette_estimate(pts).select("estimate", "n_sampled")


def gated_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Augmented silhouette if there are four to seven segments, else 0."""
    model = model_of(spark, source_dir)
    summary = reports.segment_count_summary(model.assignments.withColumn("run", F.lit(0).cast("long")))
    score = sil.silhouette(_silhouette_points(model, "augmented"))
    return summary.withColumn("run", F.lit(0).cast("long")).join(score, "run", "left").select(
        "n_clusters", "n_noise",
        F.when(seg.gated(F.col("n_clusters")), F.coalesce("score", F.lit(0.0))).otherwise(0.0).alias("score"),
    )


def contiguous_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five unshuffled folds of customers in natural key order."""
    return seg.contiguous_folds(features_of(spark, source_dir))


def eps_noise_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster all customers for every candidate and report counts and the gate."""
    table = features_of(spark, source_dir)
    _, projected = seg.project_table(spark, table)
    spaces_rows = [(i, float(e)) for i, e in enumerate(seg.EPS_GRID)]
    spaces = spark.createDataFrame(spaces_rows, "space int, eps double")
    pts = projected.select("position", *PCS).select(
        F.explode(F.array(*[F.lit(i) for i, _ in spaces_rows])).alias("space"),
        F.col("position").alias("id"), "position", *PCS,
    )
    labels = density.dbscan_runs(pts, spaces, list(seg.MIN_SAMPLES_GRID), cap_counts=True)
    summary = labels.join(F.broadcast(spaces), "space").groupBy("eps", "min_samples").agg(
        F.count_distinct(F.when(F.col("label") >= 0, F.col("label"))).cast("int").alias("n_clusters"),
        F.count(F.when(F.col("label") == -1, True)).alias("n_noise"),
    )
    cand = seg.candidates(spark)
    return summary.join(F.broadcast(cand), ["eps", "min_samples"]).select(
        "candidate_id", "eps", "min_samples", "n_clusters", "n_noise",
        seg.gated(F.col("n_clusters")).alias("passes"),
    )


# Parameter search and tuned model -------------------------------------------

def fold_candidate_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fold and candidate: clusters, noise and gated score on the training rows."""
    return search_of(spark, source_dir).fold_scores


def grid_search(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean gated score and folds passed per candidate; writes both score tables."""
    res = search_of(spark, source_dir)
    out = out_dir or run_dir(spark, "search")
    res.fold_scores.write.mode("overwrite").parquet(f"{out}/fold_scores")
    res.scores.write.mode("overwrite").parquet(f"{out}/scores")
    return res.scores


def grid_search_components_space(spark: SparkSession, source_dir: str) -> DataFrame:
    """The search scored in component space."""
    return search_of(spark, source_dir, "components").scores


def search_with_sampled_silhouette(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The search with estimated silhouettes; writes the winning parameters."""
    result = search_of(spark, source_dir, sampled=True)
    result.best().write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, 'sampled-search')}/best")
    return result.scores


def tune_all_parameters(spark: SparkSession, source_dir: str, n_components=(2, 3), eps=seg.EPS_GRID,
                        min_samples=seg.MIN_SAMPLES_GRID, out_dir: str | None = None) -> DataFrame:
    """Search any values of all three parameters, refit the best on all customers and write their labels."""
    table = features_of(spark, source_dir)
    result = seg.grid_search(spark, table, eps_grid=eps, ms_grid=min_samples, k_grid=n_components)
    parameters = seg.candidates(spark, eps, min_samples, n_components).select("candidate_id", "n_components")
    scored = result.scores.join(F.broadcast(parameters), "candidate_id")
    # Scores that differ by rounding only are equal; the first candidate wins.
    highest = scored.agg(F.max("mean_score")).first()[0]
    best = scored.filter(F.col("mean_score") >= highest - 1e-9).orderBy("candidate_id").first()
    segmenter = Segmenter(features="x", **{name: best[name] for name in ("eps", "min_samples", "n_components")})
    customers = table.matrix()
    segmenter.fit(customers).transform(customers).select("psid", "label").write.mode("overwrite").parquet(
        f"{out_dir or run_dir(spark, 'tune-all')}/labels")
    return scored.select("candidate_id", "n_components", "eps", "min_samples", "mean_score", "folds_passed",
                         (F.col("candidate_id") == best["candidate_id"]).alias("is_best"))


def best_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The winning candidate of the search."""
    return search_of(spark, source_dir).best()


def tuned_rows(model: seg.FittedSegments) -> DataFrame:
    return model.assignments.select(
        "psid", *PCS, "label", F.lit(model.eps).alias("eps"),
        F.lit(model.min_samples).cast("int").alias("min_samples"),
    )


def tuned_segments(spark: SparkSession, source_dir: str, out_dir: str | None = None, sampled: bool = False) -> DataFrame:
    """Refit the search winner on all customers; writes the assignments table."""
    model = tuned_model_of(spark, source_dir, sampled=sampled)
    write_model(spark, model, out_dir or run_dir(spark, "tuned"))
    return tuned_rows(model)


def tuned_segments_components_space(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit the winner of the component-space search."""
    return tuned_rows(tuned_model_of(spark, source_dir, "components"))


def segment_profile(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rounded mean of every feature per tuned segment; writes the numeric profile."""
    model = tuned_model_of(spark, source_dir)
    prof = reports.segment_profile(model.assignments, model.features)
    feature_io.write_profile(prof, model.features, f"{out_dir or run_dir(spark, 'profile')}/profile")
    return prof


def segment_interpretation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Band words of the tuned profile; writes the worded profile."""
    model = tuned_model_of(spark, source_dir)
    table = features_of(spark, source_dir)
    prof = reports.segment_profile(model.assignments, model.features)
    words = reports.segment_interpretation(prof, table.vocabulary)
    feature_io.write_profile(words, model.features, f"{out_dir or run_dir(spark, 'words')}/words", "word")
    return words


def band_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Band edges per feature of the tuned profile."""
    model = tuned_model_of(spark, source_dir)
    table = features_of(spark, source_dir)
    prof = reports.segment_profile(model.assignments, model.features)
    return reports.band_edges(reports.signed_profile(prof, table.vocabulary))


def segment_profile_sum_variant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of segments tuned on per-category sums instead of means."""
    model = tuned_model_of(spark, source_dir, agg="sum")
    return reports.segment_profile(model.assignments, model.features)


def fixed_segment_interpretation(spark: SparkSession, source_dir: str, eps: float = 1.0,
                                 min_samples: int = 6) -> DataFrame:
    """Band words of the profile of a fixed-parameter fit (no search)."""
    model = model_of(spark, source_dir, eps, min_samples)
    table = features_of(spark, source_dir)
    prof = reports.segment_profile(model.assignments, model.features)
    return reports.segment_interpretation(prof, table.vocabulary)
