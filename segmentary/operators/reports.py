"""Reports over a fitted segmentation: sizes, centroids, profiles, words.

Everything is keyed by label, or by label and feature, so results hold one
row per segment (plus the noise group, label -1) and stay small whatever
the number of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.functions.columns import (
    band_index,
    band_word,
    round_half_even,
    signed_for_banding,
)

PCS = ("PC1", "PC2", "PC3")


def components(df: DataFrame) -> list[str]:
    """The principal component columns that ``df`` has."""
    return [c for c in PCS if c in df.columns]


def segment_sizes(assignments: DataFrame) -> DataFrame:
    """label, n: customers per label, noise included."""
    return assignments.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def segment_centroids(assignments: DataFrame) -> DataFrame:
    """label, means of the components and n, noise included."""
    return assignments.groupBy("label").agg(
        *[F.avg(c).alias(c) for c in components(assignments)], F.count(F.lit(1)).alias("n")
    )


def segment_count_summary(assignments: DataFrame) -> DataFrame:
    """n_clusters (labels >= 0), n_noise and n_customers."""
    return assignments.agg(
        F.count_distinct(F.when(F.col("label") >= 0, F.col("label"))).cast("int").alias("n_clusters"),
        F.count(F.when(F.col("label") == -1, True)).alias("n_noise"),
        F.count(F.lit(1)).alias("n_customers"),
    )


def segment_scaled_profile(assignments: DataFrame, features: list[str]) -> DataFrame:
    """label, feature, mean_z: mean z-score of each feature per label."""
    means = assignments.groupBy("label").agg(
        *[F.avg(F.col("z")[i]).alias(f"m{i}") for i in range(len(features))]
    )
    return means.select(
        "label",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean_z"))
            for i, f in enumerate(features)
        ])).alias("p"),
    ).select("label", "p.feature", "p.mean_z")


def segment_profile(assignments: DataFrame, features: list[str], rounded: bool = True) -> DataFrame:
    """label, feature, value: mean of each raw feature per label, in original units.

    Values are rounded to 3 decimals half to even, negative zero written as 0.
    """
    means = assignments.groupBy("label").agg(
        *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(len(features))]
    )
    value = (lambda c: round_half_even(c, 3)) if rounded else (lambda c: c)
    return means.select(
        "label",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), value(F.col(f"m{i}")).alias("value"))
            for i, f in enumerate(features)
        ])).alias("p"),
    ).select("label", "p.feature", "p.value")


def band_edges(signed: DataFrame) -> DataFrame:
    """feature, min, max, lo, hi, n_bands from (label, feature, signed) rows."""
    agg = signed.groupBy("feature").agg(F.min("signed").alias("min"), F.max("signed").alias("max"))
    spread = F.col("max") - F.col("min")
    return agg.select(
        "feature", "min", "max",
        (F.col("min") - F.lit(0.01) * spread).alias("lo"),
        (F.col("max") + F.lit(0.01) * spread).alias("hi"),
        F.when(F.col("min") > 0, F.lit(2)).otherwise(F.lit(4)).cast("int").alias("n_bands"),
    )


def signed_profile(profile: DataFrame, vocabulary: list[str]) -> DataFrame:
    """label, feature, signed: the profile with spending categories negated."""
    is_category = F.col("feature").isin(*vocabulary) if vocabulary else F.lit(False)
    return profile.select(
        "label", "feature", signed_for_banding("feature", "value", is_category).alias("signed")
    )


def segment_interpretation(profile: DataFrame, vocabulary: list[str]) -> DataFrame:
    """label, feature, signed, word: each profile value replaced by its band word."""
    signed = signed_profile(profile, vocabulary)
    edges = band_edges(signed).select("feature", "lo", "hi")
    # One row of edges per feature: bounded by the number of features.
    joined = signed.join(F.broadcast(edges), "feature")
    return joined.select(
        "label", "feature", "signed",
        band_word("feature", band_index("signed", "lo", "hi")).alias("word"),
    )


def noise_customers(assignments: DataFrame) -> DataFrame:
    """Noise customers with their distance to the nearest segment centroid."""
    pcs = components(assignments)
    noise = assignments.filter(F.col("label") == -1).select("psid", "label", *pcs)
    centroids = segment_centroids(assignments).filter(F.col("label") >= 0).select(
        *[F.col(c).alias(f"c_{c}") for c in pcs])
    # All centroids in one row, for the noise label: as many as there are segments.
    centroids = centroids.agg(F.collect_list(F.struct("*")).alias("centroids")).withColumn("label", F.lit(-1))
    nearest = F.array_min(F.transform("centroids", lambda c: F.sqrt(sum(
        ((F.col(p) - c[f"c_{p}"]) * (F.col(p) - c[f"c_{p}"]) for p in pcs), F.lit(0.0)))))
    return noise.join(F.broadcast(centroids), "label").select("psid", *pcs, nearest.alias("nearest_centroid_distance"))


def scatter_points(assignments: DataFrame) -> DataFrame:
    """Points (kind 'point') and segment centroids (kind 'centroid') for plotting."""
    points = assignments.select(
        F.lit("point").alias("kind"), "psid", "label", *components(assignments),
        (F.col("label") == -1).alias("is_noise"),
    )
    cents = segment_centroids(assignments).filter(F.col("label") >= 0).select(
        F.lit("centroid").alias("kind"), F.lit(None).cast("string").alias("psid"), "label", *components(assignments),
        F.lit(False).alias("is_noise"),
    )
    return points.unionByName(cents)


def density_grid(assignments: DataFrame, n: int = 200) -> DataFrame:
    """Customers per label and cell of a grid with ``n`` intervals along each component.

    Plot data whose size depends on the grid, not on the customers. PC1.. are the
    middles of a cell; a value on a border belongs to the upper interval, the largest
    value to the last one.
    """
    pcs = components(assignments)
    ends = assignments.agg(*[f(c).alias(f"{name}_{c}") for c in pcs for name, f in (("lo", F.min), ("hi", F.max))]).first()
    cells, middles = [], []
    for i, c in enumerate(pcs, 1):
        low, width = ends[f"lo_{c}"] or 0.0, (ends[f"hi_{c}"] or 0.0) - (ends[f"lo_{c}"] or 0.0)
        place = F.least(F.floor((F.col(c) - low) * n / width), F.lit(n - 1)) if width else F.lit(0)
        cells.append(place.cast("int").alias(f"cell{i}"))
        middles.append((F.lit(low) + (F.col(f"cell{i}") + 0.5) * width / n).alias(c))
    counts = assignments.groupBy("label", *cells).agg(F.count(F.lit(1)).alias("n_customers"))
    return counts.select("label", *[f"cell{i}" for i in range(1, len(pcs) + 1)], *middles, "n_customers")
