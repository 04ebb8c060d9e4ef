"""Files passed between the feature build and the segmentation.

* The wide feature table: CSV with a header, ``psid`` first, one double per
  feature, rows in natural key order.
* The vocabulary: one JSON array of the category feature names, sorted.
* Profiles: CSV, one row per label in label order.

Doubles are written in Java's shortest round-trip form, so reading a file
back gives the same values.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.functions.columns import TOTAL_FEATURES
from segmentary.operators.features import FeatureTable, quoted
from segmentary.runtime import cut_lineage, exact_names


@exact_names
def write_feature_table(table: FeatureTable, path: str) -> None:
    """Write the wide table: psid first, one column per feature, in position order."""
    cols = ["psid", *[quoted(f) for f in table.features]]
    (
        table.wide.repartitionByRange("position")
        .sortWithinPartitions("position")
        .select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_vocabulary(spark: SparkSession, vocabulary: list[str], path: str) -> None:
    """Write the category names as one sorted JSON array of strings."""
    text = json.dumps(sorted(vocabulary), ensure_ascii=False)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_vocabulary(spark: SparkSession, path: str) -> list[str]:
    """Read the JSON array written by ``write_vocabulary``."""
    rows = (
        spark.read.text(path, wholetext=True)
        .select(F.explode(F.from_json("value", "array<string>")).alias("feature"))
        .collect()
    )
    return [r["feature"] for r in rows]


@exact_names
def read_feature_table(spark: SparkSession, path: str, vocabulary: list[str] | None = None,
                       order_col: str = "position") -> FeatureTable:
    """Read a wide feature table: ``psid`` is the key, every other column a double.

    Columns bind by header name. Positions are recomputed from the keys, so
    the file's row order does not matter.
    """
    from segmentary.operators.ordering import natural_order

    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    names = [c for c in raw.columns if c != "psid"]
    typed = raw.select(
        "psid",
        *[F.col(quoted(c)).cast("double").alias(c) for c in names],
    )
    if vocabulary is None:
        vocabulary = [c for c in names if c not in TOTAL_FEATURES]
    order = natural_order(typed.select("psid"))
    wide = typed.join(order.select("psid", order_col), "psid").select(
        "psid", order_col, *[quoted(c) for c in names]
    )
    return FeatureTable(cut_lineage(wide), [c for c in vocabulary if c in names], names)


@exact_names
def write_profile(profile_long: DataFrame, features: list[str], path: str,
                  value: str = "value") -> None:
    """Write a per-label profile as CSV: label, then one column per feature."""
    wide = profile_long.groupBy("label").pivot("feature", features).agg(F.first(value))
    (
        wide.select("label", *[quoted(f) for f in features])
        .coalesce(1)
        .sortWithinPartitions("label")
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
