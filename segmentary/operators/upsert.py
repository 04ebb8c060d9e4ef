"""Keyed merges into stored tables.

A stored table is a folder of Parquet files, partitioned by one column: the day of
loading, a run, a batch of a stream. New rows are added beside the stored ones, or
replace whole partitions, so that a batch that comes again, or stopped half-way and is
started anew, leaves the same table. One job at a time may write to a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.runtime import cut_lineage


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; empty before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, path: str, part: str) -> None:
    """Write ``rows`` in place of the stored partitions of ``part`` that they belong to."""
    rows.hint("rebalance", part).write.partitionBy(part).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").parquet(path)


def _same_parts(stored: DataFrame, rows: DataFrame, part: str) -> DataFrame:
    """Stored rows of the partitions that ``rows`` touches; all others stay unread."""
    return stored.filter(F.col(part).isin([r[0] for r in rows.select(part).distinct().collect()]))


def add_new(rows: DataFrame, path: str, keys: list[str], part: str) -> None:
    """Add the rows whose ``keys`` their partition of ``part`` doesn't hold yet, each once.

    NULL keys equal each other. Rows with equal keys must belong to the same partition.
    """
    stored = _same_parts(read_stored(rows.sparkSession, path, rows.schema), rows, part).select(
        *[F.col(k).alias(f"_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    rows.dropDuplicates(keys).join(stored, same, "left_anti").hint("rebalance", part).write.partitionBy(part).mode(
        "append").parquet(path)


def replace_by_key(rows: DataFrame, path: str, keys: list[str], part: str) -> None:
    """Let ``rows`` replace stored rows with the same ``keys``; only their partitions are rewritten."""
    stored = _same_parts(read_stored(rows.sparkSession, path, rows.schema), rows, part)
    replace_parts(cut_lineage(merge_by_key(stored, rows, keys)), path, part)


def merge_by_key(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows replace stored rows with the same key; the rest stay."""
    kept = stored.join(incoming.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(incoming)


def merge_customer_features(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge long feature rows (psid, feature, value) of a recomputed batch.

    Customers of the batch take exactly its rows; other stored customers keep
    theirs, and get 0 for features that only the batch has.
    """
    kept = stored.join(batch.select("psid").distinct(), "psid", "left_anti")
    new_features = batch.select("feature").distinct().join(
        stored.select("feature").distinct(), "feature", "left_anti"
    )
    # The vocabulary is small, so its new entries reach the driver.
    extra = [r["feature"] for r in new_features.collect()]
    merged = kept.unionByName(batch.select("psid", "feature", "value"))
    if extra:
        zeros = kept.select("psid").distinct().select(
            "psid", F.explode(F.array(*[F.lit(f) for f in extra])).alias("feature"),
            F.lit(0.0).alias("value"),
        )
        merged = merged.unionByName(zeros)
    return merged
