"""Distributed natural ordering of customers.

Customers are ordered by the integer inside their key, then by the key
itself, so ``usr_2`` precedes ``usr_10``. This order decides the folds of the
parameter search and the numbering of clusters.

A global ``row_number()`` without ``partitionBy`` would pull every customer
into one task. Instead the keys are range-partitioned, sorted inside each
partition, numbered locally, and shifted by the sizes of the preceding
partitions (one small count per partition reaches the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.functions.columns import key_suffix
from segmentary.runtime import cut_lineage


def rank_in_order(df: DataFrame, order: list[str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering the rows of ``df`` in ``order``.

    ``order`` must be a total order (unique per row) for the result to be
    deterministic.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    if not offsets:
        return ranged.drop("_part", "_local").withColumn(name, F.lit(None).cast("long"))
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    # The offsets table has one row per partition, so broadcasting it is bounded.
    joined = ranged.join(F.broadcast(offset_df), "_part")
    local_index = F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33)
    return joined.withColumn(name, F.col("_offset") + local_index + F.lit(1)).drop(
        "_part", "_local", "_offset"
    )


def natural_order(customers: DataFrame) -> DataFrame:
    """One row per distinct customer key: psid, suffix and position."""
    keys = customers.select("psid").distinct().select("psid", key_suffix("psid").alias("suffix"))
    return rank_in_order(keys, ["suffix", "psid"]).select("psid", "suffix", "position")
