"""Running totals within keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentary.runtime import cut_lineage


def running_totals(df: DataFrame, key: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same ``key``.

    Rows are dealt by ranges of (key, order), so one key may fill many
    partitions. Only a partition's first key can go on from earlier partitions;
    those carried sums are at most one row per partition and are broadcast.
    """
    parts = cut_lineage(
        df.repartitionByRange(F.asc_nulls_last(key), *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        parts.groupBy(F.col(key).alias(key), "_part").agg(F.sum(value).alias("_sum"))
        .withColumn("_carried", F.sum("_sum").over(earlier))
        .filter(F.col("_carried").isNotNull())
        .select(F.col("_part").alias("_p"), F.col(key).alias("_k"), "_carried"))
    inside = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = parts.join(F.broadcast(carried), (F.col("_part") == F.col("_p")) & F.col(key).eqNullSafe(F.col("_k")), "left")
    total = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return joined.withColumn(out, total).select(*df.columns, out)
