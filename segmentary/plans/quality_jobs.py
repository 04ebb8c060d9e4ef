"""Data-quality jobs over a folder of raw tables, each of ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.operators import features, quality
from segmentary.plans.feature_jobs import build_feature_table, write_feature_outputs
from segmentary.runtime import exact_names, run_dir
from segmentary.sources import feature_io
from segmentary.sources.tables import RawTables, read_table


def raw_rows_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows that cannot feed the features, one row per failed check.

    Writes the quarantined rows and, beside them, the passing rows of every
    table unchanged.
    """
    fx = RawTables(spark, source_dir).fx_rates
    parts = None
    out = out_dir or run_dir(spark, "quarantine")
    for source in quality.RAW_SOURCES:
        df = read_table(spark, source_dir, source)
        q = quality.quarantine(df, source, fx)
        parts = q if parts is None else parts.unionByName(q)
        quality.passing_rows(df, source, fx).write.mode("overwrite").parquet(f"{out}/clean/{source}")
    parts.write.mode("overwrite").parquet(f"{out}/quarantine")
    return parts


def raw_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, repeated rows and each defect's count per raw table."""
    fx = RawTables(spark, source_dir).fx_rates
    parts = None
    for source in quality.RAW_SOURCES:
        q = quality.quality_summary(read_table(spark, source_dir, source), source, fx)
        parts = q if parts is None else parts.unionByName(q)
    return parts


def unconvertible_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency codes without rates, with their rows and money per table."""
    fx = RawTables(spark, source_dir).fx_rates
    parts = None
    for source in quality.RAW_SOURCES:
        q = quality.unconvertible(read_table(spark, source_dir, source), source, fx)
        parts = q if parts is None else parts.unionByName(q)
    return parts


def fx_rate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per currency: quote span, weekdays without a quote and rows using it."""
    raw = RawTables(spark, source_dir)
    used = (
        raw.transactions.select(F.col("currency_code").alias("currency"))
        .unionByName(raw.accounts.select(F.col("currency_code").alias("currency")))
        .unionByName(raw.budgets.select("currency"))
        .filter(F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("n_used"))
    )
    return quality.rate_gaps(raw.fx_rates, used)


def late_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late the feed delivers rows, per month of the transaction date."""
    return quality.late_transactions(RawTables(spark, source_dir).transactions)


@exact_names
def feature_table_validation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Problems of the written wide feature table; none when it is valid."""
    table = build_feature_table(spark, source_dir)
    out = out_dir or run_dir(spark, "validate")
    write_feature_outputs(spark, table, out)
    raw = spark.read.option("header", True).csv(f"{out}/features")
    names = [c for c in raw.columns if c != "psid"]
    return quality.validate_wide(raw, names)


def _long(spark: SparkSession, source_dir: str):
    table = build_feature_table(spark, source_dir)
    return table, table.long().select("psid", "feature", "value")


def feature_box_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of every feature over all customers."""
    _, long = _long(spark, source_dir)
    return quality.box_statistics(long)


def feature_box_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose feature values fall outside the whiskers."""
    _, long = _long(spark, source_dir)
    return quality.box_outliers(long, quality.box_statistics(long))


def approx_feature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartiles and median of every feature."""
    table = build_feature_table(spark, source_dir)
    return quality.approx_quantiles(table.wide, table.features)


def approx_customers_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers with usable rows per category."""
    raw = RawTables(spark, source_dir)
    usable = features.usable_transactions(raw.transactions, raw.fx_rates)
    return quality.approx_customers_per_category(usable)


def read_written_features(spark: SparkSession, out_dir: str):
    vocab = feature_io.read_vocabulary(spark, f"{out_dir}/vocabulary")
    return feature_io.read_feature_table(spark, f"{out_dir}/features", vocab)
