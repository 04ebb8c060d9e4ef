"""Structured Streaming versions of the transaction-feed jobs.

The transaction feed is read with ``readStream`` from the folder of raw
tables; rates, accounts and budgets are static tables joined to each
micro-batch. Every query has its own checkpoint folder, so a restart resumes
after the last committed batch; file sinks and merges that replace what a batch
wrote before make each batch land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.operators import currency, features, quality
from segmentary.plans import state_jobs
from segmentary.runtime import run_dir
from segmentary.sources.tables import BANK_TRANSACTIONS, RawTables, clean_doubles

ON_TIME_DAYS = 3
KEYS = "batch int, day date"
TOTALS = "feature string, total_hkd double, n bigint, day date"


def transaction_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The transaction table read as a stream: new files are new rows.

    The table may be one file, several files or folders of part files.
    """
    reader = spark.readStream.schema(BANK_TRANSACTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return clean_doubles(reader.parquet(f"{source_dir.rstrip('/')}/bank_transactions*.parquet"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def converted_feed(stream: DataFrame, fx: DataFrame, out: str, checkpoint: str) -> None:
    """Append each arriving row converted at its own day's rates."""
    conv = currency.convert_dated(
        stream.select("transaction_id", "psid", "made_on", "amount", "currency_code"),
        fx, "amount", "currency_code", "made_on", "amount_hkd",
    ).select("transaction_id", "psid", "made_on", "amount_hkd")
    _run(conv.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def streaming_converted_transactions(spark: SparkSession, source_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Converted feed written append-only; returns the output table."""
    base = out_dir or run_dir(spark, "stream-converted")
    fx = RawTables(spark, source_dir).fx_rates
    converted_feed(transaction_stream(spark, source_dir), fx, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def quarantine_feed(stream: DataFrame, fx: DataFrame, out: str, clean: str, checkpoint: str) -> None:
    """Divert failing rows with their reasons; pass the others on unchanged."""
    q = quality.quarantine(stream, "bank_transactions", fx)
    _run(q.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    ok = quality.passing_rows(stream, "bank_transactions", fx)
    _run(ok.writeStream.format("parquet").option("path", clean)
         .option("checkpointLocation", f"{checkpoint}/clean").trigger(availableNow=True).start())


def streaming_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of the arriving transactions; returns the quarantine table."""
    base = out_dir or run_dir(spark, "stream-quarantine")
    fx = RawTables(spark, source_dir).fx_rates
    quarantine_feed(transaction_stream(spark, source_dir), fx, f"{base}/quarantine", f"{base}/clean",
                    f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/quarantine")


def daily_totals_feed(stream: DataFrame, fx: DataFrame, base: str, on_time_days: int = ON_TIME_DAYS) -> None:
    """Keep daily HKD totals per category of on-time rows; later rows go to a side table.

    Each micro-batch writes its new rows into folders of its own, by day, and
    then recomputes the totals of the days that it touches. No row is dropped for the
    order in which files arrive, copies count once however far apart they
    come, and a batch replayed after a stop replaces what it wrote before.
    """
    spark = stream.sparkSession
    deadline = F.col("made_on").cast("timestamp_ntz") + F.expr(f"INTERVAL {on_time_days} DAYS")

    def new_rows(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
        """Write the rows whose transaction_id no earlier batch has; return all rows stored."""
        once = rows.dropDuplicates(["transaction_id"]).withColumn("day", F.col("made_on"))
        if batch_id:
            earlier = spark.read.schema(f"transaction_id bigint, {KEYS}").parquet(folder).filter(F.col("batch") < batch_id)
            once = once.join(earlier.select("transaction_id", "day"), ["transaction_id", "day"], "left_anti")
        once.write.partitionBy("day").mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        return spark.read.schema(f"{rows.schema.toDDL()}, {KEYS}").parquet(folder)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new_rows(batch.filter(F.col("loaded_at") >= deadline), f"{base}/late", batch_id)
        stored = new_rows(batch.filter(F.col("loaded_at") < deadline), f"{base}/on-time", batch_id)
        days = stored.filter(F.col("batch") == batch_id).select("day").distinct()
        touched = stored.join(F.broadcast(days), "day", "left_semi").drop("day", "batch")
        totals = features.usable_transactions(touched, fx, dated=True).groupBy(
            F.col("made_on").alias("day"), "feature"
        ).agg(F.sum("amount_hkd").alias("total_hkd"), F.count(F.lit(1)).alias("n"))
        totals.write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            f"{base}/totals")

    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())


def daily_category_totals_late_cutoff(spark: SparkSession, source_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Daily totals of rows at most three days late; returns the totals table."""
    base = out_dir or run_dir(spark, "stream-daily")
    fx = RawTables(spark, source_dir).fx_rates
    daily_totals_feed(transaction_stream(spark, source_dir), fx, base)
    return spark.read.schema(TOTALS).parquet(f"{base}/totals").select("day", "feature", "total_hkd", "n")


def customer_features_feed(stream: DataFrame, state_dir: str, checkpoint: str) -> None:
    """Keep every customer's sums current; a batch replayed after a restart replaces its own."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        state_jobs.add_sums(batch, F.lit(f"batch-{batch_id}"), state_dir)

    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def streaming_customer_features(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Features of all customers after the stream has been consumed."""
    base = out_dir or run_dir(spark, "stream-features")
    customer_features_feed(transaction_stream(spark, source_dir), f"{base}/sums", f"{base}/checkpoint")
    return state_jobs.features_of_sums(RawTables(spark, source_dir), f"{base}/sums")
