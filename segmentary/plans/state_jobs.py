"""Jobs that keep stored tables current: keyed loads, merges and a resumable search."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.functions.columns import feature_category
from segmentary.operators import currency, features, upsert
from segmentary.plans import model_jobs
from segmentary.plans import segmentation as seg
from segmentary.runtime import run_dir
from segmentary.sources.tables import BANK_TRANSACTIONS, FX_RATES, RawTables

TX_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BANK_TRANSACTIONS.fields)
FX_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FX_RATES.fields)
FOLD_SCORES_SCHEMA = ("fold int, candidate_id int, eps double, min_samples int, n_clusters int, "
                      "n_noise bigint, score double")
ASSIGNMENTS_SCHEMA = "run_id string, psid string, label int, eps double, min_samples int"
SUMS_SCHEMA = "psid string, feature string, currency_code string, amount double, n bigint, part string"


def _month(column: str) -> F.Column:
    """Partition of a row by its date; rows without one share a partition."""
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("undated"))


# Transaction feed ---------------------------------------------------------------

def upsert_transactions(batch: DataFrame, store_dir: str) -> None:
    """Merge rows of the feed into the table at ``store_dir`` by transaction_id.

    Copies of a row carry the same load time, so only the months of loading that the
    batch touches are searched for them. A batch may come again or in pieces.
    """
    upsert.add_new(batch.withColumn("load_month", _month("loaded_at")), store_dir, ["transaction_id"], "load_month")


def stored_transactions(spark: SparkSession, store_dir: str) -> DataFrame:
    return upsert.read_stored(spark, store_dir, f"{TX_SCHEMA}, load_month string").drop("load_month")


def transactions_upsert(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the feed into a table keyed by transaction_id, with a partition for each month of loading."""
    store_dir = store_dir or run_dir(spark, "transactions")
    upsert_transactions(RawTables(spark, source_dir).transactions, store_dir)
    return stored_transactions(spark, store_dir)


def valid_quotes(fx: DataFrame) -> F.Column:
    return (
        F.col("currency").isNotNull() & F.col("rate_date").isNotNull() & F.col("per_base").isNotNull()
        & ~F.isnan("per_base") & (F.col("per_base") > 0)
    )


def upsert_rates(batch: DataFrame, store_dir: str) -> None:
    """Merge quotes by (currency, rate_date) into ``rates`` under ``store_dir``; invalid ones go to ``rejected``."""
    tagged = batch.withColumn("month", _month("rate_date"))
    good = tagged.filter(valid_quotes(batch)).dropDuplicates(["currency", "rate_date"])
    upsert.replace_by_key(good, f"{store_dir}/rates", ["currency", "rate_date"], "month")
    upsert.add_new(tagged.filter(~valid_quotes(batch)), f"{store_dir}/rejected", batch.columns, "month")


def stored_rates(spark: SparkSession, store_dir: str, table: str = "rates") -> DataFrame:
    return upsert.read_stored(spark, f"{store_dir}/{table}", f"{FX_SCHEMA}, month string").drop("month")


def fx_rates_upsert(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load all quotes, then load them again: a later delivery of a quote replaces the stored one."""
    store_dir = store_dir or run_dir(spark, "fx-rates")
    quotes = spark.read.schema(FX_RATES).parquet(f"{source_dir.rstrip('/')}/fx_rates.parquet")
    for _ in range(2):
        upsert_rates(quotes, store_dir)
    return stored_rates(spark, store_dir)


# Feature table and assignments ----------------------------------------------------

def feature_table_upsert(stored: DataFrame, batch: DataFrame, out_dir: str) -> DataFrame:
    """Merge a recomputed batch of long feature rows into a feature table.

    The merged table is written to the new folder ``out_dir``, so jobs that still read
    the old one aren't disturbed.
    """
    upsert.merge_customer_features(stored, batch).write.parquet(out_dir)
    return stored.sparkSession.read.parquet(out_dir)


def assignments_upsert(store_dir: str, run_id: str, labels: DataFrame, eps: float, min_samples: int) -> DataFrame:
    """Store one run's labels; rerunning ``run_id`` replaces all of its rows."""
    rows = labels.select(
        F.lit(run_id).alias("run_id"), "psid", F.col("label").cast("int").alias("label"),
        F.lit(float(eps)).alias("eps"), F.lit(int(min_samples)).alias("min_samples"),
    )
    upsert.replace_parts(rows, store_dir, "run_id")
    return upsert.read_stored(labels.sparkSession, store_dir, ASSIGNMENTS_SCHEMA).select(*rows.columns)


# Incremental features ---------------------------------------------------------------

def add_sums(rows: DataFrame, part: F.Column, state_dir: str) -> None:
    """Store what raw transaction ``rows`` add to each customer's sums, in place of their parts' earlier sums."""
    usable = rows.select("psid", feature_category().alias("feature"), "currency_code", "amount", part.alias("part"))
    sums = usable.dropna(subset=["psid", "feature", "amount"]).groupBy("part", "psid", "feature", "currency_code").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    upsert.replace_parts(sums, state_dir, "part")


def features_of_sums(raw: RawTables, state_dir: str) -> DataFrame:
    """psid, feature, value, position from the stored sums, without reading any transaction again.

    Sums are kept in their own currencies and converted here: a new quote changes the
    features of customers without new transactions too, and may be a currency's first.
    """
    stored = upsert.read_stored(raw.spark, state_dir, SUMS_SCHEMA).groupBy("psid", "feature", "currency_code").agg(
        F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    means = currency.convert_latest(stored, raw.fx_rates, "amount", "currency_code", "amount_hkd").filter(
        F.col("amount_hkd").isNotNull()).groupBy("psid", "feature").agg(
        (F.sum("amount_hkd") / F.sum("n")).alias("mean_hkd"))
    return features.assemble_features(
        means, "mean_hkd", features.balance_totals(raw.accounts, raw.fx_rates),
        features.savings_totals(raw.budgets, raw.fx_rates)).long()


def initial_features(spark: SparkSession, source_dir: str, cutoff: datetime, state_dir: str) -> DataFrame:
    """Features of the rows loaded at or before ``cutoff``; their sums are stored by month of loading."""
    raw = RawTables(spark, source_dir)
    early = raw.transactions.filter((F.col("loaded_at") <= F.lit(cutoff)) | F.col("loaded_at").isNull())
    add_sums(early, _month("loaded_at"), state_dir)
    return features_of_sums(raw, state_dir)


def incremental_features(spark: SparkSession, source_dir: str, cutoff: datetime, state_dir: str) -> DataFrame:
    """Bring the features up to date with rows loaded after ``cutoff``.

    The stored months show how far the rows have been processed. The latest of them may
    have been stored before it was over, so it is summed again with the months after it.
    """
    raw = RawTables(spark, source_dir)
    stored = upsert.read_stored(spark, state_dir, SUMS_SCHEMA).filter("part <> 'undated'").agg(F.max("part")).first()[0]
    since = max(f"{cutoff:%Y-%m}", stored or "")
    add_sums(raw.transactions.filter(F.col("loaded_at") >= F.to_date(F.lit(f"{since}-01"))), _month("loaded_at"), state_dir)
    return features_of_sums(raw, state_dir)


# Resumable parameter search ---------------------------------------------------------

def resume_search(spark: SparkSession, table: features.FeatureTable, runs_dir: str,
                  budget_folds: int | None = None, space: str = "augmented") -> DataFrame | None:
    """Score the (fold, candidate) runs not yet recorded in ``runs_dir``.

    Runs are scored fold by fold and each fold's scores are recorded as soon
    as they are known. ``budget_folds`` stops after that many folds (as a
    stopped run would). Returns the candidate scores once all runs are
    recorded, else None. A run recorded twice counts once.
    """
    all_runs = {(f, c) for f in range(seg.N_FOLDS) for c in range(len(seg.EPS_GRID) * len(seg.MIN_SAMPLES_GRID))}
    recorded = upsert.read_stored(spark, runs_dir, FOLD_SCORES_SCHEMA)
    have = {(r["fold"], r["candidate_id"]) for r in recorded.select("fold", "candidate_id").distinct().collect()}
    for done, fold in enumerate(sorted({f for f, _ in all_runs - have})):
        if budget_folds is not None and done >= budget_folds:
            return None
        todo = sorted((f, c) for f, c in all_runs - have if f == fold)
        projected, runs = seg.fold_runs(spark, table, only=spark.createDataFrame(todo, "fold int, candidate_id int"))
        scores = seg.score_runs(spark, projected, runs, space)
        scores.select(*[c.split()[0] for c in FOLD_SCORES_SCHEMA.split(", ")]).write.mode("append").parquet(runs_dir)
    return seg.summarize_folds(
        upsert.read_stored(spark, runs_dir, FOLD_SCORES_SCHEMA).dropDuplicates(["fold", "candidate_id"]))


def grid_search_resume(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run the search with a stop after two folds, then resume it to the end.

    The candidate scores are written once the scores of all runs are recorded.
    """
    base = store_dir or run_dir(spark, "search-resume")
    table = model_jobs.features_of(spark, source_dir)
    scores = resume_search(spark, table, f"{base}/fold_scores", budget_folds=2)
    if scores is None:
        scores = resume_search(spark, table, f"{base}/fold_scores")
    scores.write.mode("overwrite").parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")
