"""End-to-end jobs and reports that combine features with tuned segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentary.operators import currency, features, quality, reports
from segmentary.plans import model_jobs
from segmentary.plans import segmentation as seg
from segmentary.plans.feature_jobs import write_feature_outputs
from segmentary.plans.quality_jobs import read_written_features
from segmentary.runtime import broadcast_if_small, run_dir
from segmentary.sources import feature_io
from segmentary.sources.tables import RawTables, account_snapshots


def segment_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly HKD totals per tuned segment and category, at each day's rates.

    Rows are first reduced per customer, month and category, so a customer
    with a large share of all rows reaches the label join as a few rows.
    """
    raw = RawTables(spark, source_dir)
    usable = features.usable_transactions(raw.transactions, raw.fx_rates, dated=True)
    per_customer = usable.groupBy("psid", F.trunc("made_on", "month").alias("month"), "feature").agg(
        F.sum("amount_hkd").alias("total")
    )
    labels = model_jobs.tuned_model_of(spark, source_dir).assignments.select("psid", "label")
    return per_customer.join(labels, "psid").groupBy("label", "month", "feature").agg(
        F.sum("total").alias("total_hkd"), F.count(F.lit(1)).alias("n_customers")
    )


def segment_currency_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts and HKD balances per tuned segment and account currency."""
    raw = RawTables(spark, source_dir)
    conv = currency.convert_latest(
        raw.accounts.select("psid", "balance", "currency_code"), raw.fx_rates,
        "balance", "currency_code", "balance_hkd",
    )
    labels = model_jobs.tuned_model_of(spark, source_dir).assignments.select("psid", "label")
    return conv.join(labels, "psid").groupBy("label", "currency_code").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("balance_hkd").alias("balance_hkd")
    )


def savings_goals(budgets: DataFrame, fx: DataFrame, labels: DataFrame) -> DataFrame:
    """Goals, owners and progress in HKD per label and budget status, as stored."""
    rows = currency.convert_latest(budgets, fx, "target_amount", "currency", "target")
    rows = currency.convert_latest(rows, fx, "saved_amount", "currency", "saved").join(labels, "psid")
    known = F.col("target").isNotNull() & F.col("saved").isNotNull()
    return rows.groupBy("label", "status").agg(
        F.count(F.lit(1)).alias("n_goals"), F.count_distinct("psid").alias("n_customers"),
        F.sum(F.when(known, F.col("target"))).alias("target_hkd"),
        F.sum(F.when(known, F.col("saved"))).alias("saved_hkd"),
    ).withColumn("progress", F.try_divide("saved_hkd", "target_hkd"))


def segment_savings_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Savings goals of each tuned segment by status, and how far they are."""
    raw = RawTables(spark, source_dir)
    labels = model_jobs.tuned_model_of(spark, source_dir).assignments.select("psid", "label")
    return savings_goals(raw.budgets, raw.fx_rates, labels)


def balance_trend(snapshots: DataFrame, accounts: DataFrame, fx: DataFrame, labels: DataFrame) -> DataFrame:
    """Month-end balances in HKD per label; an account keeps its last known balance.

    Snapshots are reduced to one per account and month before they are joined.
    """
    last = snapshots.agg(F.trunc(F.max("snapshot_on"), "month")).first()[0]
    monthly = snapshots.filter(F.col("balance").isNotNull()).groupBy(
        "account_id", F.trunc("snapshot_on", "month").alias("month")).agg(
        F.max_by("balance", "snapshot_on").alias("balance"))
    until = F.add_months(F.lead("month").over(Window.partitionBy("account_id").orderBy("month")), -1)
    owned = monthly.withColumn("until", until).join(
        accounts.select("account_id", "psid", "currency_code"), "account_id").join(labels, "psid")
    valued = currency.convert_latest(owned, fx, "balance", "currency_code", "hkd").filter(F.col("hkd").isNotNull())
    months = F.sequence("month", F.coalesce("until", F.lit(last)), F.expr("interval 1 month"))
    return valued.select(
        "label", "hkd", F.explode(months).alias("month")).groupBy("label", "month").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("hkd").alias("balance_hkd"))


def segment_balance_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end account balances of each tuned segment over time."""
    raw = RawTables(spark, source_dir)
    labels = model_jobs.tuned_model_of(spark, source_dir).assignments.select("psid", "label")
    return balance_trend(account_snapshots(spark, source_dir), raw.accounts, raw.fx_rates, labels)


def _held_by_month(values: DataFrame, key: str, value: str, last) -> DataFrame:
    """(key, month, value, value_before) from (key, month, value) rows: a value holds until the next one.

    ``value_before`` is that of the month before, NULL in a key's first month.
    Months run up to ``last``.
    """
    order = Window.partitionBy(key).orderBy("month")
    spans = values.select(key, F.col("month").alias("since"), value, F.lag(value).over(order).alias("earlier"),
                          F.coalesce(F.add_months(F.lead("month").over(order), -1), F.lit(last)).alias("until"))
    months = F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month")
    return spans.filter(F.col("since") <= F.col("until")).select("*", months).select(
        key, "month", value, F.when(F.col("month") == F.col("since"), F.col("earlier")).otherwise(F.col(value)).alias(f"{value}_before"))


def balance_causes(snapshots: DataFrame, accounts: DataFrame, fx: DataFrame, labels: DataFrame) -> DataFrame:
    """What changed each label's month-end balances in HKD: money moved, or exchange rates.

    An account keeps its last known balance, and a currency its last rate to HKD.
    Money moved counts at the month's own rate; the rate effect is what the
    balance of the month before gained by the change of rates. An account's first
    month counts as money moved. Both effects add up to the change in ``balance_hkd``.
    """
    last = snapshots.agg(F.trunc(F.max("snapshot_on"), "month")).first()[0]
    balances = _held_by_month(
        snapshots.filter(F.col("balance").isNotNull()).groupBy("account_id", F.trunc("snapshot_on", "month").alias("month"))
        .agg(F.max_by("balance", "snapshot_on").alias("balance")), "account_id", "balance", last)
    hkd = fx.filter(F.col("currency") == currency.TARGET).select("rate_date", F.col("per_base").alias("hkd"))
    quotes = fx.join(hkd, "rate_date").withColumn("rate", F.try_divide("hkd", "per_base")).filter(F.col("rate").isNotNull())
    rates = _held_by_month(
        quotes.groupBy(F.col("currency").alias("currency_code"), F.trunc("rate_date", "month").alias("month"))
        .agg(F.max_by("rate", "rate_date").alias("rate")), "currency_code", "rate", last)
    valued = balances.join(accounts.select("account_id", "psid", "currency_code"), "account_id").join(
        labels, "psid").join(broadcast_if_small(rates), ["currency_code", "month"])
    new = F.col("balance_before").isNull() | F.col("rate_before").isNull()
    moved = F.when(new, F.col("balance")).otherwise(F.col("balance") - F.col("balance_before")) * F.col("rate")
    by_rate = F.when(new, 0.0).otherwise(F.col("balance_before") * (F.col("rate") - F.col("rate_before")))
    return valued.groupBy("label", "month").agg(
        F.sum(F.col("balance") * F.col("rate")).alias("balance_hkd"),
        F.sum(moved).alias("money_effect_hkd"), F.sum(by_rate).alias("rate_effect_hkd"))


def segment_balance_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each tuned segment's monthly change in balances comes from money moved and how much from rates."""
    raw = RawTables(spark, source_dir)
    labels = model_jobs.tuned_model_of(spark, source_dir).assignments.select("psid", "label")
    return balance_causes(account_snapshots(spark, source_dir), raw.accounts, raw.fx_rates, labels)


def segment_transform(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels for the account holders, read back from the written assignments."""
    out = out_dir or run_dir(spark, "transform")
    model_jobs.tuned_segments(spark, source_dir, out_dir=out)
    stored = spark.read.parquet(f"{out}/assignments").select("psid", "label")
    holders = RawTables(spark, source_dir).accounts.filter(F.col("psid").isNotNull()).select("psid").distinct()
    return holders.join(stored, "psid", "left").select("psid", "label")


def stop_on_problems(table: features.FeatureTable) -> None:
    """Raise if the feature table has a repeated or missing key or a value that isn't finite."""
    problems = quality.validate_wide(table.wide, table.features).limit(5).collect()
    if problems:
        raise ValueError(f"the feature table is not valid: {[tuple(p) for p in problems]}")


def write_search_and_profiles(spark: SparkSession, table: features.FeatureTable, out: str, search: seg.SearchResult,
                              ) -> tuple[seg.FittedSegments, DataFrame]:
    """Refit the winner of ``search``; write scores, best parameters, assignments and profiles into ``out``.

    Returns the model and the worded profile.
    """
    search.fold_scores.write.mode("overwrite").parquet(f"{out}/fold_scores")
    search.scores.write.mode("overwrite").parquet(f"{out}/scores")
    best = search.best()
    best.write.mode("overwrite").parquet(f"{out}/best")
    row = best.collect()[0]
    model = seg.fit_segments(spark, table, row["eps"], row["min_samples"])
    model_jobs.write_model(spark, model, out)
    prof = reports.segment_profile(model.assignments, model.features)
    feature_io.write_profile(prof, model.features, f"{out}/profile")
    words = reports.segment_interpretation(prof, table.vocabulary)
    feature_io.write_profile(words, model.features, f"{out}/words", "word")
    return model, words


def report(spark: SparkSession, table: features.FeatureTable, out: str, search: seg.SearchResult) -> DataFrame:
    """From a feature table: write all results and scatter data into ``out``; return the worded profile."""
    model, words = write_search_and_profiles(spark, table, out, search)
    reports.scatter_points(model.assignments).write.mode("overwrite").parquet(f"{out}/scatter")
    return words


def large_table_segmentation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole job for very many customers: sampled silhouettes choose the parameters, a grid holds the plot."""
    out = out_dir or run_dir(spark, "large-segmentation")
    table = model_jobs.features_of(spark, source_dir)
    stop_on_problems(table)
    write_feature_outputs(spark, table, out)
    model, _ = write_search_and_profiles(spark, table, out, model_jobs.search_of(spark, source_dir, sampled=True))
    model_jobs.write_density_grid(model, out)
    return model_jobs.tuned_rows(model)


def end_to_end_segmentation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw files to worded profile, writing every intermediate result."""
    out = out_dir or run_dir(spark, "segmentation")
    table = model_jobs.features_of(spark, source_dir)
    stop_on_problems(table)
    write_feature_outputs(spark, table, out)
    return report(spark, table, out, model_jobs.search_of(spark, source_dir))


def tune_fit_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Second entry point: search, refit and report from a written feature table."""
    out = out_dir or run_dir(spark, "tune-fit")
    write_feature_outputs(spark, model_jobs.features_of(spark, source_dir), out)
    table = read_written_features(spark, out)
    stop_on_problems(table)
    return report(spark, table, out, seg.grid_search(spark, table))
