"""Feature-side jobs over a folder of raw tables.

Every function here takes ``(spark, source_dir)``, reads the raw tables it
needs from ``source_dir`` and returns a DataFrame. Jobs with side outputs
write them into a fresh run folder under the session's checkpoint folder,
or into ``out_dir`` when one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.operators import currency, features
from segmentary.operators.ordering import natural_order
from segmentary.runtime import exact_names, run_dir
from segmentary.sources import csv_ingest, feature_io
from segmentary.sources.tables import ACCOUNTS, BANK_TRANSACTIONS, BUDGETS, RawTables


def latest_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each currency's latest quote and its one-unit HKD factor."""
    fx = RawTables(spark, source_dir).fx_rates
    return currency.latest_rates(fx).select("currency", "latest_date", "per_base", "hkd_per_unit")


def converted_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction amount in HKD at the latest rate of its currency."""
    raw = RawTables(spark, source_dir)
    return currency.converted_transactions(raw.transactions, raw.fx_rates)


def converted_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account balance in HKD at the latest rate of its currency."""
    raw = RawTables(spark, source_dir)
    return currency.converted_accounts(raw.accounts, raw.fx_rates)


def converted_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every budget's saved amount in HKD at the latest rate of its currency."""
    raw = RawTables(spark, source_dir)
    return currency.converted_budgets(raw.budgets, raw.fx_rates)


def filled_daily_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """A rate for every currency and day between its first and last quote."""
    return currency.filled_daily_rates(RawTables(spark, source_dir).fx_rates)


def converted_transactions_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction amount in HKD at the rates of its own day."""
    raw = RawTables(spark, source_dir)
    return currency.converted_transactions_dated(raw.transactions, raw.fx_rates)


def active_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budgets that count toward savings."""
    return features.active_budgets(RawTables(spark, source_dir).budgets)


def recoded_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction with its feature category."""
    return features.recoded_transactions(RawTables(spark, source_dir).transactions)


def customer_balance_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: the sum of distinct converted balances."""
    raw = RawTables(spark, source_dir)
    return features.balance_totals(raw.accounts, raw.fx_rates)


def customer_savings_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: the sum of distinct converted savings of live budgets."""
    raw = RawTables(spark, source_dir)
    return features.savings_totals(raw.budgets, raw.fx_rates)


def customer_category_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and category: mean HKD amount and row count."""
    raw = RawTables(spark, source_dir)
    agg = features.category_aggregates(features.usable_transactions(raw.transactions, raw.fx_rates))
    return agg.select("psid", "feature", "mean_hkd", "n")


def customer_category_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and category: total HKD amount and row count."""
    raw = RawTables(spark, source_dir)
    agg = features.category_aggregates(features.usable_transactions(raw.transactions, raw.fx_rates))
    return agg.select("psid", "feature", "sum_hkd", "n")


def category_vocabulary(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sorted category features, also written as one JSON array."""
    raw = RawTables(spark, source_dir)
    vocab_df = features.category_vocabulary(
        features.usable_transactions(raw.transactions, raw.fx_rates)
    )
    out = out_dir or run_dir(spark, "vocabulary")
    vocab = [r["feature"] for r in vocab_df.orderBy("rank").collect()]
    feature_io.write_vocabulary(spark, vocab, f"{out}/vocabulary")
    return vocab_df


def customer_natural_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the feature table ranked by the integer in their key."""
    raw = RawTables(spark, source_dir)
    usable = features.usable_transactions(raw.transactions, raw.fx_rates)
    return natural_order(usable.select("psid"))


def build_feature_table(spark: SparkSession, source_dir: str, agg: str = "mean", dated: bool = False,
                        loaded_before: str | None = None) -> features.FeatureTable:
    """Feature table of the raw tables, or of the transactions loaded before a time."""
    raw = RawTables(spark, source_dir)
    tx = raw.transactions
    if loaded_before is not None:
        tx = tx.filter(F.col("loaded_at") < F.lit(loaded_before).cast("timestamp_ntz"))
    return features.customer_feature_table(tx, raw.accounts, raw.budgets, raw.fx_rates, agg=agg, dated=dated)


def write_feature_outputs(spark: SparkSession, table: features.FeatureTable, out_dir: str) -> None:
    """Write the wide feature table and its vocabulary into ``out_dir``."""
    feature_io.write_feature_table(table, f"{out_dir}/features")
    feature_io.write_vocabulary(spark, table.vocabulary, f"{out_dir}/vocabulary")


def customer_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long feature rows per customer; writes the wide table and vocabulary."""
    table = build_feature_table(spark, source_dir)
    write_feature_outputs(spark, table, out_dir or run_dir(spark, "features"))
    return table.long()


def customer_features_dated(spark: SparkSession, source_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """As ``customer_features``, converting transactions at their own day's rates."""
    table = build_feature_table(spark, source_dir, dated=True)
    write_feature_outputs(spark, table, out_dir or run_dir(spark, "features-dated"))
    return table.long()


def customer_totals_all_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers' HKD totals over every account and every counted budget."""
    raw = RawTables(spark, source_dir)
    return features.totals_of_all_values(raw.accounts, raw.budgets, raw.fx_rates)


@exact_names
def feature_table_wide(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide feature table, psid first, as written to file."""
    table = build_feature_table(spark, source_dir)
    write_feature_outputs(spark, table, out_dir or run_dir(spark, "features-wide"))
    return table.wide.select("psid", *[features.quoted(f) for f in table.features])


def monthly_customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, month and category: mean HKD amount at the day's rates."""
    raw = RawTables(spark, source_dir)
    return features.monthly_category_means(raw.transactions, raw.fx_rates)


def features_from_csv(spark: SparkSession, transactions: str, accounts: str, budgets: str, fx: DataFrame,
                      encodings: dict[str, str] | None = None, out_dir: str | None = None) -> DataFrame:
    """``customer_features`` from CSV exports of the three raw tables.

    ``encodings`` names the text encoding of ``transactions``, ``accounts`` or
    ``budgets`` where it isn't UTF-8. The typed accounts and budgets are written
    beside the feature table and its vocabulary.
    """
    out = out_dir or run_dir(spark, "features-csv")
    encodings = encodings or {}
    typed = {}
    for name, path, schema in (("transactions", transactions, BANK_TRANSACTIONS), ("accounts", accounts, ACCOUNTS),
                               ("budgets", budgets, BUDGETS)):
        typed[name] = csv_ingest.read_csv(spark, path, schema, encodings.get(name, "UTF-8"))
    for name in ("accounts", "budgets"):
        typed[name].write.mode("overwrite").parquet(f"{out}/{name}")
        typed[name] = spark.read.parquet(f"{out}/{name}")
    table = features.customer_feature_table(typed["transactions"], typed["accounts"], typed["budgets"], fx)
    write_feature_outputs(spark, table, out)
    return table.long()
