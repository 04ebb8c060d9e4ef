"""Checks on the raw tables and on the feature table.

The feature build tolerates dirty rows (null keys, missing amounts, unknown
currencies, missing categories). These jobs make the defects visible: they
list the rows that cannot feed the features with their reasons, count the
defects per table, summarize unconvertible money, and check rate coverage
and feed lateness. All of them are single passes with map-side partial
aggregation; the rate table they join to is small (currencies x days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentary.operators.currency import _FILLED_CTE
from segmentary.operators.features import _DATED_USABLE_CTE, quoted
from segmentary.runtime import broadcast_if_small, cut_lineage, exact_names

# Per raw table: its id column, amount column, currency column and whether
# the category check applies.
RAW_SOURCES = {
    "bank_transactions": ("transaction_id", "amount", "currency_code", True),
    "accounts": ("account_id", "balance", "currency_code", False),
    "budgets": ("budget_id", "saved_amount", "currency", False),
}

REASONS = ("null_key", "null_amount", "unknown_currency", "null_category")

# Quartiles: the sketch's rank error is 1 / accuracy of all values, so a band of 1 / 1000 to both
# sides holds the wanted values for sure where a feature has more values than a small one.
SKETCH_ACCURACY = 10_000
BAND = 0.001
SMALL_FEATURE = 10_000


def known_currencies(fx: DataFrame) -> DataFrame:
    """Currencies with a rate, to be broadcast if few: one code may be that of most rows."""
    return broadcast_if_small(fx.select(F.col("currency").alias("_known")).distinct())


def quarantine(df: DataFrame, source: str, fx: DataFrame) -> DataFrame:
    """(source, row_id, reason) for every failed check of every row of ``df``."""
    id_col, amount, code, with_category = RAW_SOURCES[source]
    known = known_currencies(fx)
    joined = df.join(known, F.col(code) == F.col("_known"), "left")
    checks = [
        F.when(F.col("psid").isNull(), F.lit("null_key")),
        F.when(F.col(amount).isNull(), F.lit("null_amount")),
        F.when(F.col("_known").isNull(), F.lit("unknown_currency")),
    ]
    if with_category:
        checks.append(F.when(F.col("category_group").isNull(), F.lit("null_category")))
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return joined.select(
        F.lit(source).alias("source"), F.col(id_col).alias("row_id"), F.explode(reasons).alias("reason")
    )


def passing_rows(df: DataFrame, source: str, fx: DataFrame) -> DataFrame:
    """The rows of ``df`` that fail no check, unchanged."""
    id_col, amount, code, with_category = RAW_SOURCES[source]
    known = known_currencies(fx)
    ok = F.col("psid").isNotNull() & F.col(amount).isNotNull()
    if with_category:
        ok = ok & F.col("category_group").isNotNull()
    return df.filter(ok).join(known, F.col(code) == F.col("_known"), "left_semi")


def quality_summary(df: DataFrame, source: str, fx: DataFrame) -> DataFrame:
    """(source, reason, n): rows, repeated rows and each check's failures."""
    _, _, _, with_category = RAW_SOURCES[source]
    reasons = [r for r in REASONS if with_category or r != "null_category"]
    fails = quarantine(df, source, fx).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    all_reasons = spark.createDataFrame([(r,) for r in reasons], "reason string")
    per_reason = all_reasons.join(fails, "reason", "left").select(
        "reason", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    counts = groups.agg(F.sum("_c").alias("rows"), F.sum(F.col("_c") - 1).alias("repeated"))
    totals = counts.select(
        F.explode(F.array(
            F.struct(F.lit("rows").alias("reason"), F.coalesce("rows", F.lit(0)).cast("long").alias("n")),
            F.struct(F.lit("repeated").alias("reason"), F.coalesce("repeated", F.lit(0)).cast("long").alias("n")),
        )).alias("t")
    ).select("t.reason", "t.n")
    return per_reason.unionByName(totals).select(F.lit(source).alias("source"), "reason", "n")


def unconvertible(df: DataFrame, source: str, fx: DataFrame) -> DataFrame:
    """(source, currency, n, total) for currency codes absent from the rate table."""
    _, amount, code, _ = RAW_SOURCES[source]
    known = known_currencies(fx)
    missing = df.join(known, F.col(code) == F.col("_known"), "left_anti")
    return missing.groupBy(F.col(code).alias("currency")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("total")
    ).select(F.lit(source).alias("source"), "currency", "n", "total")


def rate_gaps(fx: DataFrame, used_codes: DataFrame) -> DataFrame:
    """Quote span and missing weekdays per currency; codes used but never quoted.

    ``used_codes``: (currency, n_used) over the raw tables.
    """
    span = fx.groupBy("currency").agg(
        F.min("rate_date").alias("first_date"), F.max("rate_date").alias("last_date")
    )
    days = span.select("currency", F.explode(F.sequence("first_date", "last_date")).alias("day"))
    weekdays = days.filter(~F.dayofweek("day").isin(1, 7))
    quoted_days = fx.select("currency", F.col("rate_date").alias("day"))
    missing = weekdays.join(quoted_days, ["currency", "day"], "left_anti").groupBy("currency").agg(
        F.count(F.lit(1)).alias("missing")
    )
    codes = span.select("currency").unionByName(used_codes.select("currency")).distinct()
    return (
        codes.join(span, "currency", "left")
        .join(missing, "currency", "left")
        .join(used_codes, "currency", "left")
        .select(
            "currency", "first_date", "last_date",
            F.when(F.col("first_date").isNotNull(), F.coalesce("missing", F.lit(0)))
            .cast("long").alias("missing_weekdays"),
            F.coalesce("n_used", F.lit(0)).cast("long").alias("n_used"),
        )
    )


def lag_hours(loaded_at: str = "loaded_at", made_on: str = "made_on") -> F.Column:
    micros = F.expr(f"timestampdiff(MICROSECOND, CAST({made_on} AS TIMESTAMP_NTZ), {loaded_at})")
    return micros / F.lit(3.6e9)


def late_transactions(tx: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """Per month of made_on: rows, late rows and the largest lag, copies once."""
    once = tx.dropDuplicates(["transaction_id"])
    lag = lag_hours()
    return once.groupBy(F.trunc("made_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(lag >= F.lit(late_hours), True)).alias("n_late"),
        F.max(lag).alias("max_lag_hours"),
    )


@exact_names
def validate_wide(wide: DataFrame, features: list[str]) -> DataFrame:
    """(check, psid, feature, value_text) for every problem of a wide feature table."""
    dup = wide.filter(F.col("psid").isNotNull()).groupBy("psid").agg(
        F.count(F.lit(1)).alias("c")
    ).filter(F.col("c") > 1).select(
        F.lit("duplicate_key").alias("check"), "psid", F.lit(None).cast("string").alias("feature"),
        F.col("c").cast("string").alias("value_text"),
    )
    null_key = wide.filter(F.col("psid").isNull()).select(
        F.lit("null_key").alias("check"), "psid", F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("string").alias("value_text"),
    )
    cells = wide.select(
        "psid",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(quoted(f)).cast("double").alias("value"))
            for f in features
        ])).alias("c"),
    ).select("psid", "c.feature", "c.value")
    bad = cells.filter(
        F.col("value").isNull() | F.isnan("value") | (F.abs("value") == F.lit(float("inf")))
    ).select(
        F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("non_finite")).alias("check"),
        "psid", "feature",
        F.when(F.col("value").isNotNull(), F.col("value").cast("string")).alias("value_text"),
    )
    return dup.unionByName(null_key).unionByName(bad)


def quartiles(long: DataFrame) -> DataFrame:
    """Exact quartiles per feature from (feature, value) rows: feature, n, mean, q1, median, q3.

    They interpolate linearly between order statistics at position p * (n - 1).
    A quantile sketch first gives a narrow range of values around each quartile.
    Counting what lies below a range and the equal values inside it places the order
    statistics exactly, so only about a five-hundredth of the values is ever sorted. Features with few
    values are counted whole.
    """
    probabilities = (0.25, 0.5, 0.75)
    edges = [p + side * BAND for p in probabilities for side in (-1, 1)]
    whole = F.col("n") <= SMALL_FEATURE
    # One row per feature: bounded by the number of features.
    ranges = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.min("value").alias("least"),
        F.max("value").alias("most"), F.percentile_approx("value", edges, SKETCH_ACCURACY).alias("edge"),
    ).select("feature", "n", "mean", F.array(*[
        F.struct(F.lit(p).alias("p"),
                 F.when(whole, F.col("least")).otherwise(F.col("edge")[2 * k]).alias("from"),
                 F.when(whole, F.col("most")).otherwise(F.col("edge")[2 * k + 1]).alias("to"))
        for k, p in enumerate(probabilities)]).alias("ranges"))
    ranges = cut_lineage(ranges)
    inside = long.join(F.broadcast(ranges), "feature").select("feature", "n", "value", F.explode("ranges").alias("r"))
    # All values below a range share one row, with value NULL.
    counts = inside.filter(F.col("value") <= F.col("r.to")).groupBy(
        "feature", "n", F.col("r.p").alias("p"), F.when(F.col("value") >= F.col("r.from"), F.col("value")).alias("value"),
    ).agg(F.count(F.lit(1)).alias("same"))
    upto = F.sum("same").over(Window.partitionBy("feature", "p").orderBy(F.asc_nulls_first("value")))
    h = F.col("p") * (F.col("n") - 1)
    placed = counts.withColumn("upto", upto).groupBy("feature", "p", "n").agg(
        F.min(F.when(F.col("upto") > F.floor(h), F.col("value"))).alias("low"),
        F.min(F.when(F.col("upto") > F.ceil(h), F.col("value"))).alias("high"))
    at = F.col("low") + (F.col("high") - F.col("low")) * (h - F.floor(h))
    found = placed.groupBy("feature").agg(*[
        F.max(F.when(F.col("p") == p, at)).alias(name) for p, name in zip(probabilities, ("q1", "median", "q3"))])
    return ranges.drop("ranges").join(found, "feature")


def box_statistics(long: DataFrame) -> DataFrame:
    """Exact box-plot statistics per feature from (psid, feature, value) rows."""
    summary = quartiles(long).withColumn("iqr", F.col("q3") - F.col("q1"))
    summary = cut_lineage(summary.withColumn("_lo", F.col("q1") - F.lit(1.5) * F.col("iqr")).withColumn(
        "_hi", F.col("q3") + F.lit(1.5) * F.col("iqr")))
    # Values beyond a whisker are those beyond the bound that the whisker is the last value within.
    whiskers = long.join(F.broadcast(summary.select("feature", "_lo", "_hi")), "feature").groupBy("feature").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whislo"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whishi"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("n_out"),
    )
    notch = F.lit(1.57) * F.col("iqr") / F.sqrt(F.col("n"))
    return summary.join(whiskers, "feature").select(
        "feature", "mean", "q1", "median", "q3", "iqr", "whislo", "whishi",
        (F.col("median") - notch).alias("cilo"), (F.col("median") + notch).alias("cihi"), "n_out",
    )


def box_outliers(long: DataFrame, stats: DataFrame) -> DataFrame:
    """psid, feature, value, side for values outside the whiskers."""
    joined = long.join(F.broadcast(stats.select("feature", "whislo", "whishi")), "feature")
    out = joined.filter((F.col("value") < F.col("whislo")) | (F.col("value") > F.col("whishi")))
    return out.select(
        "psid", "feature", "value",
        F.when(F.col("value") < F.col("whislo"), F.lit("low")).otherwise(F.lit("high")).alias("side"),
    )


@exact_names
def approx_quantiles(wide: DataFrame, features: list[str], accuracy: int = 20000) -> DataFrame:
    """feature, q1, median, q3 by a mergeable quantile sketch (rank error <= n / accuracy)."""
    aggs = [
        F.percentile_approx(F.col(quoted(f)), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")
        for i, f in enumerate(features)
    ]
    row = wide.agg(*aggs)
    return row.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f"q{i}")[0].alias("q1"),
                     F.col(f"q{i}")[1].alias("median"), F.col(f"q{i}")[2].alias("q3"))
            for i, f in enumerate(features)
        ])).alias("s")
    ).select("s.feature", "s.q1", "s.median", "s.q3")


def approx_customers_per_category(usable: DataFrame, rsd: float = 0.005) -> DataFrame:
    """feature, n_customers by HyperLogLog++ (relative standard deviation ``rsd``)."""
    return usable.groupBy("feature").agg(
        F.approx_count_distinct("psid", rsd).alias("n_customers")
    )


# Reference SQL (DuckDB) over views bank_transactions, accounts, budgets and fx_rates.

_QUARANTINE_PARTS = {
    "bank_transactions": """
SELECT 'bank_transactions' AS source, t.transaction_id AS row_id, r.reason
FROM bank_transactions t
LEFT JOIN (SELECT DISTINCT currency FROM fx_rates) k ON k.currency = t.currency_code,
LATERAL (SELECT unnest(list_filter([
  CASE WHEN t.psid IS NULL THEN 'null_key' END,
  CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN 'null_amount' END,
  CASE WHEN k.currency IS NULL THEN 'unknown_currency' END,
  CASE WHEN t.category_group IS NULL THEN 'null_category' END], lambda x: x IS NOT NULL)) AS reason) r""",
    "accounts": """
SELECT 'accounts' AS source, a.account_id AS row_id, r.reason
FROM accounts a
LEFT JOIN (SELECT DISTINCT currency FROM fx_rates) k ON k.currency = a.currency_code,
LATERAL (SELECT unnest(list_filter([
  CASE WHEN a.psid IS NULL THEN 'null_key' END,
  CASE WHEN a.balance IS NULL OR isnan(a.balance) THEN 'null_amount' END,
  CASE WHEN k.currency IS NULL THEN 'unknown_currency' END], lambda x: x IS NOT NULL)) AS reason) r""",
    "budgets": """
SELECT 'budgets' AS source, b.budget_id AS row_id, r.reason
FROM budgets b
LEFT JOIN (SELECT DISTINCT currency FROM fx_rates) k ON k.currency = b.currency,
LATERAL (SELECT unnest(list_filter([
  CASE WHEN b.psid IS NULL THEN 'null_key' END,
  CASE WHEN b.saved_amount IS NULL OR isnan(b.saved_amount) THEN 'null_amount' END,
  CASE WHEN k.currency IS NULL THEN 'unknown_currency' END], lambda x: x IS NOT NULL)) AS reason) r""",
}

RAW_ROWS_QUARANTINE_SQL = "\nUNION ALL\n".join(_QUARANTINE_PARTS.values())

TRANSACTION_QUARANTINE_SQL = _QUARANTINE_PARTS["bank_transactions"]

RAW_QUALITY_SUMMARY_SQL = f"""
WITH q AS ({RAW_ROWS_QUARANTINE_SQL}),
defined(source, reason) AS (VALUES
  ('bank_transactions', 'null_key'), ('bank_transactions', 'null_amount'),
  ('bank_transactions', 'unknown_currency'), ('bank_transactions', 'null_category'),
  ('accounts', 'null_key'), ('accounts', 'null_amount'), ('accounts', 'unknown_currency'),
  ('budgets', 'null_key'), ('budgets', 'null_amount'), ('budgets', 'unknown_currency'))
SELECT d.source, d.reason, count(q.row_id) AS n
FROM defined d LEFT JOIN q ON q.source = d.source AND q.reason = d.reason
GROUP BY d.source, d.reason
UNION ALL
SELECT 'bank_transactions', 'rows', count(*) FROM bank_transactions
UNION ALL
SELECT 'bank_transactions', 'repeated', (SELECT count(*) FROM bank_transactions)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions))
UNION ALL
SELECT 'accounts', 'rows', count(*) FROM accounts
UNION ALL
SELECT 'accounts', 'repeated', (SELECT count(*) FROM accounts)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts))
UNION ALL
SELECT 'budgets', 'rows', count(*) FROM budgets
UNION ALL
SELECT 'budgets', 'repeated', (SELECT count(*) FROM budgets)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM budgets))
"""

UNCONVERTIBLE_ROWS_SQL = """
SELECT 'bank_transactions' AS source, currency_code AS currency, count(*) AS n,
       sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS total
FROM bank_transactions WHERE currency_code IS NULL
  OR currency_code NOT IN (SELECT DISTINCT currency FROM fx_rates) GROUP BY currency_code
UNION ALL
SELECT 'accounts', currency_code, count(*), sum(CASE WHEN isnan(balance) THEN NULL ELSE balance END)
FROM accounts WHERE currency_code IS NULL
  OR currency_code NOT IN (SELECT DISTINCT currency FROM fx_rates) GROUP BY currency_code
UNION ALL
SELECT 'budgets', currency, count(*), sum(CASE WHEN isnan(saved_amount) THEN NULL ELSE saved_amount END)
FROM budgets WHERE currency IS NULL
  OR currency NOT IN (SELECT DISTINCT currency FROM fx_rates) GROUP BY currency
"""

FX_RATE_GAPS_SQL = """
WITH used AS (
  SELECT currency, count(*) AS n_used FROM (
    SELECT currency_code AS currency FROM bank_transactions
    UNION ALL SELECT currency_code FROM accounts
    UNION ALL SELECT currency FROM budgets) u
  WHERE currency IS NOT NULL GROUP BY currency
), span AS (
  SELECT currency, min(rate_date) AS first_date, max(rate_date) AS last_date FROM fx_rates GROUP BY currency
), missing AS (
  SELECT s.currency, count(*) AS missing
  FROM span s, LATERAL (SELECT CAST(unnest(generate_series(s.first_date::TIMESTAMP,
                         s.last_date::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS d) g
  WHERE isodow(g.d) <= 5
    AND NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.currency = s.currency AND f.rate_date = g.d)
  GROUP BY s.currency
), codes AS (SELECT currency FROM span UNION SELECT currency FROM used)
SELECT c.currency, s.first_date, s.last_date,
       CASE WHEN s.first_date IS NOT NULL THEN coalesce(m.missing, 0) END AS missing_weekdays,
       coalesce(u.n_used, 0) AS n_used
FROM codes c LEFT JOIN span s USING (currency) LEFT JOIN missing m USING (currency)
LEFT JOIN used u USING (currency)
"""

LATE_TRANSACTIONS_SQL = """
WITH once AS (SELECT DISTINCT ON (transaction_id) transaction_id, made_on, loaded_at FROM bank_transactions),
lag AS (SELECT made_on, date_diff('microsecond', made_on::TIMESTAMP, loaded_at) / 3.6e9 AS h FROM once)
SELECT CAST(date_trunc('month', made_on) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE h >= 72) AS n_late, max(h) AS max_lag_hours
FROM lag GROUP BY 1
"""

TRANSACTIONS_UPSERT_SQL = """
SELECT DISTINCT transaction_id, psid, account_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       currency_code, category_group, category, description, made_on, loaded_at
FROM bank_transactions
"""

FX_RATES_UPSERT_SQL = """
SELECT currency, rate_date, per_base FROM fx_rates
WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND per_base IS NOT NULL
  AND NOT isnan(per_base) AND per_base > 0
"""

DAILY_CATEGORY_TOTALS_ON_TIME_SQL = f"""
WITH {_FILLED_CTE},
bank_once AS (
  SELECT * FROM (SELECT DISTINCT ON (transaction_id) * FROM bank_transactions) b
  WHERE b.loaded_at < b.made_on::TIMESTAMP + INTERVAL 3 DAY
), {_DATED_USABLE_CTE.replace('FROM bank_transactions t', 'FROM bank_once t')}
SELECT made_on AS day, feature, sum(amount_hkd) AS total_hkd, count(*) AS n FROM usable GROUP BY ALL
"""
