"""Currency conversion to HKD over a table of daily reference rates.

Rates are quoted as ``per_base``: units of the currency per one unit of a
common base currency. A value in currency ``c`` becomes HKD as
``value / p_c * p_HKD``, both rates taken on the same day.

Two policies are offered:

* latest: each currency's last quoted day, paired with HKD's rate on that
  same day (the snapshot policy of the original batch job);
* dated: the rates of the row's own day, with gaps between quotes filled by
  linear interpolation.

The rate tables grow with the rate feed only (currencies, or currencies x
calendar days), never with the converted rows. Each conversion counts its
rate table and broadcasts it when it is within ``BROADCAST_MAX_ROWS``, so
the large side is never shuffled by currency code, where one currency can
hold most rows; beyond that bound the join shuffles and adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentary.runtime import broadcast_if_small

TARGET = "HKD"


def latest_rates(fx: DataFrame, target: str = TARGET) -> DataFrame:
    """One row per currency: latest quote day, its rate and the HKD factor.

    Columns: currency, latest_date, per_base, target_per_base, hkd_per_unit.
    """
    latest = fx.groupBy("currency").agg(
        F.max("rate_date").alias("latest_date"),
        F.max_by("per_base", "rate_date").alias("per_base"),
    )
    target_rates = fx.filter(F.col("currency") == F.lit(target)).select(
        F.col("rate_date").alias("latest_date"), F.col("per_base").alias("target_per_base")
    )
    return latest.join(target_rates, "latest_date", "left").select(
        "currency",
        "latest_date",
        "per_base",
        "target_per_base",
        F.try_divide(F.col("target_per_base"), F.col("per_base")).alias("hkd_per_unit"),
    )


def convert_latest(df: DataFrame, fx: DataFrame, value: str, currency: str, out: str,
                   target: str = TARGET) -> DataFrame:
    """Add ``out``: ``value`` converted to the target at the latest rates.

    Codes match exactly; a NULL or unknown code, or a NULL value, gives NULL.
    """
    rates = latest_rates(fx, target).select(
        F.col("currency").alias("_fx_code"),
        F.col("per_base").alias("_fx_rate"),
        F.col("target_per_base").alias("_fx_target"),
    )
    joined = df.join(broadcast_if_small(rates), F.col(currency) == F.col("_fx_code"), "left")
    return joined.withColumn(out, F.try_divide(F.col(value), F.col("_fx_rate")) * F.col("_fx_target")).drop(
        "_fx_code", "_fx_rate", "_fx_target"
    )


def filled_daily_rates(fx: DataFrame) -> DataFrame:
    """Every calendar day between a currency's first and last quote.

    A quoted day keeps its rate (``quoted`` true); a day strictly between
    quotes ``q1`` on ``d1`` and ``q2`` on ``d2`` gets
    ``q1 + (q2 - q1) * (day - d1) / (d2 - d1)``.
    Columns: currency, rate_day, per_base, quoted.
    """
    w = Window.partitionBy("currency").orderBy("rate_date")
    spans = fx.select(
        "currency",
        "rate_date",
        "per_base",
        F.lead("rate_date").over(w).alias("next_date"),
        F.lead("per_base").over(w).alias("next_rate"),
    )
    last_day = F.coalesce(F.date_sub("next_date", 1), F.col("rate_date"))
    days = spans.select(
        "currency", "rate_date", "per_base", "next_date", "next_rate",
        F.explode(F.sequence(F.col("rate_date"), last_day)).alias("rate_day"),
    )
    quoted = F.col("rate_day") == F.col("rate_date")
    step = F.datediff("rate_day", "rate_date").cast("double")
    span = F.datediff("next_date", "rate_date").cast("double")
    interpolated = F.col("per_base") + (F.col("next_rate") - F.col("per_base")) * step / span
    return days.select(
        "currency",
        "rate_day",
        F.when(quoted, F.col("per_base")).otherwise(interpolated).alias("per_base"),
        quoted.alias("quoted"),
    )


def daily_conversion_rates(fx: DataFrame, target: str = TARGET) -> DataFrame:
    """Per currency and day: the filled rate and the target's filled rate.

    Columns: currency, rate_day, per_base, target_per_base (NULL where the
    target has no rate that day).
    """
    daily = filled_daily_rates(fx)
    target_daily = daily.filter(F.col("currency") == F.lit(target)).select(
        "rate_day", F.col("per_base").alias("target_per_base")
    )
    return daily.select("currency", "rate_day", "per_base").join(target_daily, "rate_day", "left")


def convert_dated(df: DataFrame, fx: DataFrame, value: str, currency: str, day: str, out: str,
                  target: str = TARGET) -> DataFrame:
    """Add ``out``: ``value`` converted at the rates of the row's own ``day``.

    NULL when the value or code is NULL, the code is unknown, or either
    currency has no rate that day (before its first or after its last quote).
    """
    rates = daily_conversion_rates(fx, target).select(
        F.col("currency").alias("_fx_code"),
        F.col("rate_day").alias("_fx_day"),
        F.col("per_base").alias("_fx_rate"),
        F.col("target_per_base").alias("_fx_target"),
    )
    cond = (F.col(currency) == F.col("_fx_code")) & (F.col(day) == F.col("_fx_day"))
    joined = df.join(broadcast_if_small(rates), cond, "left")
    return joined.withColumn(out, F.try_divide(F.col(value), F.col("_fx_rate")) * F.col("_fx_target")).drop(
        "_fx_code", "_fx_day", "_fx_rate", "_fx_target"
    )


def converted_transactions(tx: DataFrame, fx: DataFrame) -> DataFrame:
    """Every transaction row with its amount in HKD at the latest rates."""
    return convert_latest(
        tx.select("transaction_id", "psid", "amount", "currency_code"),
        fx, "amount", "currency_code", "amount_hkd",
    )


def converted_accounts(accounts: DataFrame, fx: DataFrame) -> DataFrame:
    """Every account with its balance in HKD at the latest rates."""
    out = convert_latest(
        accounts.select("account_id", "psid", "balance", "currency_code"),
        fx, "balance", "currency_code", "balance_hkd",
    )
    return out.select("account_id", "psid", "balance_hkd")


def converted_budgets(budgets: DataFrame, fx: DataFrame) -> DataFrame:
    """Every budget with its saved amount in HKD at the latest rates."""
    out = convert_latest(
        budgets.select("budget_id", "psid", "status", "saved_amount", "currency"),
        fx, "saved_amount", "currency", "saved_hkd",
    )
    return out.select("budget_id", "psid", "status", "saved_hkd")


def converted_transactions_dated(tx: DataFrame, fx: DataFrame) -> DataFrame:
    """Every transaction row with its amount in HKD at its own day's rates."""
    out = convert_dated(
        tx.select("transaction_id", "psid", "made_on", "amount", "currency_code"),
        fx, "amount", "currency_code", "made_on", "amount_hkd",
    )
    return out.select("transaction_id", "psid", "made_on", "amount_hkd")


# Reference SQL (DuckDB) over views bank_transactions, accounts, budgets and
# fx_rates. NaN amounts are turned into NULL as the readers do.

LATEST_FX_RATES_SQL = """
WITH latest AS (
  SELECT currency, max(rate_date) AS latest_date FROM fx_rates GROUP BY currency
)
SELECT l.currency, l.latest_date, r.per_base, h.per_base / r.per_base AS hkd_per_unit
FROM latest l
JOIN fx_rates r ON r.currency = l.currency AND r.rate_date = l.latest_date
LEFT JOIN fx_rates h ON h.currency = 'HKD' AND h.rate_date = l.latest_date
"""

_LATEST_CTE = """
latest AS (
  SELECT l.currency, r.per_base, h.per_base AS hkd_base
  FROM (SELECT currency, max(rate_date) AS d FROM fx_rates GROUP BY currency) l
  JOIN fx_rates r ON r.currency = l.currency AND r.rate_date = l.d
  LEFT JOIN fx_rates h ON h.currency = 'HKD' AND h.rate_date = l.d
)"""

CONVERTED_TRANSACTIONS_SQL = f"""
WITH {_LATEST_CTE}
SELECT t.transaction_id, t.psid,
       CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END AS amount,
       t.currency_code,
       CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END / l.per_base * l.hkd_base AS amount_hkd
FROM bank_transactions t LEFT JOIN latest l ON l.currency = t.currency_code
"""

CONVERTED_ACCOUNTS_SQL = f"""
WITH {_LATEST_CTE}
SELECT a.account_id, a.psid,
       CASE WHEN isnan(a.balance) THEN NULL ELSE a.balance END / l.per_base * l.hkd_base AS balance_hkd
FROM accounts a LEFT JOIN latest l ON l.currency = a.currency_code
"""

CONVERTED_BUDGETS_SQL = f"""
WITH {_LATEST_CTE}
SELECT b.budget_id, b.psid, b.status,
       CASE WHEN isnan(b.saved_amount) THEN NULL ELSE b.saved_amount END / l.per_base * l.hkd_base
         AS saved_hkd
FROM budgets b LEFT JOIN latest l ON l.currency = b.currency
"""

_FILLED_CTE = """
spans AS (
  SELECT currency, rate_date, per_base,
         lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) AS next_date,
         lead(per_base) OVER (PARTITION BY currency ORDER BY rate_date) AS next_rate
  FROM fx_rates
), filled AS (
  SELECT s.currency, CAST(g.d AS DATE) AS rate_day,
         CASE WHEN CAST(g.d AS DATE) = s.rate_date THEN s.per_base
              ELSE s.per_base + (s.next_rate - s.per_base)
                   * CAST(date_diff('day', s.rate_date, CAST(g.d AS DATE)) AS DOUBLE)
                   / CAST(date_diff('day', s.rate_date, s.next_date) AS DOUBLE) END AS per_base,
         CAST(g.d AS DATE) = s.rate_date AS quoted
  FROM spans s,
       LATERAL (SELECT unnest(generate_series(s.rate_date::TIMESTAMP,
                COALESCE(s.next_date - 1, s.rate_date)::TIMESTAMP, INTERVAL 1 DAY)) AS d) g
)"""

FILLED_DAILY_RATES_SQL = f"""
WITH {_FILLED_CTE}
SELECT currency, rate_day, per_base, quoted FROM filled
"""

CONVERTED_TRANSACTIONS_DATED_SQL = f"""
WITH {_FILLED_CTE}
SELECT t.transaction_id, t.psid, t.made_on,
       CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END / r.per_base * h.per_base AS amount_hkd
FROM bank_transactions t
LEFT JOIN filled r ON r.currency = t.currency_code AND r.rate_day = t.made_on
LEFT JOIN filled h ON h.currency = 'HKD' AND h.rate_day = t.made_on
"""
