"""From raw accounts, budgets and transactions to one feature row per customer.

Features of a customer:

* one per feature category: the mean (or, as an option, the sum) of the
  customer's usable transactions in HKD in that category, 0 if none;
* ``bal_sum``: the sum of the customer's *distinct* converted balances,
  0 if any balance fails to convert or there are none;
* ``saved_amount_sum``: the same over budgets not marked exactly ``Failed``.

A usable transaction has a key, a feature category and an amount that
converts to HKD. Only customers with a usable transaction get a row.

The transactions are reduced once, per customer and category, before
anything is joined; that reduced table (customers x categories rows) feeds
the vocabulary, the pivot and the long forms. Partial aggregation happens
map-side, so a customer holding a large share of all rows costs one row per
task and category in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.functions.columns import TOTAL_FEATURES, feature_category, not_failed
from segmentary.operators import currency
from segmentary.operators.currency import _FILLED_CTE, _LATEST_CTE
from segmentary.operators.ordering import natural_order
from segmentary.runtime import cut_lineage, exact_names


def quoted(name: str) -> str:
    """Backtick-quote a column name that may hold spaces, dots or symbols."""
    return "`" + name.replace("`", "``") + "`"


def recoded_transactions(tx: DataFrame) -> DataFrame:
    """Every transaction row with its feature category."""
    return tx.select(
        "transaction_id", "psid", "category_group", "category",
        feature_category().alias("feature_category"),
    )


def active_budgets(budgets: DataFrame) -> DataFrame:
    """Budgets that count toward savings: all but status exactly ``Failed``."""
    return budgets.filter(not_failed("status")).select(
        "budget_id", "psid", "saved_amount", "currency", "status"
    )


def usable_transactions(tx: DataFrame, fx: DataFrame, dated: bool = False) -> DataFrame:
    """Transactions that can feed a feature: psid, feature, made_on, amount_hkd.

    ``dated`` converts at the row's own day's rates instead of the latest.
    """
    rows = tx.select(
        "psid", "amount", "currency_code", "made_on", feature_category().alias("feature")
    ).filter(F.col("psid").isNotNull() & F.col("feature").isNotNull() & F.col("amount").isNotNull())
    if dated:
        conv = currency.convert_dated(rows, fx, "amount", "currency_code", "made_on", "amount_hkd")
    else:
        conv = currency.convert_latest(rows, fx, "amount", "currency_code", "amount_hkd")
    return conv.filter(F.col("amount_hkd").isNotNull()).select(
        "psid", "feature", "made_on", "amount_hkd"
    )


def category_aggregates(usable: DataFrame) -> DataFrame:
    """Per customer and feature category: mean_hkd, sum_hkd and n."""
    return usable.groupBy("psid", "feature").agg(
        F.avg("amount_hkd").alias("mean_hkd"),
        F.sum("amount_hkd").alias("sum_hkd"),
        F.count(F.lit(1)).alias("n"),
    )


def distinct_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Per non-null psid: sum of distinct ``value``; NULL if any value is NULL."""
    return (
        df.filter(F.col("psid").isNotNull())
        .groupBy("psid")
        .agg(
            F.when(F.count(value) == F.count(F.lit(1)), F.sum_distinct(value)).alias(out)
        )
    )


def balance_totals(accounts: DataFrame, fx: DataFrame) -> DataFrame:
    """psid, bal_sum: distinct converted balances summed per customer."""
    return distinct_total(currency.converted_accounts(accounts, fx), "balance_hkd", "bal_sum")


def savings_totals(budgets: DataFrame, fx: DataFrame) -> DataFrame:
    """psid, saved_amount_sum over budgets not marked exactly ``Failed``."""
    conv = currency.converted_budgets(budgets, fx).filter(not_failed("status"))
    return distinct_total(conv, "saved_hkd", "saved_amount_sum")


CUSTOMER_TOTALS_ALL_VALUES_SQL = """
WITH q AS (SELECT currency, max(rate_date) AS d FROM fx_rates GROUP BY currency),
r AS (SELECT f.currency, f.per_base, h.per_base AS hkd FROM q JOIN fx_rates f ON f.currency = q.currency AND f.rate_date = q.d
      LEFT JOIN fx_rates h ON h.currency = 'HKD' AND h.rate_date = q.d),
v AS (SELECT psid, CASE WHEN isnan(balance) THEN NULL ELSE balance END / per_base * hkd AS b, NULL AS s
      FROM accounts LEFT JOIN r ON currency_code = r.currency
      UNION ALL
      SELECT psid, NULL, CASE WHEN isnan(saved_amount) THEN NULL ELSE saved_amount END / per_base * hkd
      FROM budgets LEFT JOIN r ON budgets.currency = r.currency WHERE status IS DISTINCT FROM 'Failed')
SELECT psid, sum(b) AS bal_sum, sum(s) AS saved_amount_sum FROM v GROUP BY psid"""


def totals_of_all_values(accounts: DataFrame, budgets: DataFrame, fx: DataFrame) -> DataFrame:
    """psid, bal_sum, saved_amount_sum: every converted amount counts, equal ones too.

    Amounts without a value are skipped; a total of none is NULL.
    """
    balances = currency.converted_accounts(accounts, fx).select(
        "psid", F.col("balance_hkd").alias("bal"), F.lit(None).cast("double").alias("saved"))
    savings = currency.converted_budgets(budgets, fx).filter(not_failed("status")).select(
        "psid", F.lit(None).cast("double").alias("bal"), F.col("saved_hkd").alias("saved"))
    return balances.unionByName(savings).groupBy("psid").agg(
        F.sum("bal").alias("bal_sum"), F.sum("saved").alias("saved_amount_sum"))


def vocabulary_of(per_category: DataFrame) -> list[str]:
    """Sorted distinct feature categories (code-point order) of a reduced table."""
    values = [r["feature"] for r in per_category.select("feature").distinct().collect()]
    return sorted(values)


def category_vocabulary(usable: DataFrame) -> DataFrame:
    """feature, rank: the sorted categories that become feature columns."""
    spark = usable.sparkSession
    vocab = vocabulary_of(usable.select("feature"))
    return spark.createDataFrame(
        [(f, i + 1) for i, f in enumerate(vocab)], "feature string, rank int"
    )


@dataclass
class FeatureTable:
    """Wide customer features: ``psid``, ``position`` and one double per feature.

    ``vocabulary`` lists the category features, sorted; ``features`` adds the
    two totals after them. The wide frame is checkpointed, since every model
    step rereads it.
    """

    wide: DataFrame
    vocabulary: list[str]
    columns: list[str] | None = None

    @property
    def features(self) -> list[str]:
        if self.columns is not None:
            return list(self.columns)
        return list(self.vocabulary) + [f for f in TOTAL_FEATURES if f not in self.vocabulary]

    @exact_names
    def long(self) -> DataFrame:
        """psid, feature, value, position: one row per customer and feature."""
        cols = [F.col(quoted(f)) for f in self.features]
        return self.wide.unpivot(["psid", "position"], cols, "feature", "value").select(
            "psid", "feature", "value", "position"
        )

    @exact_names
    def matrix(self) -> DataFrame:
        """psid, position and ``x``: the features as an array in ``features`` order."""
        return self.wide.select(
            "psid", "position", F.array(*[F.col(quoted(f)) for f in self.features]).alias("x")
        )


@exact_names
def assemble_features(per_category: DataFrame, value: str, balances: DataFrame,
                      savings: DataFrame) -> FeatureTable:
    """Pivot per-category values, attach the totals, fill zeros and order customers."""
    per_category = cut_lineage(per_category.select("psid", "feature", value))
    vocab = vocabulary_of(per_category)
    pivoted = per_category.groupBy("psid").agg(
        *[F.max(F.when(F.col("feature") == F.lit(f), F.col(value))).alias(f) for f in vocab]
    )
    wide = pivoted.join(balances, "psid", "left").join(savings, "psid", "left")
    names = list(vocab) + [t for t in TOTAL_FEATURES if t not in vocab]
    wide = wide.select(
        "psid", *[F.coalesce(F.col(quoted(f)), F.lit(0.0)).alias(f) for f in names]
    )
    order = natural_order(wide.select("psid"))
    wide = wide.join(order.select("psid", "position"), "psid").select(
        "psid", "position", *[quoted(f) for f in names]
    )
    return FeatureTable(cut_lineage(wide), vocab)


def customer_feature_table(tx: DataFrame, accounts: DataFrame, budgets: DataFrame,
                           fx: DataFrame, agg: str = "mean", dated: bool = False) -> FeatureTable:
    """Build the feature table from the raw tables.

    ``agg`` is ``'mean'`` (the default) or ``'sum'`` per category; ``dated``
    converts transactions at their own day's rates (totals always use the
    latest rates).
    """
    if agg not in ("mean", "sum"):
        raise ValueError("agg must be 'mean' or 'sum'")
    per_category = category_aggregates(usable_transactions(tx, fx, dated))
    value = "mean_hkd" if agg == "mean" else "sum_hkd"
    return assemble_features(per_category, value, balance_totals(accounts, fx),
                             savings_totals(budgets, fx))


def monthly_category_means(tx: DataFrame, fx: DataFrame) -> DataFrame:
    """psid, month, feature, mean_hkd, n at each transaction's own day's rates."""
    usable = usable_transactions(tx, fx, dated=True)
    return usable.groupBy("psid", F.trunc("made_on", "month").alias("month"), "feature").agg(
        F.avg("amount_hkd").alias("mean_hkd"), F.count(F.lit(1)).alias("n")
    )


# Reference SQL (DuckDB) over views bank_transactions, accounts, budgets and fx_rates.

_FEATURE_CATEGORY_SQL = """CASE WHEN category_group = 'Financials'
              THEN CASE WHEN category IS NOT DISTINCT FROM 'income' THEN 'Income'
                        ELSE 'Investment Income' END
              ELSE category_group END"""

RECODED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, psid, category_group, category, {_FEATURE_CATEGORY_SQL} AS feature_category
FROM bank_transactions
"""

ACTIVE_BUDGETS_SQL = """
SELECT budget_id, psid, CASE WHEN isnan(saved_amount) THEN NULL ELSE saved_amount END AS saved_amount,
       currency, status
FROM budgets WHERE status IS DISTINCT FROM 'Failed'
"""

_USABLE_CTE = f"""usable AS (
  SELECT t.psid, {_FEATURE_CATEGORY_SQL} AS feature,
         CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END / l.per_base * l.hkd_base AS amount_hkd
  FROM bank_transactions t LEFT JOIN latest l ON l.currency = t.currency_code
  WHERE t.psid IS NOT NULL AND {_FEATURE_CATEGORY_SQL} IS NOT NULL
    AND CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END / l.per_base * l.hkd_base IS NOT NULL
)"""

_DATED_USABLE_CTE = f"""usable AS (
  SELECT t.psid, t.made_on, {_FEATURE_CATEGORY_SQL} AS feature,
         CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END / r.per_base * h.per_base AS amount_hkd
  FROM bank_transactions t
  LEFT JOIN filled r ON r.currency = t.currency_code AND r.rate_day = t.made_on
  LEFT JOIN filled h ON h.currency = 'HKD' AND h.rate_day = t.made_on
  WHERE t.psid IS NOT NULL AND {_FEATURE_CATEGORY_SQL} IS NOT NULL
    AND CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END / r.per_base * h.per_base IS NOT NULL
)"""

_TOTALS_CTE = """bal AS (
  SELECT a.psid,
         CASE WHEN count(a.v) = count(*) THEN sum(DISTINCT a.v) END AS bal_sum
  FROM (SELECT psid, CASE WHEN isnan(balance) THEN NULL ELSE balance END / l.per_base * l.hkd_base AS v
        FROM accounts LEFT JOIN latest l ON l.currency = accounts.currency_code) a
  WHERE a.psid IS NOT NULL GROUP BY a.psid
), saved AS (
  SELECT b.psid,
         CASE WHEN count(b.v) = count(*) THEN sum(DISTINCT b.v) END AS saved_amount_sum
  FROM (SELECT psid, CASE WHEN isnan(saved_amount) THEN NULL ELSE saved_amount END
               / l.per_base * l.hkd_base AS v
        FROM budgets LEFT JOIN latest l ON l.currency = budgets.currency
        WHERE status IS DISTINCT FROM 'Failed') b
  WHERE b.psid IS NOT NULL GROUP BY b.psid
)"""

CUSTOMER_BALANCE_TOTAL_SQL = f"""
WITH {_LATEST_CTE}, {_TOTALS_CTE}
SELECT psid, bal_sum FROM bal
"""

CUSTOMER_SAVINGS_TOTAL_SQL = f"""
WITH {_LATEST_CTE}, {_TOTALS_CTE}
SELECT psid, saved_amount_sum FROM saved
"""

CUSTOMER_CATEGORY_MEANS_SQL = f"""
WITH {_LATEST_CTE}, {_USABLE_CTE}
SELECT psid, feature, avg(amount_hkd) AS mean_hkd, count(*) AS n FROM usable GROUP BY psid, feature
"""

CUSTOMER_CATEGORY_SUMS_SQL = f"""
WITH {_LATEST_CTE}, {_USABLE_CTE}
SELECT psid, feature, sum(amount_hkd) AS sum_hkd, count(*) AS n FROM usable GROUP BY psid, feature
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH {_LATEST_CTE}, {_USABLE_CTE}
SELECT feature, CAST(row_number() OVER (ORDER BY feature) AS INTEGER) AS rank
FROM (SELECT DISTINCT feature FROM usable) v
"""

_ORDER_SQL = """ordered AS (
  SELECT psid, CAST(split_part(psid, '_', 2) AS BIGINT) AS suffix,
         row_number() OVER (ORDER BY CAST(split_part(psid, '_', 2) AS BIGINT), psid) AS position
  FROM (SELECT DISTINCT psid FROM usable) c
)"""

CUSTOMER_NATURAL_ORDER_SQL = f"""
WITH {_LATEST_CTE}, {_USABLE_CTE}, {_ORDER_SQL}
SELECT psid, suffix, position FROM ordered
"""


def _features_sql(value: str, usable_ctes: str) -> str:
    return f"""
WITH {usable_ctes}, {_TOTALS_CTE}, {_ORDER_SQL},
per_cat AS (SELECT psid, feature, {value} AS v FROM usable GROUP BY psid, feature),
vocab AS (SELECT DISTINCT feature FROM usable),
long AS (
  SELECT o.psid, vocab.feature, coalesce(p.v, 0.0) AS value
  FROM ordered o CROSS JOIN vocab
  LEFT JOIN per_cat p ON p.psid = o.psid AND p.feature = vocab.feature
  UNION ALL
  SELECT o.psid, 'bal_sum', coalesce(b.bal_sum, 0.0) FROM ordered o LEFT JOIN bal b ON b.psid = o.psid
  UNION ALL
  SELECT o.psid, 'saved_amount_sum', coalesce(s.saved_amount_sum, 0.0)
  FROM ordered o LEFT JOIN saved s ON s.psid = o.psid
)
SELECT long.psid, long.feature, long.value, o.position
FROM long JOIN ordered o ON o.psid = long.psid
"""


CUSTOMER_FEATURES_SQL = _features_sql("avg(amount_hkd)", f"{_LATEST_CTE}, {_USABLE_CTE}")

CUSTOMER_FEATURES_DATED_SQL = _features_sql(
    "avg(amount_hkd)", f"{_LATEST_CTE}, {_FILLED_CTE}, {_DATED_USABLE_CTE}"
)

MONTHLY_CUSTOMER_FEATURES_SQL = f"""
WITH {_FILLED_CTE}, {_DATED_USABLE_CTE}
SELECT psid, CAST(date_trunc('month', made_on) AS DATE) AS month, feature,
       avg(amount_hkd) AS mean_hkd, count(*) AS n
FROM usable GROUP BY ALL
"""
