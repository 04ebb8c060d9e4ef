"""Feature build: the hand case of the semantics, and the reference SQL on the test tables."""

import datetime as dt

import pytest
from conftest import compare_with_sql

from segmentary.operators import currency, features
from segmentary.plans import feature_jobs

D = dt.date(2024, 1, 2)
TS = dt.datetime(2024, 1, 3, 8, 0, 0)


def hand_tables(spark):
    fx = spark.createDataFrame(
        [("EUR", D, 1.0), ("USD", D, 2.0), ("HKD", D, 8.0)], "currency string, rate_date date, per_base double"
    )
    accounts = spark.createDataFrame(
        [
            (1, "u_1", 100.0, "HKD"), (2, "u_1", 100.0, "HKD"), (3, "u_1", 10.0, "EUR"),
            (4, "u_1", 25.0, "USD"),  # equal to the first two once converted
            (5, "u_2", 50.0, "HKD"), (6, "u_2", None, "HKD"),  # the null zeroes the total
            (7, "u_99", 7.0, "HKD"),  # no transactions: no feature row
        ],
        "account_id long, psid string, balance double, currency_code string",
    )
    budgets = spark.createDataFrame(
        [
            (1, "u_1", 5.0, "USD", "Active"), (2, "u_1", 900.0, "HKD", "Failed"),
            (3, "u_1", 3.0, "HKD", None), (4, "u_1", 4.0, "HKD", "failed"),
            (5, "u_2", 1.0, "HKD", "Failed"),
        ],
        "budget_id long, psid string, saved_amount double, currency string, status string",
    )
    tx = spark.createDataFrame(
        [
            (1, "u_1", -10.0, "HKD", "Shopping", "spend"), (2, "u_1", -30.0, "HKD", "Shopping", "spend"),
            (3, "u_1", 100.0, "USD", "Financials", "income"), (4, "u_2", -5.0, "EUR", "Financials", None),
            (5, "u_10", -8.0, "HKD", "Shopping", "spend"),
            (6, "u_3", None, "HKD", "Home", "spend"), (7, "u_4", -1.0, "HKD", None, "spend"),
            (8, None, -1.0, "HKD", "Shopping", "spend"),
        ],
        "transaction_id long, psid string, amount double, currency_code string, "
        "category_group string, category string",
    ).selectExpr("*", "DATE'2024-01-02' AS made_on", "TIMESTAMP_NTZ'2024-01-03 08:00:00' AS loaded_at")
    return tx, accounts, budgets, fx


def test_hand_case(spark):
    tx, accounts, budgets, fx = hand_tables(spark)
    table = features.customer_feature_table(tx, accounts, budgets, fx)
    assert table.vocabulary == ["Income", "Investment Income", "Shopping"]
    rows = table.wide.orderBy("position").collect()
    got = [(r["psid"], r["position"], *[r[f] for f in table.features]) for r in rows]
    assert got == [
        ("u_1", 1, 400.0, 0.0, -20.0, 180.0, 27.0),
        ("u_2", 2, 0.0, -40.0, 0.0, 0.0, 0.0),
        ("u_10", 3, 0.0, 0.0, -8.0, 0.0, 0.0),
    ]


def test_sum_option(spark):
    tx, accounts, budgets, fx = hand_tables(spark)
    table = features.customer_feature_table(tx, accounts, budgets, fx, agg="sum")
    row = table.wide.filter("psid = 'u_1'").collect()[0]
    assert row["Shopping"] == -40.0


def test_unknown_key_fails(spark):
    tx, accounts, budgets, fx = hand_tables(spark)
    bad = tx.unionByName(tx.limit(1).selectExpr(
        "9 AS transaction_id", "'nokey' AS psid", "amount", "currency_code", "category_group",
        "category", "made_on", "loaded_at"))
    with pytest.raises(Exception):
        features.customer_feature_table(bad, accounts, budgets, fx).wide.collect()


def test_keys_with_leading_zero_and_suffix(spark):
    from segmentary.operators.ordering import natural_order

    keys = spark.createDataFrame([("usr_10",), ("usr_0123",), ("usr_123",), ("usr_2_b",), ("usr_2",)], "psid string")
    rows = natural_order(keys).orderBy("position").collect()
    assert [r["psid"] for r in rows] == ["usr_2", "usr_2_b", "usr_10", "usr_0123", "usr_123"]
    assert [r["suffix"] for r in rows] == [2, 2, 10, 123, 123]


def test_interpolated_rates(spark):
    fx = spark.createDataFrame(
        [("EUR", dt.date(2024, 1, 1), 1.0), ("EUR", dt.date(2024, 1, 4), 1.3)],
        "currency string, rate_date date, per_base double",
    )
    rows = currency.filled_daily_rates(fx).orderBy("rate_day").collect()
    assert [r["quoted"] for r in rows] == [True, False, False, True]
    assert [round(r["per_base"], 12) for r in rows] == [1.0, 1.1, 1.2, 1.3]


SQL_JOBS = [
    ("latest_fx_rates", currency.LATEST_FX_RATES_SQL),
    ("converted_transactions", currency.CONVERTED_TRANSACTIONS_SQL),
    ("converted_accounts", currency.CONVERTED_ACCOUNTS_SQL),
    ("converted_budgets", currency.CONVERTED_BUDGETS_SQL),
    ("filled_daily_rates", currency.FILLED_DAILY_RATES_SQL),
    ("converted_transactions_dated", currency.CONVERTED_TRANSACTIONS_DATED_SQL),
    ("active_budgets", features.ACTIVE_BUDGETS_SQL),
    ("recoded_transactions", features.RECODED_TRANSACTIONS_SQL),
    ("customer_balance_total", features.CUSTOMER_BALANCE_TOTAL_SQL),
    ("customer_savings_total", features.CUSTOMER_SAVINGS_TOTAL_SQL),
    ("customer_category_means", features.CUSTOMER_CATEGORY_MEANS_SQL),
    ("customer_category_sums", features.CUSTOMER_CATEGORY_SUMS_SQL),
    ("category_vocabulary", features.CATEGORY_VOCABULARY_SQL),
    ("customer_natural_order", features.CUSTOMER_NATURAL_ORDER_SQL),
    ("customer_features", features.CUSTOMER_FEATURES_SQL),
    ("customer_features_dated", features.CUSTOMER_FEATURES_DATED_SQL),
    ("monthly_customer_features", features.MONTHLY_CUSTOMER_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_JOBS, ids=[n for n, _ in SQL_JOBS])
def test_against_sql(spark, odd_dir, name, sql):
    compare_with_sql(getattr(feature_jobs, name)(spark, odd_dir), sql, odd_dir)
