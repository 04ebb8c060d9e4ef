"""Stored models, segment histories, run comparisons and balance reports against cases counted by hand."""

import tempfile
from datetime import date

import numpy as np
import pytest

from segmentary.operators import density
from segmentary.operators.features import FeatureTable
from segmentary.plans import feature_jobs, model_jobs, pipeline_jobs
from segmentary.sources import tables


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([("EUR", date(2025, 1, 2), 1.0), ("HKD", date(2025, 1, 2), 8.0)], tables.FX_RATES)


def test_lowest_core_label_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    p, c = rng.uniform(0, 3, (300, 3)), rng.uniform(0, 3, (80, 3))
    # One label per small cell, as core points of one clustering have.
    side = 0.5 / np.sqrt(3) * (1 - 1e-9)
    label = (np.floor(c / side).astype(int) * [1, 20, 400]).sum(1)
    points = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(p)], "id int, PC1 double, PC2 double, PC3 double")
    cores = spark.createDataFrame([(*map(float, v), int(n)) for v, n in zip(c, label)],
                                  "PC1 double, PC2 double, PC3 double, label int")
    near = np.sqrt(((p[:, None] - c[None]) ** 2).sum(-1)) <= 0.5
    want = [int(label[row].min()) if row.any() else -1 for row in near]
    got = density.core_labels(points, ["id"], cores, 0.5).orderBy("id").collect()
    assert [r.label for r in got] == want and len(set(want)) > 20


def test_balances_carry_over_months_without_a_snapshot(spark, rates):
    snapshots = spark.createDataFrame(
        [(1, date(2024, 1, 30), 10.0), (1, date(2024, 1, 10), 99.0), (1, date(2024, 1, 30), 10.0), (1, date(2024, 3, 31), None),
         (2, date(2024, 2, 28), 10.0), (3, date(2024, 4, 1), 5.0), (4, date(2024, 1, 1), 7.0)], tables.ACCOUNT_SNAPSHOTS)
    accounts = spark.createDataFrame([(1, "a", "EUR"), (2, "a", "EUR"), (3, "b", "TWD")],
                                     "account_id long, psid string, currency_code string")
    labels = spark.createDataFrame([("a", 0), ("b", -1)], "psid string, label int")
    got = pipeline_jobs.balance_trend(snapshots, accounts, rates, labels)
    assert sorted(tuple(r) for r in got.collect()) == [
        (0, date(2024, 1, 1), 1, 80.0), *[(0, date(2024, m, 1), 2, 160.0) for m in (2, 3, 4)]]


def test_balance_changes_split_into_money_and_rates(spark):
    fx = spark.createDataFrame(
        [("EUR", date(2023, 12, 1), 1.0), ("HKD", date(2023, 12, 1), 8.0), ("EUR", date(2024, 2, 9), 1.0), ("HKD", date(2024, 2, 9), 10.0),
         ("EUR", date(2024, 2, 20), 1.0), ("USD", date(2024, 2, 9), 2.0), ("USD", date(2024, 3, 9), 1.0)], tables.FX_RATES)
    snapshots = spark.createDataFrame(
        [(1, date(2024, 1, 30), 10.0), (1, date(2024, 3, 31), 4.0), (2, date(2024, 1, 28), 6.0), (3, date(2024, 2, 1), 5.0),
         (3, date(2024, 3, 1), 7.0), (4, date(2024, 1, 1), 7.0)], tables.ACCOUNT_SNAPSHOTS)
    accounts = spark.createDataFrame([(1, "a", "EUR"), (2, "a", "USD"), (3, "a", "HKD"), (4, "a", "TWD")],
                                     "account_id long, psid string, currency_code string")
    labels = spark.createDataFrame([("a", 0)], "psid string, label int")
    got = pipeline_jobs.balance_causes(snapshots, accounts, fx, labels)
    # January: 10 EUR at 8. February: EUR rises to 10; 6 USD get their first rate, 5; 5 HKD are new. March: 6 EUR leave, 2 HKD come.
    assert sorted(tuple(r) for r in got.collect()) == [
        (0, date(2024, 1, 1), 80.0, 80.0, 0.0), (0, date(2024, 2, 1), 135.0, 35.0, 20.0), (0, date(2024, 3, 1), 77.0, -58.0, 0.0)]


def test_goals_count_by_status_as_stored(spark, rates):
    budgets = spark.createDataFrame(
        [("a", 10.0, 5.0, "EUR", None), ("a", 10.0, None, "EUR", None), ("b", 0.0, 1.0, "EUR", "Failed "), ("c", 1.0, 1.0, "EUR", "Active")],
        "psid string, target_amount double, saved_amount double, currency string, status string")
    labels = spark.createDataFrame([("a", 0), ("b", 0)], "psid string, label int")
    got = {r.status: tuple(r)[2:] for r in pipeline_jobs.savings_goals(budgets, rates, labels).collect()}
    assert got == {None: (2, 1, 80.0, 40.0, 0.5), "Failed ": (1, 1, 0.0, 8.0, None)}


def test_features_from_csv_files_in_two_encodings(spark, odd_dir):
    raw, out = tables.RawTables(spark, odd_dir), tempfile.mkdtemp(prefix="csv-")
    paths = {}
    for name, frame, encoding in (("tx", raw.transactions, "UTF-8"), ("accounts", raw.accounts, "UTF-16"), ("budgets", raw.budgets, "UTF-16")):
        paths[name] = f"{out}/{name}"
        frame.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
            paths[name], header=True, escape='"', encoding=encoding, dateFormat="dd/MM/yyyy",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = feature_jobs.features_from_csv(spark, paths["tx"], paths["accounts"], paths["budgets"], raw.fx_rates,
                                         {"accounts": "UTF-16", "budgets": "UTF-16"}, f"{out}/features")
    want = feature_jobs.customer_features(spark, odd_dir)
    assert {(r.psid, r.feature): pytest.approx(r.value) for r in got.collect()} == {(r.psid, r.feature): r.value for r in want.collect()}
    goals = [{(r.budget_id, r.goal_name, r.created_at) for r in frame.collect()}
             for frame in (spark.read.parquet(f"{out}/features/budgets"), raw.budgets)]
    assert goals[0] == goals[1]


def test_neighbour_counts_equal_brute_force(spark, small_dir):
    rows = model_jobs.pca_components(spark, small_dir).collect()
    p = np.array([[r.PC1, r.PC2, r.PC3] for r in rows])
    want = dict(zip([r.psid for r in rows], (np.sqrt(((p[:, None] - p[None]) ** 2).sum(-1)) <= 0.5).sum(1).tolist()))
    got = model_jobs.core_points(spark, small_dir).collect()
    assert {r.psid: r.n_neighbours for r in got} == want and all(r.is_core == (r.n_neighbours >= 10) for r in got)


def test_neighbour_pairs_are_joined_once(spark, small_dir):
    pairs = model_jobs.radius_neighbour_pairs(spark, small_dir)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    found = {(r.psid_a, r.psid_b) for r in pairs.collect()}
    assert len(found) == pairs.count() and all((b, a) in found for a, b in found)
    assert {a for a, b in found if a == b} == {a for a, _ in found}
