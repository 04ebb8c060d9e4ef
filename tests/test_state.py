"""Merges, the CSV reader and the quality jobs against their reference SQL."""

import os
import tempfile

import pytest
from conftest import compare_with_sql
from pyspark.sql import functions as F

from segmentary.operators import quality, upsert
from segmentary.operators.features import CUSTOMER_FEATURES_SQL
from segmentary.plans import quality_jobs, state_jobs
from segmentary.sources import csv_ingest
from segmentary.sources.tables import RawTables
from segmentary.streaming import feeds


def test_keyed_merge_replaces_and_is_idempotent(spark):
    path, schema = f"{tempfile.mkdtemp(prefix='store-')}/new", "k long, v string, p string"
    a = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (9, "z", "y")], schema)
    b = spark.createDataFrame([(2, "B", "x"), (3, "c", "x")], schema)
    for batch in (a, b, b):
        upsert.replace_by_key(batch, path, ["k"], "p")
    want = [(1, "a", "x"), (2, "B", "x"), (3, "c", "x"), (9, "z", "y")]
    assert sorted(map(tuple, upsert.read_stored(spark, path, schema).collect())) == want


def test_feature_merge_adds_zeros_for_new_features(spark):
    stored = spark.createDataFrame([("u_1", "A", 1.0), ("u_2", "A", 2.0)], "psid string, feature string, value double")
    batch = spark.createDataFrame([("u_2", "B", 5.0), ("u_3", "A", 3.0), ("u_3", "B", 0.0)],
                                  "psid string, feature string, value double")
    got = sorted(map(tuple, upsert.merge_customer_features(stored, batch).collect()))
    assert got == [("u_1", "A", 1.0), ("u_1", "B", 0.0), ("u_2", "B", 5.0), ("u_3", "A", 3.0), ("u_3", "B", 0.0)]


def test_csv_round_trip(spark):
    # Made-up export rows for the test: commas, quotes, line breaks, tokens.
    folder = tempfile.mkdtemp(prefix="csv-")
    text = (
        "made_on,psid,transaction_id,account_id,amount,currency_code,category_group,category,description,loaded_at\n"
        '05/03/2024,usr_1,1,7,-12.5,HKD,Groceries,spend,"Shop, ""Big"" one",2024-03-06 01:02:03.123456\n'
        '06/03/2024,NA,2,,NaN,null,Eating Out,N/A,"two\nlines",2024-03-07 00:00:00.000000\n'
    )
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = csv_ingest.read_transactions_csv(spark, folder).orderBy("transaction_id").collect()
    assert rows[0]["description"] == 'Shop, "Big" one' and rows[0]["amount"] == -12.5
    assert str(rows[0]["made_on"]) == "2024-03-05"
    assert rows[1]["psid"] is None and rows[1]["amount"] is None and rows[1]["currency_code"] is None
    assert rows[1]["category"] is None and rows[1]["account_id"] is None
    assert rows[1]["description"] == "two\nlines"


QUALITY_SQL = [
    ("raw_rows_quarantine", quality.RAW_ROWS_QUARANTINE_SQL),
    ("raw_quality_summary", quality.RAW_QUALITY_SUMMARY_SQL),
    ("unconvertible_rows", quality.UNCONVERTIBLE_ROWS_SQL),
    ("fx_rate_gaps", quality.FX_RATE_GAPS_SQL),
    ("late_transactions", quality.LATE_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", QUALITY_SQL, ids=[n for n, _ in QUALITY_SQL])
def test_quality_against_sql(spark, odd_dir, name, sql):
    compare_with_sql(getattr(quality_jobs, name)(spark, odd_dir), sql, odd_dir)


def test_feed_streams_match_batch_sql(spark, odd_dir):
    from segmentary.operators.currency import CONVERTED_TRANSACTIONS_DATED_SQL

    compare_with_sql(feeds.streaming_converted_transactions(spark, odd_dir), CONVERTED_TRANSACTIONS_DATED_SQL, odd_dir)
    compare_with_sql(feeds.streaming_quarantine(spark, odd_dir), quality.TRANSACTION_QUARANTINE_SQL, odd_dir)
    compare_with_sql(feeds.daily_category_totals_late_cutoff(spark, odd_dir),
                     quality.DAILY_CATEGORY_TOTALS_ON_TIME_SQL, odd_dir)


def _cutoff(spark, source):
    return RawTables(spark, source).transactions.select(F.percentile_approx("loaded_at", 0.5)).collect()[0][0]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_incremental_equals_full_build(spark, request, folder):
    source, base = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="inc-")
    state_jobs.initial_features(spark, source, _cutoff(spark, source), base)
    for _ in range(2):
        again = state_jobs.incremental_features(spark, source, _cutoff(spark, source), base)
    compare_with_sql(again, CUSTOMER_FEATURES_SQL, source)


def test_newer_rates_reach_features_of_stored_sums(spark, small_dir):
    # The first folder lacks the later quotes, and all quotes of one currency.
    base, first = tempfile.mkdtemp(prefix="inc-"), tempfile.mkdtemp(prefix="rates-")
    for name in ("bank_transactions", "accounts", "budgets"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{first}/{name}.parquet")
    fx = spark.read.parquet(f"{small_dir}/fx_rates.parquet")
    middle = fx.select(F.percentile_approx(F.unix_date("rate_date"), 0.5)).first()[0]
    fx.filter((F.unix_date("rate_date") <= middle) & (F.col("currency") != "USD")).write.parquet(f"{first}/fx_rates.parquet")
    early = state_jobs.initial_features(spark, first, _cutoff(spark, small_dir), base).collect()
    late = state_jobs.incremental_features(spark, small_dir, _cutoff(spark, small_dir), base)
    assert early
    compare_with_sql(late, CUSTOMER_FEATURES_SQL, small_dir)


def _deliver(source: str, pieces, frames) -> str:
    """A table folder whose transactions come as one file per frame."""
    folder = tempfile.mkdtemp(prefix="feed-")
    os.symlink(f"{source}/fx_rates.parquet", f"{folder}/fx_rates.parquet")
    for name, frame in zip(pieces, frames):
        frame.coalesce(1).write.parquet(f"{folder}/bank_transactions_{name}.parquet")
    return folder


def test_daily_totals_do_not_depend_on_the_order_of_files(spark, odd_dir):
    tx = spark.read.parquet(f"{odd_dir}/bank_transactions.parquet")
    late_half = F.pmod(F.xxhash64("transaction_id"), F.lit(2)) == 0
    folder = _deliver(odd_dir, "abc", [tx.orderBy(F.desc("loaded_at")).filter(late_half), tx.filter(~late_half),
                                       tx.filter(late_half).limit(50)])
    base = tempfile.mkdtemp(prefix="daily-")
    feeds.daily_totals_feed(feeds.transaction_stream(spark, folder, max_files=1), RawTables(spark, odd_dir).fx_rates, base)
    got = spark.read.schema(feeds.TOTALS).parquet(f"{base}/totals").select("day", "feature", "total_hkd", "n")
    compare_with_sql(got, quality.DAILY_CATEGORY_TOTALS_ON_TIME_SQL, odd_dir)


def test_a_day_may_be_delivered_in_pieces(spark, odd_dir):
    path = f"{tempfile.mkdtemp(prefix='tx-')}/new"
    feed = RawTables(spark, odd_dir).transactions
    half = F.coalesce(F.col("transaction_id") % 2 == 0, F.lit(True))
    for piece in (feed.filter(half), feed.filter(~half), feed.filter(half), feed):
        state_jobs.upsert_transactions(piece, path)
    compare_with_sql(state_jobs.stored_transactions(spark, path), quality.TRANSACTIONS_UPSERT_SQL, odd_dir)


def test_feature_stream_in_pieces_equals_full_build(spark, odd_dir):
    tx = spark.read.parquet(f"{odd_dir}/bank_transactions.parquet")
    half = F.pmod(F.xxhash64("transaction_id"), F.lit(2)) == 0
    folder, base = _deliver(odd_dir, "ab", [tx.filter(half), tx.filter(~half)]), tempfile.mkdtemp(prefix="sums-")
    # The second start finds nothing new; a lost checkpoint replays all batches.
    for checkpoint in ("one", "one", "two"):
        feeds.customer_features_feed(
            feeds.transaction_stream(spark, folder, max_files=1), f"{base}/sums", f"{base}/{checkpoint}")
    compare_with_sql(state_jobs.features_of_sums(RawTables(spark, odd_dir), f"{base}/sums"), CUSTOMER_FEATURES_SQL, odd_dir)


def test_a_rerun_replaces_its_own_labels_only(spark):
    path = tempfile.mkdtemp(prefix="runs-")
    labels = spark.createDataFrame([("u_1", 0), ("u_2", -1)], "psid string, label int")
    for run, rows in (("a/1", labels), ("b", labels), ("a/1", labels.filter("label = 0"))):
        stored = state_jobs.assignments_upsert(path, run, rows, 0.5, 10)
    assert stored.columns == ["run_id", "psid", "label", "eps", "min_samples"]
    assert sorted((r.run_id, r.psid) for r in stored.collect()) == [("a/1", "u_1"), ("b", "u_1"), ("b", "u_2")]


def test_a_rejected_quote_is_stored_once(spark):
    base = tempfile.mkdtemp(prefix="fx-")
    quotes = spark.createDataFrame([("HKD", None, 8.5), ("USD", None, 0.0)], "currency string, rate_date date, per_base double")
    for _ in range(2):
        state_jobs.upsert_rates(quotes, base)
    assert state_jobs.stored_rates(spark, base, "rejected").count() == 2
    assert state_jobs.stored_rates(spark, base).count() == 0
