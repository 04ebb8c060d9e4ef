"""Feature tables whose categories differ only in case or spaces, and totals and scaling over them."""

import tempfile

import pytest
from conftest import compare_with_sql
from pyspark.sql import functions as F

from segmentary.operators import features
from segmentary.plans import feature_jobs, model_jobs, pipeline_jobs
from segmentary.sources import feature_io

NAMES = ["Shopping", "Shopping ", "shopping"]


@pytest.fixture(scope="module")
def table(spark):
    # Made-up category means of two customers.
    rows = [("usr_1", n, float(i + 1)) for i, n in enumerate(NAMES)] + [("usr_2", "shopping", 9.0)]
    totals = [spark.createDataFrame([("usr_1", 5.0)], f"psid string, {t} double") for t in features.TOTAL_FEATURES]
    return features.assemble_features(spark.createDataFrame(rows, "psid string, feature string, m double"), "m", *totals)


def test_names_that_differ_in_case_stay_apart(spark, table):
    want = {("usr_1", "Shopping"): 1, ("usr_1", "Shopping "): 2, ("usr_1", "shopping"): 3, ("usr_2", "shopping"): 9,
            ("usr_2", "Shopping"): 0, ("usr_2", "Shopping "): 0}
    path = tempfile.mkdtemp(prefix="names-") + "/features"
    feature_io.write_feature_table(table, path)
    for t in (table, feature_io.read_feature_table(spark, path)):
        got = {(r["psid"], r["feature"]): r["value"] for r in t.long().filter(F.lower("feature").startswith("shop")).collect()}
        assert got == want and [len(r["x"]) for r in t.matrix().collect()] == [5, 5]
    pipeline_jobs.stop_on_problems(table)


def test_a_bad_value_stops_the_segmentation(table):
    bad = features.FeatureTable(table.wide.withColumn("bal_sum", F.lit(None).cast("double")), table.vocabulary)
    with pytest.raises(ValueError, match="null_value"):
        pipeline_jobs.stop_on_problems(bad)


def test_all_values_count_in_totals(spark, odd_dir):
    compare_with_sql(feature_jobs.customer_totals_all_values(spark, odd_dir), features.CUSTOMER_TOTALS_ALL_VALUES_SQL, odd_dir)


def test_restored_features_equal_the_originals(spark, small_dir):
    original = {(r["psid"], r["feature"]): r["value"] for r in feature_jobs.customer_features(spark, small_dir).collect()}
    restored = {(r["psid"], r["feature"]): r["value"] for r in model_jobs.restored_features(spark, small_dir).collect()}
    assert set(restored) == set(original)
    assert all(v == pytest.approx(original[k], abs=2e-6) and (v == 0) == (round(original[k], 6) == 0) for k, v in restored.items())
