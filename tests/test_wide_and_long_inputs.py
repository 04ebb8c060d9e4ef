"""Large files, many features and heavily tied values, compared with plain NumPy or whole-file reads."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentary.operators import quality
from segmentary.operators.scaling import fit_projection
from segmentary.sources import csv_ingest

TEXTS = StructType().add("a", "string").add("b", "string")


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("a,b\n" + text)
    return folder


@pytest.mark.parametrize("text,breaks", [
    ('x,y\n"p, q","say ""so"""\n"",""\n', False),
    ("x,y\r\nz,w\r\n", False),
    ('x,"y\nz"\n', True),
    ('x,"\n"\n', True),
    ('x,"""\nz"\n', True),
    ('5" pipe,"y\nz",6" w\n', True),
    ("x,y\rz\n", True),
])
def test_line_breaks_in_fields(spark, text, breaks):
    assert csv_ingest.has_line_breaks_in_fields(spark, _csv(text)) is breaks


def test_plain_csv_is_read_by_many_tasks(spark):
    rows = [(f"n{i}", f'say "{i}", é') for i in range(20_000)]
    folder = _csv("".join('%s,"%s"\n' % (a, b.replace('"', '""')) for a, b in rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = csv_ingest.read_csv(spark, folder, TEXTS)
        assert got.select(F.spark_partition_id()).distinct().count() > 4
        assert sorted(map(tuple, got.collect())) == sorted(rows)
        assert csv_ingest.read_csv(spark, _csv('x,"y\nz"\n'), TEXTS).collect() == [("x", "y\nz")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_components_of_a_thousand_features(spark):
    d, rng = 1000, np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) @ rng.normal(size=(3, d)) * 5 + rng.normal(size=(300, d))
    points = spark.createDataFrame([(i % 2, str(i), i, row.tolist()) for i, row in enumerate(x)],
                                   "g int, psid string, position long, x array<double>")
    basis = fit_projection(spark, points, d)[0].basis.collect()
    for g in (0, 1):
        z = (x[g::2] - x[g::2].mean(axis=0)) / x[g::2].std(axis=0)
        values, vectors = np.linalg.eigh(np.cov(z.T))
        for row in (r for r in basis if r["g"] == g):
            assert row["eigenvalue"] == pytest.approx(values[-row["component"]])
            assert abs(np.dot(row["loadings"], vectors[:, -row["component"]])) == pytest.approx(1)


@pytest.mark.parametrize("small", [quality.SMALL_FEATURE, 0])
def test_quartiles_of_tied_skewed_and_tiny_features(spark, monkeypatch, small):
    """With the band search forced on features of some thousand values too."""
    rng = np.random.default_rng(6)
    values = {"skewed": np.exp(rng.normal(size=9001) * 4), "zeros": np.where(rng.random(12_002) < 0.7, 0.0, rng.normal(size=12_002)),
              "uniform": rng.random(30_003), "same": np.ones(5000)}
    if small:
        values |= {"two": np.array([1.0, 4.0]), "one": np.array([7.0])}
    monkeypatch.setattr(quality, "SMALL_FEATURE", small)
    long = spark.createDataFrame([(f, float(v)) for f, own in values.items() for v in own], "feature string, value double")
    got = {r["feature"]: r for r in quality.quartiles(long.repartition(5)).collect()}
    for f, own in values.items():
        assert [got[f][q] for q in ("q1", "median", "q3")] == pytest.approx(list(np.percentile(own, [25, 50, 75])), rel=1e-12)
