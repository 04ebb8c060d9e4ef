"""Whitened embeddings against NumPy's eigenvectors."""

import numpy as np

from segmentary.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string"


def test_components_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((400, 40)) * np.linspace(3, 0.2, 40)).astype(np.float32)
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(data)] + [(900, data[0].tolist(), None), (901, None, None),
            (902, [float("nan")] * 40, None), (903, [None] * 40, None), (904, [float("inf")] * 40, None), (905, [], None), (906, [1.0], None)]
    model, found = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    x = np.floor(64 * data.astype(float))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    got = {r.vec_id: r.whitened for r in found.collect()}
    assert set(got) == {*range(400), 900} and got[900] == got[0] and model.n == 400
    got = np.array([got[k] for k in range(400)])
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-8
    assert np.allclose(model.eigenvalues, values[::-1][:16], rtol=1e-12) and model.identity_error < 1e-10


def test_few_rows_and_constant_vectors(spark):
    for rows, components in (([], 0), ([(1, [1.0, 2.0], "")] * 3, 0), ([(1, [1.0, 2.0], ""), (2, [3.0, 2.0], "")], 1)):
        table = whitening.component_table(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(table) == components * len(rows)
        assert all(abs(abs(r.whitened) - 1) < 1e-12 and r.deviation == 128 ** 2 for r in table)
