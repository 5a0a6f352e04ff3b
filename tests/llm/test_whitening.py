"""Whitened vectors against numpy over all rows at once."""

import numpy as np
from pyspark.sql import functions as F

from linetally.llm.whitening import whiten_vectors, whitened_components

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def whole(vectors):
    return np.floor(vectors.astype(np.float64) * 1024).astype(np.int64) + 100_000


def test_whitened_components_match_numpy(spark):
    random = np.random.default_rng(7)
    vectors = (random.normal(size=(700, 12)) @ random.normal(size=(12, 12)) + 3).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    odd = [None, [], [None] * 12, [float("nan")] + [1.0] * 11, [float("-inf")] * 12, [1e30] * 12, [1.0] * 5]
    table = spark.createDataFrame(rows + rows[:3] + [(900 + i, vector, "x") for i, vector in enumerate(odd)], SCHEMA)
    x = whole(np.concatenate((vectors, vectors[:3])))
    n, total = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    found = whitened_components(table).toPandas()
    assert len(found) == 8 * n and set(found.vec_id) == set(range(700)) and set(found.n) == {n}
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    for component, own in found.drop_duplicates(["vec_id", "component"]).groupby("component"):
        own = own.sort_values("vec_id")
        expected = (x[:700] - total / n) @ directions[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected @ own.whitened.to_numpy())
        np.testing.assert_allclose(own.whitened, sign * expected, atol=1e-8)
        np.testing.assert_allclose(own.explained, values[component - 1] / np.trace(covariance), rtol=1e-10)
        assert own.deviation.tolist() == [sum(int(d) ** 2 for d in n * row - total) for row in x[:700]]


def test_copies_can_count_once(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0], "")] * 5 + [(2, [2.0, 1.0], ""), (None, [4.0, 1.0], "")], SCHEMA)
    found = whiten_vectors(table, count_copies=False).collect()
    assert len(found) == 7 and {row.n for row in found} == {3} and {len(row.whitened) for row in found} == {1}
    assert {row.vec_id: round(abs(row.whitened[0]), 6) for row in found} == {1: 1.224745, 2: 0.0, None: 1.224745}


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (3, None, "")], SCHEMA)
    assert [(row.vec_id, row.whitened) for row in whiten_vectors(table).orderBy("vec_id").collect()] == [(1, []), (2, [])]
    assert whitened_components(table).count() == 0
    assert whiten_vectors(table.where("vec_id = 3")).count() == whiten_vectors(table.where(F.lit(False))).count() == 0
