import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.whitening import fit, identity_error, inertia, leading_components, usable, whiten, whitened_embeddings
from tests.conftest import data_root

VECTORS = "vec_id long, embedding array<float>, found string"


def symmetric(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    a = q * values @ q.T
    return (a + a.T) / 2


def test_inertia_counts_positive_eigenvalues():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 7, 20):
        for _ in range(30):
            values = rng.normal(size=size)
            assert inertia(symmetric(values, size)) == (values > 0).sum()
    assert inertia(np.array([[0.0, 1], [1, 0]])) == 1
    assert inertia(np.zeros((3, 3))) == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 0.5], [3, 3 - 1e-9, 3 - 2e-9, 1, 0], [2, 0, 0, 0, 0], [1e6, 1, 1e-3, 1e-6, 0],
                                    [1, 1, 1, 1, 1]])
def test_components_match_eigh(values):
    a = symmetric(np.array(values, float))
    found, vectors = leading_components(a, 4)
    want = np.linalg.eigh(a)[0][::-1][:4]
    assert np.allclose(found, want[:len(found)], rtol=1e-12, atol=1e-12 * max(values))
    assert len(found) == min(4, sum(v > 1e-9 for v in values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-11 * max(values))


def test_all_vectors_are_whitened(spark):
    path = f"{data_root()}/odd"
    got = whitened_embeddings(spark, path).toPandas()
    raw = {r.vec_id: r.embedding for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()}
    kept = {i: v for i, v in raw.items() if v is not None and all(e is not None and np.isfinite(e) for e in v)}
    ids = sorted(kept)
    x = np.floor(64 * np.array([kept[i] for i in ids], float)).astype(int) + 1_000_000
    assert set(got.vec_id) == set(ids) and len(got) == 32 * len(ids)
    n, sums = len(x), x.sum(axis=0)
    deviation = dict(zip(ids, ((n * x - sums) ** 2).sum(axis=1)))
    assert all(got.deviation == got.vec_id.map(deviation)) and set(got.n) == {n}
    covariance = np.cov((x - x.mean(axis=0)).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:32] / np.trace(covariance))
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], "a"), (2, None, "b"), (3, [None, 1.0], "c"), (4, [float("nan"), 1.0], "d"), (5, [float("-inf"), 1.0], "e"),
            (6, [1.0], "f"), (7, [], "g"), (8, [3.0, 2.0], "h"), (8, [3.0, 2.0], "h"), (None, [1e30, 2.0], None)]
    table, width = usable(spark.createDataFrame(rows, VECTORS), "embedding")
    assert width == 2 and sorted(r.vec_id or 0 for r in table.collect()) == [0, 1, 8, 8]
    table = table.where("vec_id is not null")
    model = fit(table, "embedding", width)
    assert len(model.values) == 1, "the second dimension never varies"
    found = whiten(table, "embedding", model).collect()
    assert all(r.row.found in "ah" and len(r.found.whitened) == 1 for r in found)
    assert identity_error(table, "embedding", model) < 1e-12


def test_no_vectors_and_equal_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    for rows in (none, none.union(spark.createDataFrame([(1, None, "")], VECTORS))):
        table, width = usable(rows, "embedding")
        model = fit(table, "embedding", width)
        assert model.rows == 0 and whiten(table, "embedding", model).collect() == []
    same = spark.range(5).select("id", F.array(F.lit(0.5), F.lit(2.0)).alias("v"))
    model = fit(same, "v", 2)
    assert model.rows == 5 and [len(r.found.whitened) for r in whiten(same, "v", model).collect()] == [0] * 5
