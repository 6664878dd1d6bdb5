import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.whitening import characteristic_polynomial, exact_products, largest_roots, polynomial_modulo, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def random_vectors(n, size, seed=1):
    draw = np.random.default_rng(seed)
    return (draw.standard_normal((n, size)) * np.linspace(1, 3, size)).astype(np.float32).tolist()


def test_components_equal_those_of_a_plain_eigendecomposition(spark):
    vectors = random_vectors(60, 7)
    odd = [None, [], [1.0, None] * 3 + [1.0], [float("nan")] * 7, [float("inf")] * 7, [1.0, 2.0]]
    got = whiten(table(spark, vectors + odd), components=5).toPandas()
    grid = np.floor(64 * np.array(vectors, dtype=float))
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (grid - grid.mean(axis=0)) @ axes[:, :5] / np.sqrt(values[:5])
    found = got.pivot(index="vec_id", columns="component", values="whitened")
    assert found.index.tolist() == list(range(60)) and found.columns.tolist() == [1, 2, 3, 4, 5]
    signs = np.sign((found.to_numpy() * expected).sum(axis=0))
    assert np.allclose(found.to_numpy() * signs, expected, atol=1e-9)
    assert np.allclose(got.groupby("component").explained.first(), values[:5] / values.sum(), rtol=1e-12)
    away = (60 * grid - grid.sum(axis=0)).astype(int)
    assert [int(x) for x in got[got.component == 1].sort_values("vec_id").deviation] == (away**2).sum(axis=1).tolist()
    assert got.n.unique().tolist() == [60] and got.identity_error.unique().size == 1 and got.identity_error[0] < 1e-9


def test_equal_and_missing_variances(spark):
    """Two dimensions share one variance, one never changes."""
    vectors = [[a, b, 5.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)] * 2
    got = whiten(table(spark, vectors)).toPandas()
    pairs = got.pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.cov(pairs[[1, 2]].to_numpy().T, bias=True), np.eye(2))
    assert pairs[3].isna().all() and got.groupby("component").explained.first().tolist() == [0.5, 0.5, 0.0]


@pytest.mark.parametrize("vectors", [[[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_no_variance_at_all(spark, vectors):
    got = whiten(table(spark, vectors)).toPandas()
    assert len(got) == 2 * len(vectors) and got.whitened.isna().all() and got.explained.isna().all()


def test_empty_tables(spark):
    assert whiten(table(spark, [None])).count() == whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_huge_entries_are_summed_exactly(spark):
    got = whiten(table(spark, [[1e30, 1.0], [-1e30, 2.0], [0.0, 4.0]])).toPandas()
    assert got.deviation.isna().tolist().count(True) >= 4 and np.isfinite(got[got.component == 1].whitened).all()
    rows = np.array([[2.0**40, 3.0], [2.0**40 + 1, -5.0]])
    assert exact_products(rows)[0, 0] == 2**80 + (2**40 + 1) ** 2


def test_polynomial_of_a_known_matrix(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], dtype=object)
    assert characteristic_polynomial(spark, matrix) == [1, -7, 15, -9]  # (x - 1)(x - 3)(x - 3)
    assert [(round(float(r), 12), n) for r, n in largest_roots([1, -7, 15, -9], 3)] == [(3.0, 2), (1.0, 1)]
    assert [(round(float(r), 12), n) for r, n in largest_roots([1, -7, 15, -9], 1)] == [(3.0, 1)]
    # A zero below the diagonal needs another pivot.
    assert polynomial_modulo(np.array([[1, 0, 2], [0, 3, 0], [2, 0, 1]], dtype=object), 101).tolist() == [9, 3, 101 - 5, 1]


def test_entries_are_put_on_the_grid_by_rounding_down(spark):
    got = whiten(table(spark, [[-0.001], [0.015], [0.016]]), scale=64).orderBy("vec_id").select(F.col("deviation").cast("long")).collect()
    assert [r[0] for r in got] == [9, 0, 9]  # -1, 0 and 1 on the grid, times three rows
