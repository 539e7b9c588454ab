"""Whitened components against dense linear algebra."""

import numpy as np
import pytest

from tradelake.llm import whitening


def covariance(rows, length, seed=0):
    x = np.random.default_rng(seed).normal(size=(rows, length)) * np.linspace(1, 3, length)
    x -= x.mean(0)
    return x.T @ x / rows


@pytest.mark.parametrize("matrix", [covariance(300, 1), covariance(300, 5), covariance(300, 40), covariance(4, 30), np.diag(10.0 ** -np.arange(14))])
def test_components_equal_a_full_decomposition(matrix):
    values, vectors = whitening.leading_components(matrix, 8)
    all_values, all_vectors = (x[..., ::-1] for x in np.linalg.eigh(matrix))
    count = int((all_values > 1e-10 * all_values[0]).sum())
    assert len(values) == min(8, count)
    assert values == pytest.approx(all_values[: len(values)], rel=1e-9)
    assert np.abs((vectors * all_vectors[:, : len(values)]).sum(0)) == pytest.approx(1, abs=1e-12)


def test_equal_variances_still_give_orthogonal_components():
    values, vectors = whitening.leading_components(np.diag([5.0] * 12 + [1.0] * 20), 8)
    assert values == pytest.approx([5.0] * 8) and vectors.T @ vectors == pytest.approx(np.eye(8), abs=1e-12)
    assert len(whitening.leading_components(np.zeros((3, 3)))[0]) == 0


def test_pivots_count_eigenvalues():
    for seed in range(20):
        matrix = covariance(60, 12, seed) - 2 * np.eye(12)[::-1]
        for shift in np.linspace(-3, 9, 7):
            assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_rows_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))
    odd = [(None, vectors[0].tolist()), (901, None), (902, [1.0, None]), (903, [float("nan")] * 12), (904, []), (905, [float("inf")]), (906, [1e300] * 12)]
    odd += [(910, [1.0, 2.0]), (911, [4.0, 3.0]), (912, [4.0, 3.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, n int").repartition(7)
    got = whitening.whitened_components(table).toPandas()
    assert set(got["vec_id"].dropna()) == {*range(400), 910, 911, 912} and got["vec_id"].isna().sum() == 8
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]])).astype(np.int64) + 100_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, directions = (a[..., ::-1] for a in np.linalg.eigh(centred.T @ centred / n))
    wanted = centred @ directions[:, :8] / np.sqrt(values[:8])
    main = got[got["vec_id"] < 400].sort_values(["vec_id", "component"])
    found = main["whitened"].to_numpy().reshape(400, 8)
    assert np.abs(found) == pytest.approx(np.abs(wanted[:400]), abs=1e-9)
    assert [int(d) for d in main["deviation"][::8]] == [int(d) for d in ((n * x - total) ** 2).sum(1)[:400]]
    assert main["explained"].to_numpy()[:8] == pytest.approx(values[:8] / values.sum())
    assert (got["identity_error"] < 1e-9).all() and set(main["n"]) == {401}
    assert set(got[got["vec_id"] >= 910]["component"]) == {1}


def test_tables_without_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_components(spark.createDataFrame([], schema)).isEmpty()
    assert whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)).isEmpty()
