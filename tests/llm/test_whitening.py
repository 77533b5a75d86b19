"""Whitening against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from campaignlens.llm import whitening


@pytest.mark.parametrize("width, count", [(1, 1), (7, 4), (150, 5)])
def test_solver_reaches_double_precision(width, count):
    draw = np.random.default_rng(width)
    rows = draw.standard_normal((500, width)) * np.linspace(1, 1.2, width)  # eigenvalues close to each other
    full = rows.T @ rows / len(rows)
    values, vectors = whitening.jacobi_davidson(lambda columns: full @ columns, width, count)
    assert np.allclose(values, np.linalg.eigvalsh(full)[::-1][:count], rtol=1e-13)
    assert np.abs(full @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((400, 12)) * np.arange(3, 15) * 9).astype(int)
    data = [(i, row.tolist()) for i, row in enumerate(vectors)]
    data += [(1_000 + i, data[0][1]) for i in range(300)] + [(2_000, None), (2_001, [1, None] * 6)]
    rows = spark.createDataFrame([(*row, "x") for row in data], "id long, vector array<long>, n string")
    found = whitening.whiten(rows, 4).toPandas()
    assert len(found) == 700 * 4
    distinct = np.unique(vectors, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-12
    for component in range(1, 5):
        got = found[found["component"] == component].set_index("id")
        want = (vectors - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(want[0] * got.loc[0, "whitened"])
        assert np.allclose(got.loc[range(400), "whitened"], sign * want, atol=1e-9)
        assert np.allclose(got.loc[range(1_000, 1_300), "whitened"], got.loc[0, "whitened"])
        assert np.allclose(got["explained"], values[-component] / values.sum())
        assert got.loc[7, "deviation"] == ((n * vectors[7] - sums) ** 2).sum()


def test_few_rows_and_no_variance(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (None, [5])], "id long, vector array<long>")
    same = whitening.whiten(rows.where("id > 0")).collect()
    assert [(row["n"], row["deviation"], row["whitened"], row["explained"]) for row in same] == [(1, 0, 0.0, 0.0)] * 4
    line = whitening.whiten(rows).collect()  # the short vector goes on with zeros
    assert sorted(round(row["whitened"] ** 2, 9) for row in line) == [0, 0, 0, 1, 1, 1]
    assert whitening.whiten(rows.where("id < 0")).count() == 0


def test_few_vectors_take_one_task_a_pass(spark):
    """The solver makes some hundred passes, so small partitions would cost more than all its work."""
    rows = spark.range(500).selectExpr("array(id, id * id % 7) vector").repartition(60)
    blocks = whitening.blocks_of(rows, 2)
    assert blocks.getNumPartitions() == 1
    assert sum(len(block) for block in blocks.collect()) == 500
