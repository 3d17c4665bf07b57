"""Components and whitened vectors against NumPy's own eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from geocover.llm.contour import leading_eigenpairs
from geocover.llm.whitening import fit_whitening, identity_error, whitened, whitened_vectors, whole_entries


@pytest.mark.parametrize("values", [
    np.arange(1, 40), [5, 5, 5, 1], [7], [3, 0, 0], [1e6, 1e3, 1, 1], np.exp(np.linspace(-9, 9, 60)), np.ones(30), [0, 0],
    [5, 5 + 1e-8, 4, 4 - 1e-5, 3, 2, 1, 0.5, 0.5, 0.5, 0.1]])
def test_leading_eigenpairs(values):
    values = np.sort(np.asarray(values, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 8)
    want = values[values > values[0] * 1e-8][:8]
    assert len(found) == len(want) and np.allclose(found, want, rtol=0, atol=1e-13 * values[0])
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-12 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), rtol=0, atol=1e-12)


def test_whitening(spark):
    rng = np.random.default_rng(8)
    table = rng.normal(size=(500, 6)) * [1, 2, 3, 4, 5, 6] + 9
    rows = [(k, v.tolist()) for k, v in enumerate(table)]
    odd = [(500, None), (501, [1.0] * 5 + [None]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (504, []), (505, [1.0, 2.0]), (506, [1e300] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(5).withColumn("deviation", F.lit("input"))
    vectors = vectors.withColumn("x", whole_entries(F.col("embedding"), shift=1000))
    model = fit_whitening(vectors, components=4)
    whole = np.floor(table * 1024).astype(np.int64) + 1000
    apart = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / 500)
    assert model.n == 500 and np.allclose(model.values, values[:1:-1]) and np.allclose(model.explained, values[:1:-1] / values.sum())
    out = vectors.select("vec_id", whitened(F.col("x"), model).alias("w"))
    got = {r.vec_id: r.w for r in out.collect()}
    assert all(got[k] is None for k in range(500, 507))
    want = apart @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    mine = np.array([got[k].whitened for k in range(500)])
    assert np.allclose(mine * np.sign(mine[0] * want[0]), want, atol=1e-9)
    assert [int(got[k].deviation) for k in range(500)] == [sum((500 * int(x) - int(s)) ** 2 for x, s in zip(v, whole.sum(axis=0))) for v in whole]
    assert identity_error(out.select("w.*"), "whitened", 4) < 1e-9


@pytest.mark.parametrize("rows, count", [([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0])], 0), ([(1, [1.0, 2.0]), (1, [1.0, 2.0])], 0),
                                         ([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0])], 3)])
def test_few_vectors(spark, workdir, rows, count):
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{workdir}/embeddings.parquet")
    found = whitened_vectors(spark, workdir).collect()
    assert len(found) == count and all(r.component == 1 and r.identity_error < 1e-9 and r.explained == 1 for r in found)
