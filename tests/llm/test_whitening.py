"""Whitened vectors against a plain computation in memory."""

from __future__ import annotations

import numpy as np
import pytest

from saltveil.llm import whitening
from saltveil.llm.whitening import whitened, whitened_embeddings


def vectors(n: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) + 3


@pytest.mark.parametrize("block", [16, 1024])
def test_embeddings_equal_a_plain_computation(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK", block)
    good = vectors(300, 40)
    good[7] = good[8]
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1.0, 2.0]]
    rows = [(i, v.tolist(), i) for i, v in enumerate(good)] + [(900 + i, v, 0) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, at int").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    found = whitened_embeddings(spark, scratch).collect()
    assert len(found) == 300 * 32

    x = np.floor(64 * good).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    want = centred @ directions / np.sqrt(values)
    got = np.zeros((300, 32))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300 and r.identity_error < 1e-6
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(centred.T @ centred / 300), rel=1e-9)
        assert r.deviation == sum(int(d) ** 2 for d in 300 * x[r.vec_id] - x.sum(axis=0))
    got *= np.sign(got[0] * want[0])
    assert np.allclose(got, want, rtol=0, atol=1e-8)


def test_vectors_without_variance_have_no_coordinates(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], "id long, v array<double>")
    found = whitened(df, "id", "v")
    assert found.n == 3 and [r.white for r in found.rows.collect()] == [[]] * 3


def test_no_vectors(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert whitened_embeddings(spark, scratch).count() == 0
