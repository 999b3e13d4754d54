"""Whitening against numpy's own solution of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from leaselake.llm import whitening


def expected(vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(vectors * 64) + 1_000_000
    apart = x - x.mean(0)
    values, found = np.linalg.eigh(apart.T @ apart / len(x))
    values, found = values[::-1][:wanted], found[:, ::-1][:, :wanted]
    return apart @ found / np.sqrt(values), values / (apart**2).sum() * len(x), x


def whitened_by_id(df, k: int) -> dict[int, np.ndarray]:
    found: dict[int, np.ndarray] = {}
    for r in df.collect():
        found.setdefault(r.vec_id, np.full(k, np.nan))[r.component - 1] = r.whitened
    return found


@pytest.mark.parametrize(("dims", "wanted"), [(40, 6), (5, 32)])
def test_equals_the_whole_covariance(spark, scratch, dims, wanted):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((700, dims)) * np.linspace(3, 1, dims)).astype(np.float32)
    odd = [None, [], [1.0] * (dims - 1), [None] * dims, [float("nan")] * dims, [float("inf"), *[0.0] * (dims - 1)]]
    rows = [(i, v.tolist(), 1, 2.0) for i, v in enumerate(vectors)] + [(1000 + i, v, 1, 2.0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, whitened double").repartition(3)
    result = whitening.whiten(df, scratch, wanted)
    k = min(dims, wanted)
    white, explained, x = expected(vectors.astype(float), k)
    found = whitened_by_id(result, k)
    assert sorted(found) == list(range(len(vectors)))
    got = np.array([found[i] for i in range(len(vectors))])
    signs = np.sign((got * white).sum(0))
    assert np.abs(got * signs - white).max() < 1e-8
    row = {r.component: r for r in result.where("vec_id = 7").collect()}
    assert np.allclose([row[c + 1].explained for c in range(k)], explained, rtol=1e-10)
    whole = [int(v) for v in x.sum(0)]
    assert row[1].deviation == sum((700 * int(a) - s) ** 2 for a, s in zip(x[7], whole))
    assert row[1].n == 700 and row[1].identity_error < 1e-10


def test_nothing_to_whiten(spark, scratch):
    schema = "vec_id long, embedding array<float>"
    for k, rows in enumerate([[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0])]]):
        assert whitening.whiten(spark.createDataFrame(rows, schema), f"{scratch}/{k}").count() == 0


def test_components_without_variance_are_left_out(spark, scratch):
    rows = [(i, [float(i), -float(i), 3.0]) for i in range(9)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scratch)
    assert {r.component for r in found.collect()} == {1}


def test_filter_needs_no_covariance_and_certifies_close_values():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    values = np.concatenate([[9.0, 5.0, 5.0 - 1e-5], np.linspace(4, 3, 17), np.linspace(2.5, 0, 180)])
    covariance = (basis * values) @ basis.T
    passes = []
    found, vectors = whitening.leading_components(lambda q: passes.append(q.shape[1]) or covariance @ q, 200, 20)
    assert np.allclose(found, values[:20], rtol=1e-12)
    assert np.abs(np.abs(vectors.T @ basis[:, :20]) - np.eye(20)).max() < 1e-8
    assert max(passes) == 30


def test_fewer_components_than_wanted():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.standard_normal((100, 3)))[0]
    covariance = (basis * [4.0, 2.0, 1e-3]) @ basis.T
    found, vectors = whitening.leading_components(lambda q: covariance @ q, 100, 20)
    assert np.allclose(found[:3], [4.0, 2.0, 1e-3], rtol=1e-9) and np.abs(found[3:]).max() < 1e-12
    assert np.abs(np.abs((vectors[:, :3] * basis).sum(0)) - 1).max() < 1e-9
