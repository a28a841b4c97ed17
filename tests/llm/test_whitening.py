import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import whitening as wh


def plain(ids, rows, components=4):
    """The same whitening with ordinary matrix products."""
    x = np.floor(256 * np.asarray(rows, float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = (x - sums / n) @ vectors[:, :components] / np.sqrt(values[:components])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, values[:components] / values.sum()


def check(got, ids, rows):
    n, deviation, white, explained = plain(ids, rows)
    out = {(r.vec_id, r.component): r for r in got.collect()}
    assert len(out) == len(ids) * white.shape[1]
    for c in range(white.shape[1]):
        found = np.array([out[i, c + 1].whitened for i in ids])
        sign = np.sign(found @ white[:, c])
        np.testing.assert_allclose(found * sign, white[:, c], atol=1e-8)
        np.testing.assert_allclose([out[i, c + 1].explained for i in ids], explained[c], rtol=1e-9)
    assert [out[i, 1].deviation for i in ids] == deviation.tolist()
    assert {r.n for r in out.values()} == {n}
    errors = {r.identity_error for r in out.values()}
    assert len(errors) == 1 and errors.pop() < 1e-9


def test_given_table(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    table = pq.read_table(f"{path}/embeddings.parquet").to_pandas()
    ok = table.embedding.map(lambda v: v is not None and np.isfinite(np.asarray(v, float)).all())
    check(wh.whitened_embeddings(spark, path), table.vec_id[ok].tolist(), np.stack(table.embedding[ok]))


@pytest.mark.parametrize("low, high", [(0, 1), (-3, 4), (-70_000, 12), (-2 ** 63, 2 ** 63 - 1)])
def test_cross_products(low, high):
    rng = np.random.default_rng(1)
    x = rng.integers(low, high, (131, 3), endpoint=True)
    x[0], x[1] = low, high
    planes = (high - low).bit_length()
    counts = wh.joint_counts(wh.bit_planes(x, low, planes)).astype(object)
    products = sum(c << w for w, c in enumerate(counts))
    shifted = np.hstack([x.astype(object) - low, np.ones((len(x), 1), object)])
    assert (products == shifted.T @ shifted).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rng = np.random.default_rng(2)
    good = [(i, rng.normal(size=5).tolist()) for i in range(40)] + [(i, [0.5, 0.25, 0.0, -0.0, 1.0]) for i in range(40, 60)]
    odd = [(90, None), (91, []), (92, [1.0, 2.0]), (93, [nan, 0.0, 0.0, 0.0, 0.0]), (94, [None, 0.0, 0.0, 0.0, 0.0]), (95, [inf, 0.0, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>").withColumns({c: F.lit("clash") for c in ("x", "n", "component")})
    check(wh.whiten(df), *zip(*good, strict=True))
    nothing = wh.whiten(df.where("vec_id > 90"))
    assert [r.vec_id for r in nothing.collect()] == [92, 92]
    assert wh.whiten(df.where("false")).columns == nothing.columns
    assert wh.whiten(df.where("false")).count() == 0


def test_without_variance_and_beyond_64_bits(spark):
    rows = [(None, [1.0, 2.0]), (1, [1.0, 3.0]), (1, [1.0, 3.0])]
    got = wh.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component, r.n, r.explained) for r in got] == [(None, 1, 2, 1.0), (None, 2, 2, 0.0), (1, 1, 2, 1.0), (1, 1, 2, 1.0), (1, 2, 2, 0.0), (1, 2, 2, 0.0)]
    assert [abs(r.whitened) if r.whitened is not None else None for r in got] == [1, None, 1, 1, None, None]
    huge = wh.whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0])], "vec_id long, embedding array<double>")).collect()
    assert {r.deviation for r in huge} == {None} and {round(abs(r.whitened), 9) for r in huge if r.component == 1} == {1}
