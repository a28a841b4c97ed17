import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sparkmine.llm import nearest as nn


def exact(ids, rows, asks, k=10):
    out = {}
    for q in np.flatnonzero(asks):
        far = np.sqrt(((rows - rows[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, far)) if i != q][:k]
        out[int(ids[q])] = [(int(ids[i]), float(far[i])) for i in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def recall(got, want):
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in w}) / len(w) for q, w in want.items()])


def test_given_table(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    table = pq.read_table(f"{path}/embeddings.parquet").to_pandas()
    want = exact(table.vec_id.to_numpy(), np.stack(table.embedding).astype(float), table.vec_id % 100 == 0)
    got = found(nn.embedding_neighbours(spark, path))
    assert set(got) == set(want)
    assert recall(got, want) > 0.9


def test_recall_where_the_index_has_to_choose(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(16_000, 32)).astype(np.float32).astype(float)
    rows[:6000] = rows[0]  # one vector many times
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>").repartition(8)
    asks = np.arange(len(rows)) % 400 == 0
    want = exact(np.arange(len(rows)), rows, asks)
    got = found(nn.nearest_neighbours(df, F.col("vec_id") % 400 == 0))
    assert recall(got, want) > 0.9
    assert got[0] == want[0] == [(i, 0.0) for i in range(1, 11)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, []),
            (8, [1.0]), (9, [1.0, 1.0]), (None, [1.0, 1.0]), (10, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash"))
    got = found(nn.nearest_neighbours(df, F.col("vec_id") < 6))
    assert got == {0: [(10, 0.0), (9, 1.0), (1, 2 ** 0.5)], 1: [(9, 1.0), (0, 2 ** 0.5), (10, 2 ** 0.5)]}
    assert nn.nearest_neighbours(df.where("false"), F.lit(True)).count() == 0
