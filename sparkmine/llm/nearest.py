"""Approximate nearest neighbours with a permutation index.

Every vector is described by the order in which it sees a fixed set of pivot vectors,
nearest first. Vectors that see the pivots in a similar order are close. The index posts
each vector, with the rank it gives the pivot, in the inverted files of its nearest
pivots. A query reads the files of its own nearest pivots, adds up the rank differences
(the footrule distance), and compares the best candidates by their true distance.

Vectors are dealt over shards by id, so no pivot's file grows with the whole table and
no cluster of equal vectors lands in one task. Each shard answers all queries, in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import read_table

PIVOTS = 512
POSTED = 128  # nearest pivots whose files hold a vector
ASKED = 64  # nearest pivots whose files a query reads
RERANKED = 1000  # candidates of a shard that are compared with a query by true distance
SHARD_ROWS = 8192
QUERY_BLOCK = 4096


def usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort((pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1, kind="stable")[:, :nearest]


class PivotFiles:
    """The inverted files of one shard."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, posted: int = POSTED):
        posted = min(posted, len(pivots))
        self.vectors, self.pivots, self.posted = vectors, pivots, posted
        seen = pivot_ranks(vectors, pivots, posted).ravel()
        order = np.argsort(seen, kind="stable")
        self.rows, self.ranks = order // posted, (order % posted).astype(np.int32)
        self.starts = np.searchsorted(seen[order], np.arange(len(pivots) + 1))

    def candidates(self, query: np.ndarray, asked: int = ASKED, wanted: int = RERANKED) -> np.ndarray:
        """Rows with the smallest footrule distance. A vector that is not in a file counts
        as if it ranked the pivot just behind those it has posted."""
        if wanted >= len(self.vectors):
            return np.arange(len(self.vectors))
        footrule = np.zeros(len(self.vectors), np.int64)
        for rank, pivot in enumerate(pivot_ranks(query[None], self.pivots, min(asked, self.posted))[0]):
            file = slice(self.starts[pivot], self.starts[pivot + 1])
            footrule[self.rows[file]] += np.abs(self.ranks[file] - rank) - (self.posted - rank)
        return np.argpartition(footrule * len(footrule) + np.arange(len(footrule)), wanted)[:wanted]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each row where
    ``queries`` holds, by Euclidean distance in double precision, ties to the smaller id.

    A row is never its own neighbour. Null, zero and non-finite vectors take no part, nor
    do those whose length is not the usual one. Ids are expected to be unique; rows
    without an id are left out.
    """
    known = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    known = known.where(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("size", F.size("v"))
    sizes = known.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    size, count = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    known = known.where(F.col("size") == size)
    # Equal vectors make one pivot, so a few times as many rows are looked at.
    some = [r["v"] for r in known.orderBy(F.xxhash64("id"), "id").select("v").limit(4 * PIVOTS).collect()]
    pivots = np.array(list(dict.fromkeys(map(tuple, some)))[:PIVOTS], np.float64).reshape(-1, size or 1)
    shards, blocks = -(-count // SHARD_ROWS) or 1, -(-known.where("asks").count() // QUERY_BLOCK) or 1

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(stored) and len(asked):
            stored = stored.sort_by("id")
            ids, rows = stored["id"].to_numpy(), _matrix(stored["v"])
            # Of equal vectors only the smallest ids can be among the nearest k.
            _, same = np.unique(rows, axis=0, return_inverse=True)
            order = np.argsort(same.ravel(), kind="stable")
            place = np.arange(len(order)) - np.searchsorted(same.ravel()[order], same.ravel()[order])
            keep = np.sort(order[place <= k])
            ids, files = ids[keep], PivotFiles(rows[keep], pivots)
            for query_id, query in zip(asked["id"].to_numpy(), _matrix(asked["v"]), strict=True):
                found = files.candidates(query)
                found = found[ids[found] != query_id]
                far = np.sqrt(((files.vectors[found] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[found], far))[:k]
                for column, value in zip(out, (np.full(len(best), query_id), ids[found][best], far[best]), strict=True):
                    column.append(value)
        columns = [np.concatenate(c) if c else np.zeros(0) for c in out]
        return pa.table({"query_id": pa.array(columns[0]).cast(pa.int64()), "vec_id": pa.array(columns[1]).cast(pa.int64()), "score": pa.array(columns[2], pa.float64())})

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = known.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), all_of(blocks).alias("block"), "id", "v")
    asked = known.where("asks").select(all_of(shards).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "v")
    found = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
