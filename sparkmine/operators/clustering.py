"""K-means (Lloyd's algorithm) over DataFrames of points.

An update pass runs inside the tasks that hold the points: NumPy computes each
point's squared distance to every centre (k x d numbers shipped with the task),
picks the nearest with ties to the lowest id, and emits only per-cluster counts,
costs and coordinate sums. Spark combines those small rows, so a pass shuffles at
most (tasks x k) rows and returns k rows to the driver. Each pass builds a fresh
plan, so lineage does not grow with the iterations.

Several independent runs (for example one per k) advance together: every pass
reads each point once and serves all active runs.

Assigning points for output (:func:`kmeans_assign`) uses the same search, which skips
most of the centres where there are many.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.operators import center_search
from sparkmine.operators.center_search import CenterSearch

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(center_search)


@dataclass
class Centers:
    """An ordered centre set: ``ids[i]`` labels ``vectors[i]``."""
    ids: list[int]
    vectors: list[list[float]]

    @property
    def dim(self) -> int:
        return len(self.vectors[0])

    def subset(self, keep: Sequence[int]) -> "Centers":
        wanted = set(keep)
        pick = [i for i, cid in enumerate(self.ids) if cid in wanted]
        return Centers([self.ids[i] for i in pick], [self.vectors[i] for i in pick])

    def ordered(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids and vectors as arrays, in ascending id order."""
        order = np.argsort(self.ids, kind="stable")
        return np.array(self.ids, np.int32)[order], np.array(self.vectors, float)[order]

    def to_df(self, spark: SparkSession, sizes: Mapping[int, int] | None = None) -> DataFrame:
        rows = [(int(i), [float(x) for x in v], int(sizes.get(i, 0)) if sizes is not None else None)
                for i, v in zip(self.ids, self.vectors)]
        schema = T.StructType([T.StructField("cluster_id", T.IntegerType()),
                               T.StructField("center", T.ArrayType(T.DoubleType())),
                               T.StructField("size", T.LongType())])
        return spark.createDataFrame(rows, schema)


def load_centers(df: DataFrame, id_col: str, vector_col: str) -> Centers:
    """Read a table of centres. They are the model: the driver holds them and every task
    gets them, so there should be thousands rather than millions."""
    rows = sorted(df.select(id_col, vector_col).collect(), key=lambda r: r[0])
    if not rows:
        raise ValueError("no centres")
    return Centers([int(r[0]) for r in rows], [[float(x) for x in r[1]] for r in rows])


def kmeans_assign(points: DataFrame, centers: Centers, features: str = "features") -> DataFrame:
    """Add ``distance`` (squared Euclidean) and ``cluster_id`` of the nearest centre, ties to
    the lowest id. Vectors must be valid (see :func:`~sparkmine.operators.vectors.split_valid`)."""
    ids, vectors = centers.ordered()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = CenterSearch(vectors)
        for batch in batches:
            where, d2 = search.find(_matrix(batch, vectors.shape[1]))
            yield pa.StructArray.from_arrays([pa.array(d2), pa.array(ids[where])], ["distance", "cluster_id"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    nearest = F.arrow_udf(run, returnType="struct<distance: double, cluster_id: int>")
    return points.withColumn("_nearest", nearest(features)).select(
        *[c for c in points.columns if c not in ("distance", "cluster_id")], "_nearest.distance", "_nearest.cluster_id")


def kmeans_cost(assigned: DataFrame) -> DataFrame:
    """``cluster_id, size, sse`` for every non-empty cluster."""
    return assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"),
                                             F.sum("distance").alias("sse"))


@dataclass
class Step:
    """What one assignment pass found for one run."""
    sizes: dict[int, int]
    sums: dict[int, list[float]]
    sse: float


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _partial_sums(runs: dict[int, tuple[np.ndarray, np.ndarray]], dim: int, features: str):
    """Per-task k-means statistics over Arrow batches: only per-cluster counts, costs and
    coordinate sums leave the task."""
    schema = _stats_schema(dim)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = {key: CenterSearch(vectors) for key, (_, vectors) in runs.items()}
        acc = {key: (np.zeros(len(ids), np.int64), np.zeros(len(ids)), np.zeros((dim, len(ids))))
               for key, (ids, _) in runs.items()}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch.column(features), dim)
            for key, (n, sse, sums) in acc.items():
                j, d2 = search[key].find(x)
                n += np.bincount(j, minlength=len(n))
                sse += np.bincount(j, weights=d2, minlength=len(n))
                for i in range(dim):
                    sums[i] += np.bincount(j, weights=x[:, i], minlength=len(n))
        for key, (n, sse, sums) in acc.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), key, np.int32)), pa.array(runs[key][0][used]), pa.array(n[used]),
                 pa.array(sse[used]), *[pa.array(s[used]) for s in sums]], schema=schema)
    return run


def _stats_schema(dim: int) -> pa.Schema:
    return pa.schema([("run", pa.int32()), ("cluster_id", pa.int32()), ("n", pa.int64()),
                      ("sse", pa.float64())] + [(f"s{i}", pa.float64()) for i in range(dim)])


def assignment_stats(points: DataFrame, runs: Mapping[int, Centers], features: str = "features") -> dict[int, Step]:
    """Assign every point under every run and aggregate counts, sums and costs.

    Each task reduces its points to one row per (run, cluster) with NumPy inside
    ``mapInArrow``; Spark combines those rows, so at most (tasks x total centres)
    small rows are shuffled and total-centres rows reach the driver.
    """
    dim = next(iter(runs.values())).dim
    specs = {int(key): c.ordered() for key, c in runs.items()}
    ddl = "run int, cluster_id int, n long, sse double, " + ", ".join(f"s{i} double" for i in range(dim))
    partial = points.select(features).mapInArrow(_partial_sums(specs, dim, features), ddl)
    agg = partial.groupBy("run", "cluster_id").agg(
        F.sum("n").alias("n"), F.sum("sse").alias("sse"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dim)])
    out = {key: Step({}, {}, 0.0) for key in runs}
    for r in agg.collect():
        step = out[r["run"]]
        step.sizes[r["cluster_id"]] = r["n"]
        step.sums[r["cluster_id"]] = [r[f"s{i}"] for i in range(dim)]
        step.sse += r["sse"]
    return out


def update_centers(centers: Centers, step: Step) -> tuple[Centers, list[float]]:
    """New centres (mean of their points; an empty cluster keeps its centre) and how
    far each one moved."""
    new, moved = [], []
    for cid, old in zip(centers.ids, centers.vectors):
        n = step.sizes.get(cid, 0)
        v = [s / n for s in step.sums[cid]] if n else list(old)
        new.append(v)
        moved.append(math.sqrt(sum((a - b) * (a - b) for a, b in zip(v, old))))
    return Centers(list(centers.ids), new), moved


def kmeans_update(points: DataFrame, centers: Centers, features: str = "features") -> tuple[Centers, Step, list[float]]:
    """One Lloyd update: (new centres, the assignment statistics, distance each centre moved)."""
    step = assignment_stats(points, {0: centers}, features)[0]
    new, moved = update_centers(centers, step)
    return new, step, moved


@dataclass
class KMeansRun:
    centers: Centers
    iterations: int = 0
    converged: bool = False
    history: list[dict] = field(default_factory=list)
    stopped: bool = False


def kmeans_many(points: DataFrame, inits: Mapping[int, Centers], max_iter: int = 20,
                tol: float = 1e-4, features: str = "features",
                on_iteration=None, stop_after: int | None = None,
                start: Mapping[int, KMeansRun] | None = None) -> dict[int, KMeansRun]:
    """Run Lloyd's algorithm for every entry of ``inits`` in shared passes.

    A run stops when no centre moves more than ``tol`` (Euclidean) or after
    ``max_iter`` updates. ``on_iteration(key, run)`` is called after each update (for
    saving state). ``stop_after`` ends the call after that many passes, leaving runs
    unfinished, as an interrupted job would; ``start`` resumes from saved runs.
    """
    runs = dict(start) if start else {k: KMeansRun(c) for k, c in inits.items()}
    passes = 0
    while True:
        active = {k: r for k, r in runs.items() if not r.converged and r.iterations < max_iter}
        if not active:
            return runs
        if stop_after is not None and passes >= stop_after:
            for r in active.values():
                r.stopped = True
            return runs
        steps = assignment_stats(points, {k: r.centers for k, r in active.items()}, features)
        passes += 1
        for key, run in active.items():
            step = steps[key]
            new, moved = update_centers(run.centers, step)
            run.iterations += 1
            run.history.append({"iteration": run.iterations, "sse": step.sse,
                                "max_shift": max(moved),
                                "empty_clusters": sum(1 for c in run.centers.ids if not step.sizes.get(c))})
            run.centers = new
            run.converged = max(moved) <= tol
            run.stopped = False
            if on_iteration is not None:
                on_iteration(key, run)


def kmeans(points: DataFrame, init: Centers, max_iter: int = 20, tol: float = 1e-4,
           features: str = "features", **kwargs) -> KMeansRun:
    """Single k-means run; see :func:`kmeans_many`."""
    start = kwargs.pop("start", None)
    out = kmeans_many(points, {0: init}, max_iter, tol, features,
                      start={0: start} if start is not None else None, **kwargs)
    return out[0]


def kmeans_random_init(points: DataFrame, k: int, seeds: Sequence[int], id_col: str = "point_id",
                       features: str = "features") -> dict[int, tuple[list[int], Centers]]:
    """For each seed, ``k`` distinct vectors drawn at random, each equally likely: the ids
    that represent them, the lowest of each vector, and the centres.

    The draw takes the lowest hashes of seed and id, so it depends neither on row order nor
    on repeated rows. Fails if there are fewer than ``k`` distinct vectors.
    """
    reps = points.groupBy(F.transform(features, lambda x: x + F.lit(0.0)).alias("v")).agg(F.min(id_col).alias("id"))
    drawn = (reps.select("id", "v", F.explode(F.array(*map(F.lit, seeds))).alias("seed"))
             .withColumn("n", F.row_number().over(Window.partitionBy("seed").orderBy(F.xxhash64("seed", "id"), "id")))
             .where(F.col("n") <= k).orderBy("seed", "n").collect())
    if len(drawn) < k * len(seeds):
        raise ValueError(f"fewer than {k} distinct vectors")
    out = {}
    for i, seed in enumerate(sorted(seeds)):
        mine = drawn[i * k:(i + 1) * k]
        out[seed] = [r["id"] for r in mine], Centers(list(range(k)), [list(r["v"]) for r in mine])
    return out


def kmeans_init(points: DataFrame, k: int, id_col: str = "point_id", features: str = "features") -> DataFrame:
    """``cluster_id, <id_col>, center``: k distinct vectors with the lowest ids.

    Points are grouped by vector (-0.0 equal to 0.0), each distinct vector is
    represented by its lowest id, and the k lowest representatives are kept. Fails if
    there are fewer than k distinct vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    reps = (points.groupBy(F.transform(features, lambda x: x + F.lit(0.0)).alias("_v"))
            .agg(F.min_by(F.struct(F.col(id_col).alias("id"), F.col(features).alias("v")), F.col(id_col)).alias("r"))
            .select(F.col("r.id").alias(id_col), F.col("r.v").alias("center")))
    chosen = reps.orderBy(id_col).limit(k)
    numbered = chosen.select((F.row_number().over(Window.orderBy(id_col)) - 1).cast("int").alias("cluster_id"),
                             id_col, "center")
    return numbered.withColumn("center", F.when(F.count(F.lit(1)).over(Window.partitionBy()) >= k,
                                                F.col("center")).otherwise(F.raise_error(
        F.lit(f"fewer than {k} distinct vectors"))))
