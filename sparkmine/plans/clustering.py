"""Clustering jobs over ``points`` with starting centres from ``seed_centers``.

A point is one distinct ``point_id``; it is valid when its vector has exactly
``POINT_DIM`` finite, non-null elements. Invalid points are quarantined with a
reason and never clustered.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions import vectors as vx
from sparkmine.operators import clustering as km
from sparkmine.operators import ordering as od
from sparkmine.operators.vectors import distinct_rows, split_valid, standardize, standardize_values, standardizer, to_vectors
from sparkmine.plans.common import read_back, run_dir
from sparkmine.session import table_path
from sparkmine.sources import schemas
from sparkmine.sources.io import read_named, read_table, write_table

POINT_DIM = 8
MAX_ITER = 20
TOLERANCE = 1e-4
SCORE_CUTOFF = "2026-06-01T00:00:00Z"
SEED_K = 12
OUTLIER_SHARE = 0.01
COST_KS = range(2, 13)
RESUME_STOP_AFTER = 5
RESTART_SEEDS = (1, 2, 3, 4, 5)
SEGMENTS = 5
CUSTOMER_FEATURES = ("orders", "spent", "idle_days")

_STATE = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("sse", T.DoubleType()),
    T.StructField("max_shift", T.DoubleType()),
    T.StructField("empty_clusters", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
])


def distinct_points(df: DataFrame) -> DataFrame:
    """One row per point id: rows sharing an id are identical copies."""
    return distinct_rows(df)


def valid_points(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Valid points with ``point_id``, ``features`` and the ``extra`` columns; unused
    columns are pruned before deduplication, so the scan never reads them."""
    df = read_named(spark, data_dir, "points").select("point_id", "features", *extra)
    return distinct_points(split_valid(df, "features", POINT_DIM)[0])


def seed_centers(spark: SparkSession, data_dir: str) -> km.Centers:
    return km.load_centers(read_named(spark, data_dir, "seed_centers"), "center_id", "features")


def ingest_points(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str) -> str:
    """Job: keep one row per valid point; quarantine the others with a reason."""
    pts = distinct_points(read_table(spark, input_path, schema=schemas.POINTS))
    valid, bad = split_valid(pts, "features", POINT_DIM)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return write_table(valid, output_path, mode="overwrite")


# ---- saved iteration state -------------------------------------------------------

def save_state(spark: SparkSession, state_dir: str, run: km.KMeansRun) -> None:
    """Write the centres and progress of one finished iteration (k small rows)."""
    h = run.history[-1]
    rows = [(int(c), [float(x) for x in v], float(h["sse"]), float(h["max_shift"]),
             int(h["empty_clusters"]), bool(run.converged))
            for c, v in zip(run.centers.ids, run.centers.vectors)]
    (spark.createDataFrame(rows, _STATE).coalesce(1).write.mode("overwrite")
     .parquet(f"{state_dir.rstrip('/')}/iteration={run.iterations:04d}"))


def load_state(spark: SparkSession, state_dir: str) -> km.KMeansRun | None:
    """The run as of its last saved iteration, or None when nothing was saved."""
    try:
        saved = spark.read.parquet(state_dir)
    except AnalysisException:
        return None
    last = saved.agg(F.max("iteration")).first()[0]
    if last is None:
        return None
    rows = sorted(saved.filter(F.col("iteration") == last).collect(), key=lambda r: r["cluster_id"])
    hist = (saved.groupBy("iteration").agg(F.first("sse").alias("sse"), F.first("max_shift").alias("max_shift"),
                                          F.first("empty_clusters").alias("empty_clusters"))
            .orderBy("iteration").collect())
    run = km.KMeansRun(km.Centers([r["cluster_id"] for r in rows], [list(r["center"]) for r in rows]),
                       iterations=int(last), converged=bool(rows[0]["converged"]),
                       history=[r.asDict() for r in hist])
    return run


@dataclass
class ClusterOutput:
    points: str
    quarantine: str
    state: str
    centers: str
    assignments: str
    run: str
    finished: bool


def job_key(points: DataFrame, centers: DataFrame, max_iter: int, tol: float) -> str:
    """Names a k-means job by the content of its inputs and its parameters."""
    def content(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("h"))

    parts = [str(x) for df in (points, centers) for x in content(df).first()]
    return hashlib.sha256("|".join([*parts, str(max_iter), repr(tol)]).encode()).hexdigest()[:16]


def cluster_points(spark: SparkSession, points_path: str, centers_path: str, output_path: str,
                   max_iter: int = MAX_ITER, tol: float = TOLERANCE,
                   stop_after: int | None = None) -> ClusterOutput:
    """Job: validate points, run k-means from the centre table and write the results.

    Writes the clean points and quarantine, the centres after every iteration (under
    ``state``), the final centres with their sizes, one assignment per point and a
    one-row summary with the iteration count and whether the run converged. Saved
    iterations belong to one job, that is to the content of both inputs and the
    parameters: the same job resumes from its last iteration, any other starts afresh.
    With ``stop_after`` it stops after that many further iterations, unfinished.
    """
    base = output_path.rstrip("/")
    key = job_key(read_table(spark, points_path, schema=schemas.POINTS).select("point_id", "features"),
                  read_table(spark, centers_path, schema=schemas.SEED_CENTERS), max_iter, tol)
    out = ClusterOutput(f"{base}/points", f"{base}/quarantine", f"{base}/state/job={key}", f"{base}/centers",
                        f"{base}/assignments", f"{base}/run", False)
    resumed = load_state(spark, out.state)
    ingest_points(spark, points_path, out.points, out.quarantine)
    pts = spark.read.parquet(out.points).select("point_id", "features").persist()
    try:
        init = km.load_centers(read_table(spark, centers_path, schema=schemas.SEED_CENTERS),
                               "center_id", "features")
        run = km.kmeans(pts, init, max_iter, tol, on_iteration=lambda _k, r: save_state(spark, out.state, r),
                        stop_after=stop_after, start=resumed)
        if run.stopped:
            return out
        assigned = km.kmeans_assign(pts, run.centers).select("point_id", "cluster_id", "distance")
        assigned.write.mode("overwrite").parquet(out.assignments)
    finally:
        pts.unpersist()
    sizes = {r["cluster_id"]: r["size"] for r in
             km.kmeans_cost(spark.read.parquet(out.assignments)).collect()}
    run.centers.to_df(spark, sizes).write.mode("overwrite").parquet(out.centers)
    spark.createDataFrame([(run.iterations, run.converged)], "iterations int, converged boolean") \
        .write.mode("overwrite").parquet(out.run)
    out.finished = True
    return out


def _cluster(spark: SparkSession, data_dir: str, **kw) -> ClusterOutput:
    out = run_dir(spark, "kmeans")
    return cluster_points(spark, table_path(data_dir, "points"), table_path(data_dir, "seed_centers"), out, **kw)


# ---- named queries -------------------------------------------------------------

def points_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "points-clean")
    return read_back(spark, ingest_points(spark, table_path(data_dir, "points"), f"{out}/points",
                                          f"{out}/quarantine"))


def kmeans_cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_back(spark, _cluster(spark, data_dir).assignments)


def kmeans_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after a few saved iterations, start it again on the same folder and
    return the assignments of the resumed run."""
    out = run_dir(spark, "kmeans-resume")
    pts, ctr = table_path(data_dir, "points"), table_path(data_dir, "seed_centers")
    first = cluster_points(spark, pts, ctr, out, stop_after=RESUME_STOP_AFTER)
    done = first if first.finished else cluster_points(spark, pts, ctr, out)
    return read_back(spark, done.assignments)


def kmeans_seed_selection(spark: SparkSession, data_dir: str, k: int = SEED_K) -> DataFrame:
    return km.kmeans_init(valid_points(spark, data_dir), k)


def kmeans_assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return km.kmeans_assign(valid_points(spark, data_dir), seed_centers(spark, data_dir)).select(
        "point_id", "cluster_id", "distance")


def kmeans_update_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update from the seed centres: size, new centre and distance moved."""
    seeds = seed_centers(spark, data_dir)
    new, step, moved = km.kmeans_update(valid_points(spark, data_dir).select("features"), seeds)
    rows = [(int(c), [float(x) for x in v], int(step.sizes.get(c, 0)), float(m))
            for c, v, m in zip(new.ids, new.vectors, moved)]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>, size bigint, moved double") \
        .select("cluster_id", "size", "center", "moved")


def kmeans_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return km.kmeans_cost(read_back(spark, _cluster(spark, data_dir).assignments))


def kmeans_convergence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _cluster(spark, data_dir)
    hist = spark.read.parquet(out.state).groupBy("iteration").agg(
        F.first("sse").alias("sse"), F.first("max_shift").alias("max_shift"),
        F.first("empty_clusters").alias("empty_clusters"))
    return hist.select(F.col("iteration").cast("int"), "sse", "max_shift", "empty_clusters")


def point_center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every valid point to every seed centre under four metrics.

    The centres are inlined as a literal array and exploded per point, so no join
    is planned.
    """
    seeds = seed_centers(spark, data_dir)
    centers = F.array(*[F.struct(F.lit(int(c)).cast("int").alias("center_id"),
                                 F.array(*[F.lit(float(x)) for x in v]).alias("c"))
                        for c, v in zip(seeds.ids, seeds.vectors)])
    pairs = valid_points(spark, data_dir).select("point_id", "features", F.explode(centers).alias("s"))
    pairs = pairs.select("point_id", "features", F.col("s.center_id").alias("center_id"),
                         F.col("s.c").alias("center"))
    d = seeds.dim
    return pairs.select("point_id", "center_id",
                        vx.sq_euclidean("features", "center", d).alias("sq_euclidean"),
                        F.sqrt(vx.sq_euclidean("features", "center", d)).alias("euclidean"),
                        vx.manhattan("features", "center", d).alias("manhattan"),
                        vx.cosine_distance("features", "center", d).alias("cosine"))


def kmeans_score_new_points(spark: SparkSession, data_dir: str, cutoff: str = SCORE_CUTOFF) -> DataFrame:
    """Train on points recorded before ``cutoff``; assign the later ones.

    Writes the trained centres and the scores, and returns the scores.
    """
    out = run_dir(spark, "kmeans-score")
    pts = valid_points(spark, data_dir, "recorded_at")
    before = F.col("recorded_at") < F.lit(cutoff).cast("timestamp")
    train = pts.filter(before).select("features").persist()
    try:
        run = km.kmeans(train, seed_centers(spark, data_dir), MAX_ITER, TOLERANCE)
    finally:
        train.unpersist()
    run.centers.to_df(spark).write.mode("overwrite").parquet(f"{out}/centers")
    scores = km.kmeans_assign(pts.filter(~before), run.centers).select("point_id", "cluster_id", "distance")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return read_back(spark, f"{out}/scores")


def kmeans_outliers(spark: SparkSession, data_dir: str, share: float = OUTLIER_SHARE) -> DataFrame:
    """The ``share`` of points farthest from their own centre.

    An approximate quantile first bounds the candidates to a little more than
    ``share`` of the points; only those are ranked exactly. If the bound lets through
    too few, all points are ranked.
    """
    assigned = read_back(spark, _cluster(spark, data_dir).assignments)
    n = assigned.count()
    m = math.ceil(share * n)
    if m == 0:
        return assigned.limit(0).select(F.lit(0).cast("long").alias("rank"), "point_id", "cluster_id", "distance")
    q = min(1.0, max(0.0, 1.0 - 2.0 * share))
    cut = assigned.agg(F.percentile_approx("distance", q, 10_000)).first()[0]
    cands = assigned.filter(F.col("distance") >= cut)
    if cands.count() < m:
        cands = assigned
    ranked = od.global_rank(cands, [F.col("distance").desc(), F.col("point_id").asc()], position="rank")
    return ranked.filter(F.col("rank") <= m).select("rank", "point_id", "cluster_id", "distance")


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, ks=COST_KS) -> DataFrame:
    """Final cost for every k, all runs sharing each pass over the points."""
    seeds = seed_centers(spark, data_dir)
    pts = valid_points(spark, data_dir).select("features").persist()
    try:
        runs = km.kmeans_many(pts, {k: seeds.subset(list(range(k))) for k in ks}, MAX_ITER, TOLERANCE)
        final = km.assignment_stats(pts, {k: r.centers for k, r in runs.items()})
    finally:
        pts.unpersist()
    rows = [(int(k), int(r.iterations), bool(r.converged), float(final[k].sse)) for k, r in runs.items()]
    return spark.createDataFrame(rows, "k int, iterations int, converged boolean, total_sse double")


def feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = valid_points(spark, data_dir)
    means, stds = standardizer(pts, "features", POINT_DIM)
    return pts.select("point_id", standardize("features", means, stds).alias("scaled"))


def kmeans_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means on standardized points, starting from equally transformed seeds."""
    pts = valid_points(spark, data_dir)
    means, stds = standardizer(pts, "features", POINT_DIM)
    scaled = pts.select("point_id", standardize("features", means, stds).alias("features")).persist()
    seeds = seed_centers(spark, data_dir)
    init = km.Centers(seeds.ids, [standardize_values(v, means, stds) for v in seeds.vectors])
    try:
        run = km.kmeans(scaled.select("features"), init, MAX_ITER, TOLERANCE)
        out = run_dir(spark, "kmeans-scaled")
        km.kmeans_assign(scaled, run.centers).select("point_id", "cluster_id", "distance") \
            .write.mode("overwrite").parquet(out)
    finally:
        scaled.unpersist()
    return read_back(spark, out)


def kmeans_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every final cluster: size, centre, mean and largest Euclidean distance of its
    points, and its most common upload batch."""
    res = _cluster(spark, data_dir)
    assigned = read_back(spark, res.assignments).join(
        read_back(spark, res.points).select("point_id", "batch_name"), "point_id")
    stats = assigned.groupBy("cluster_id").agg(
        F.avg(F.sqrt("distance")).alias("mean_distance"), F.max(F.sqrt("distance")).alias("radius"))
    batches = (assigned.groupBy("cluster_id", "batch_name").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("cluster_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "batch_name")).alias("b"))
               .select("cluster_id", F.col("b.batch_name").alias("top_batch")))
    centers = read_back(spark, res.centers)
    return (centers.join(stats, "cluster_id", "left").join(batches, "cluster_id", "left")
            .select("cluster_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "center",
                    "mean_distance", "radius", "top_batch"))


def duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points whose vector is shared with another id, with the lowest such id.

    Vectors are grouped with partial aggregation; the small table of shared vectors
    is joined back.
    """
    pts = valid_points(spark, data_dir).select("point_id", vx.canonical_vector("features").alias("v"))
    shared = (pts.groupBy("v").agg(F.min("point_id").alias("canonical_id"), F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= 2).select("v", "canonical_id"))
    return pts.join(shared, "v").select("point_id", "canonical_id")


def points_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why points were set aside: one row per reason with its number of points."""
    out = run_dir(spark, "points-clean")
    ingest_points(spark, table_path(data_dir, "points"), f"{out}/points", f"{out}/quarantine")
    return read_back(spark, f"{out}/quarantine").groupBy("reason").agg(F.count(F.lit(1)).alias("points"))


def restart_clustering(points: DataFrame, output_path: str, k: int = SEED_K, seeds: Sequence[int] = RESTART_SEEDS) -> DataFrame:
    """Job: run k-means from several random sets of starting centres, all runs sharing each
    pass, and write ``centers`` and ``assignments`` of the one with the lowest cost.

    Returns one row per seed. Costs within 1e-9 of each other are equal; then the lowest
    seed is the best.
    """
    spark, points = points.sparkSession, points.select("point_id", "features").persist()
    try:
        starts = km.kmeans_random_init(points, k, seeds)
        runs = km.kmeans_many(points, {seed: centers for seed, (_, centers) in starts.items()}, MAX_ITER, TOLERANCE)
        final = km.assignment_stats(points, {seed: run.centers for seed, run in runs.items()})
        least = min(step.sse for step in final.values())
        best = min(seed for seed, step in final.items() if step.sse <= least * (1 + 1e-9))
        km.kmeans_assign(points, runs[best].centers).select("point_id", "cluster_id", "distance").write.parquet(f"{output_path}/assignments")
        runs[best].centers.to_df(spark, final[best].sizes).write.parquet(f"{output_path}/centers")
    finally:
        points.unpersist()
    rows = [(seed, starts[seed][0], run.iterations, run.converged, float(final[seed].sse), seed == best) for seed, run in sorted(runs.items())]
    return spark.createDataFrame(rows, "seed int, start_ids array<bigint>, iterations int, converged boolean, total_sse double, best boolean")


def kmeans_random_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    return restart_clustering(valid_points(spark, data_dir), run_dir(spark, "kmeans-restarts"))


def segment_customers(orders: DataFrame, output_path: str, k: int = SEGMENTS) -> None:
    """Job: group customers by how often, how much and how recently they bought.

    Each customer with a usable order (known customer and date, finite price) becomes one
    vector: number of orders, money spent, and days since the last order, counted back from
    the latest order of all. K-means runs on the standardized vectors and starts from the
    ``k`` different ones of the lowest customer keys. Writes ``customers`` and ``centers``,
    both in original units.
    """
    spark = orders.sparkSession
    usable = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & vx.is_finite(F.col("o_totalprice")))
    per_customer = usable.groupBy("o_custkey").agg(
        F.count("*").alias("orders"), F.round(F.sum("o_totalprice"), 2).alias("spent"), F.max("o_orderdate").alias("last_order"))
    latest = usable.agg(F.max("o_orderdate")).scalar()
    buyers = to_vectors(per_customer.withColumn("idle_days", F.datediff(latest, "last_order")).drop("last_order"),
                        CUSTOMER_FEATURES, len(CUSTOMER_FEATURES), out="raw")
    buyers.write.parquet(f"{output_path}/vectors")
    buyers = spark.read.parquet(f"{output_path}/vectors")
    starts = km.load_centers(km.kmeans_init(buyers, k, "o_custkey", "raw"), "cluster_id", "center")
    means, stds = standardizer(buyers, "raw", len(CUSTOMER_FEATURES))
    scaled = buyers.withColumn("features", standardize("raw", means, stds)).drop("raw").persist()
    try:
        init = km.Centers(starts.ids, [standardize_values(v, means, stds) for v in starts.vectors])
        run = km.kmeans(scaled.select("features"), init, MAX_ITER, TOLERANCE)
        (km.kmeans_assign(scaled, run.centers).withColumnRenamed("cluster_id", "segment").drop("features")
         .write.parquet(f"{output_path}/customers"))
    finally:
        scaled.unpersist()
    sizes = {r["segment"]: r["count"] for r in spark.read.parquet(f"{output_path}/customers").groupBy("segment").count().collect()}
    rows = [(i, sizes.get(i, 0), *[x * s + m for x, m, s in zip(v, means, stds)]) for i, v in zip(run.centers.ids, run.centers.vectors)]
    spark.createDataFrame(rows, "segment int, size bigint, orders double, spent double, idle_days double").write.parquet(f"{output_path}/centers")


def kmeans_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in five segments by their orders."""
    out = run_dir(spark, "customer-segments")
    segment_customers(read_named(spark, data_dir, "orders"), out)
    return read_back(spark, f"{out}/customers").select("o_custkey", *CUSTOMER_FEATURES, "segment", "distance")
