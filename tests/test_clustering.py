"""K-means: fixed cases, reference SQL for single steps and NumPy for whole runs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators import clustering as km
from sparkmine.plans import clustering as q
from sparkmine.plans import clustering_sql as sql
from tests.oracle import assert_same

POINTS = [(1, [0.0, 0.0]), (2, [0.0, 2.0]), (3, [2.0, 0.0]), (4, [2.0, 2.0]),
          (5, [10.0, 10.0]), (6, [10.0, 12.0]), (7, [12.0, 10.0]), (8, [12.0, 12.0])]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(POINTS, "point_id long, features array<double>")


def seeds_of(spark, df, k):
    return km.load_centers(km.kmeans_init(df, k), "cluster_id", "center")


def test_default_seeds_one_iteration(spark, small):
    run = km.kmeans(small, seeds_of(spark, small, 2), max_iter=1)
    assert run.iterations == 1
    np.testing.assert_allclose(run.centers.vectors, [[1, 0], [7.666666666666667, 8]])


def test_converges(spark, small):
    run = km.kmeans(small, seeds_of(spark, small, 2))
    assert run.converged and run.iterations == 3
    np.testing.assert_allclose(run.centers.vectors, [[1, 1], [11, 11]])
    assigned = km.kmeans_assign(small, run.centers)
    got = {r.point_id: r.cluster_id for r in assigned.collect()}
    assert [got[i] for i in range(1, 9)] == [0, 0, 0, 0, 1, 1, 1, 1]
    assert km.kmeans_cost(assigned).agg(F.sum("sse")).first()[0] == pytest.approx(16.0)


def test_empty_cluster_keeps_centre(spark, small):
    init = km.Centers([0, 1, 2], [[1.0, 1.0], [11.0, 11.0], [100.0, 100.0]])
    run = km.kmeans(small, init)
    assert run.iterations == 1 and run.converged
    assert run.centers.vectors[2] == [100.0, 100.0]
    assert run.history[0]["empty_clusters"] == 1


def test_distance_tie_goes_to_lowest_id(spark):
    df = spark.createDataFrame([(1, [6.0, 6.0])], "point_id long, features array<double>")
    r = km.kmeans_assign(df, km.Centers([0, 1], [[1.0, 1.0], [11.0, 11.0]])).first()
    assert (r.cluster_id, r.distance) == (0, 50.0)
    r = km.kmeans_assign(df, km.Centers([1, 0], [[11.0, 11.0], [1.0, 1.0]])).first()
    assert r.cluster_id == 0


@pytest.mark.parametrize("k", [0, 9])
def test_seed_count_errors(spark, small, k):
    with pytest.raises(Exception):
        km.kmeans_init(small, k).collect()


def numpy_kmeans(x, centers, max_iter=20, tol=1e-4):
    c = np.array(centers, dtype=float)
    it, converged, history = 0, False, []
    while it < max_iter:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            if (a == j).any():
                new[j] = x[a == j].mean(axis=0)
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        history.append((d.min(axis=1).sum(), shift))
        c, it = new, it + 1
        if shift <= tol:
            converged = True
            break
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return c, d.argmin(axis=1), d.min(axis=1), it, converged, history


def points_and_seeds(spark, data_dir):
    pts = q.valid_points(spark, data_dir).select("point_id", "features").toPandas().sort_values("point_id")
    seeds = q.seed_centers(spark, data_dir)
    return pts, np.stack(pts.features.to_numpy()), seeds


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_run_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pts, x, seeds = points_and_seeds(spark, data_dir)
    c, a, d, it, conv, hist = numpy_kmeans(x, seeds.vectors)
    got = q.kmeans_cluster_points(spark, data_dir).toPandas().sort_values("point_id")
    assert list(got.point_id) == list(pts.point_id)
    assert (got.cluster_id.to_numpy() == a).all()
    np.testing.assert_allclose(got.distance.to_numpy(), d, rtol=1e-9, atol=1e-9)
    h = q.kmeans_convergence_history(spark, data_dir).toPandas().sort_values("iteration")
    assert list(h.iteration) == list(range(1, it + 1))
    np.testing.assert_allclose(h.sse.to_numpy(), [s for s, _ in hist], rtol=1e-9)
    assert (np.diff(h.sse.to_numpy()) <= 1e-9).all()


def test_resume_equals_uninterrupted(spark, sf001):
    a = q.kmeans_cluster_points(spark, sf001).toPandas().sort_values("point_id").reset_index(drop=True)
    b = q.kmeans_resume_after_stop(spark, sf001).toPandas().sort_values("point_id").reset_index(drop=True)
    assert (a.cluster_id == b.cluster_id).all()
    np.testing.assert_allclose(a.distance, b.distance, rtol=1e-12)


def test_resume_continues_from_saved_iteration(spark, sf001, tmp_path):
    from sparkmine.session import table_path
    pts, ctr = table_path(sf001, "points"), table_path(sf001, "seed_centers")
    out = str(tmp_path / "run")
    first = q.cluster_points(spark, pts, ctr, out, tol=-1.0, max_iter=4, stop_after=2)
    assert not first.finished
    assert q.load_state(spark, first.state).iterations == 2
    done = q.cluster_points(spark, pts, ctr, out, tol=-1.0, max_iter=4)
    assert done.finished
    assert spark.read.parquet(done.run).first().iterations == 4


def test_cost_by_k_matches_numpy(spark, sf001):
    pts, x, seeds = points_and_seeds(spark, sf001)
    got = {r.k: r for r in q.kmeans_cost_by_k(spark, sf001, ks=[2, 5, 12]).collect()}
    for k in [2, 5, 12]:
        c, a, d, it, conv, _ = numpy_kmeans(x, seeds.vectors[:k])
        assert got[k].iterations == it and got[k].converged == conv
        assert got[k].total_sse == pytest.approx(d.sum(), rel=1e-9)


def test_outliers_are_the_farthest_share(spark, sf001):
    assigned = q.kmeans_cluster_points(spark, sf001).toPandas()
    want = assigned.sort_values(["distance", "point_id"], ascending=[False, True]).head(
        math.ceil(0.01 * len(assigned)))
    got = q.kmeans_outliers(spark, sf001).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(got.point_id) == list(want.point_id)


def test_profile_sizes_and_spread(spark, sf001):
    prof = q.kmeans_cluster_profile(spark, sf001).toPandas()
    assigned = q.kmeans_cluster_points(spark, sf001).toPandas()
    assert len(prof) == 12 and prof["size"].sum() == len(assigned)
    for r in prof.itertuples():
        mine = assigned[assigned.cluster_id == r.cluster_id]
        if len(mine):
            assert r.radius == pytest.approx(np.sqrt(mine.distance).max())
            assert r.mean_distance == pytest.approx(np.sqrt(mine.distance).mean())


def test_standardized_law(spark, sf001):
    s = np.stack(q.feature_standardize(spark, sf001).toPandas().scaled.to_numpy())
    np.testing.assert_allclose(s.mean(axis=0), 0, atol=1e-9)
    np.testing.assert_allclose(s.var(axis=0), 1, rtol=1e-9)


def test_scaled_kmeans_matches_numpy(spark, sf001):
    pts, x, seeds = points_and_seeds(spark, sf001)
    m, s = x.mean(axis=0), x.std(axis=0)
    c, a, d, *_ = numpy_kmeans((x - m) / s, (np.array(seeds.vectors) - m) / s)
    got = q.kmeans_scaled_features(spark, sf001).toPandas().sort_values("point_id")
    assert (got.cluster_id.to_numpy() == a).all()
    np.testing.assert_allclose(got.distance.to_numpy(), d, rtol=1e-7, atol=1e-9)


CASES = [
    (q.points_ingest, sql.VALID_POINTS_SQL),
    (q.kmeans_assign_points, sql.NEAREST_SEED_SQL),
    (q.kmeans_seed_selection, sql.SEED_SELECTION_SQL),
    (q.kmeans_update_step, sql.ONE_UPDATE_SQL),
    (q.point_center_distances, sql.SEED_DISTANCES_SQL),
    (q.feature_standardize, sql.STANDARDIZED_SQL),
    (q.duplicate_points, sql.SHARED_VECTORS_SQL),
    (q.points_quarantine_report, sql.QUARANTINE_REASONS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, reference)


def test_random_restarts_keep_their_laws(spark, sf001, tmp_path):
    points = q.valid_points(spark, sf001)
    rows = {r.seed: r for r in q.restart_clustering(points, str(tmp_path / "a")).collect()}
    again = {r.seed: r for r in q.restart_clustering(points.repartition(5).orderBy("features"), str(tmp_path / "b"), seeds=(2, 5)).collect()}
    vectors = {r.point_id: tuple(r.features) for r in points.collect()}
    lowest = {}
    for i, v in vectors.items():
        lowest[v] = min(i, lowest.get(v, i))
    for row in rows.values():
        assert len(row.start_ids) == len({vectors[i] for i in row.start_ids}) == 12
        assert all(lowest[vectors[i]] == i for i in row.start_ids)
        run = km.kmeans(points.select("features"), km.Centers(list(range(12)), [list(vectors[i]) for i in row.start_ids]), 20, 1e-4)
        assert (run.iterations, run.converged) == (row.iterations, row.converged)
    assert len({tuple(r.start_ids) for r in rows.values()}) == 5
    assert all(again[s].start_ids == rows[s].start_ids and again[s].total_sse == pytest.approx(rows[s].total_sse) for s in again)
    best = [r for r in rows.values() if r.best]
    assert len(best) == 1 and best[0].total_sse == min(r.total_sse for r in rows.values())
    written = spark.read.parquet(str(tmp_path / "a" / "assignments"))
    assert written.agg({"distance": "sum"}).first()[0] == pytest.approx(best[0].total_sse)
    with pytest.raises(ValueError):
        km.kmeans_random_init(points.limit(5), 12, [1])


@pytest.mark.parametrize("k", [1, 64, 65, 5000])
def test_many_centres_match_brute_force(spark, k):
    rng = np.random.default_rng(k)
    c = rng.integers(0, 12, (k, 3)).astype(float)  # many equal centres and equal distances
    x = np.vstack([rng.integers(0, 12, (400, 3)) + 0.5, rng.normal(0, 100, (300, 3)), c[:200]])
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "point_id long, features array<double>")
    ids = rng.permutation(k * 2)[:k]
    got = km.kmeans_assign(df, km.Centers(ids.tolist(), c.tolist())).orderBy("point_id").toPandas()
    d = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
    order = np.argsort(ids)
    assert (got.cluster_id.to_numpy() == ids[order][d[:, order].argmin(axis=1)]).all()
    np.testing.assert_array_equal(got.distance.to_numpy(), d.min(axis=1))
    step = km.assignment_stats(df, {0: km.Centers(ids.tolist(), c.tolist())})[0]
    assert step.sizes == got.cluster_id.value_counts().to_dict()


def test_customer_segments_match_numpy(spark, sf001, tmp_path):
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    odd = orders.limit(3).withColumns({"o_totalprice": F.lit(float("nan")), "o_custkey": F.lit(-1).cast("long")})
    q.segment_customers(orders.unionByName(odd), str(tmp_path / "out"))
    got = spark.read.parquet(str(tmp_path / "out" / "customers")).toPandas().sort_values("o_custkey")
    o = orders.toPandas().dropna(subset=["o_custkey", "o_orderdate", "o_totalprice"])
    g = o.groupby("o_custkey").agg(orders=("o_orderkey", "size"), spent=("o_totalprice", "sum"), last=("o_orderdate", "max"))
    idle = (o.o_orderdate.max().normalize() - g["last"].dt.normalize()).dt.days
    x = np.column_stack([g.orders, g.spent.round(2), idle]).astype(float)
    assert list(got.o_custkey) == list(g.index)
    np.testing.assert_allclose(got[["orders", "spent", "idle_days"]].to_numpy(), x)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    first = sorted(np.unique(x, axis=0, return_index=True)[1])[:5]
    _, segment, distance, *_ = numpy_kmeans(z, z[first])
    assert (got.segment.to_numpy() == segment).all()
    np.testing.assert_allclose(got.distance, distance, rtol=1e-6, atol=1e-9)
    centers = spark.read.parquet(str(tmp_path / "out" / "centers")).toPandas().set_index("segment")
    assert centers["size"].sum() == len(g)
    np.testing.assert_allclose(centers.spent[0], x[segment == 0, 1].mean(), rtol=1e-3)
    with pytest.raises(Exception, match="fewer than 5"):
        q.segment_customers(orders.where("o_custkey = 1 or o_custkey = 2"), str(tmp_path / "few"))


def test_cost_and_scores_follow_the_trained_centres(spark, sf001):
    pts, x, seeds = points_and_seeds(spark, sf001)
    _, a, d, *_ = numpy_kmeans(x, seeds.vectors)
    cost = {r.cluster_id: (r["size"], r.sse) for r in q.kmeans_cluster_cost(spark, sf001).collect()}
    assert cost == {c: ((a == c).sum(), pytest.approx(d[a == c].sum())) for c in set(a.tolist())}
    rows = q.valid_points(spark, sf001, "recorded_at").withColumn("new", F.col("recorded_at") >= F.lit(q.SCORE_CUTOFF).cast("timestamp")).toPandas().sort_values("point_id")
    x = np.stack(rows.features.to_numpy())
    c, *_ = numpy_kmeans(x[~rows.new], seeds.vectors)
    got = q.kmeans_score_new_points(spark, sf001).toPandas().sort_values("point_id")
    assert list(got.point_id) == list(rows.point_id[rows.new])
    assert (got.cluster_id.to_numpy() == ((x[rows.new][:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
