"""Reference SQL (DuckDB dialect) for the single-step clustering queries of
:mod:`sparkmine.plans.clustering`. Iterated k-means has no SQL statement here; it is
checked against a NumPy implementation in the tests."""

from sparkmine.plans.clustering import POINT_DIM, SEED_K

_VALID = f"""
WITH p AS (SELECT DISTINCT ON (point_id) * FROM points),
v AS (SELECT * FROM p WHERE features IS NOT NULL AND len(features) = {POINT_DIM}
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x))))
"""


def _sq(a: str, b: str) -> str:
    return (f"list_reduce(list_transform(range(1, {POINT_DIM + 1}), "
            f"lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i])), lambda x, y: x + y)")


def _dot(a: str, b: str) -> str:
    return (f"list_reduce(list_transform(range(1, {POINT_DIM + 1}), "
            f"lambda i: {a}[i] * {b}[i]), lambda x, y: x + y)")


VALID_POINTS_SQL = _VALID + "SELECT point_id, features, batch_name, recorded_at FROM v"

NEAREST_SEED_SQL = _VALID + f"""
SELECT point_id, center_id AS cluster_id, {_sq('v.features', 's.features')} AS distance
FROM v, seed_centers s
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, center_id) = 1"""

SEED_SELECTION_SQL = _VALID + f"""
SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS cluster_id, id AS point_id, f AS center
FROM (SELECT min(point_id) AS id, arg_min(features, point_id) AS f FROM v
      GROUP BY list_transform(features, lambda x: x + 0.0) ORDER BY id LIMIT {SEED_K})"""

ONE_UPDATE_SQL = _VALID + f""",
a AS (
  SELECT point_id, v.features, center_id AS cluster_id FROM v, seed_centers s
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {_sq('v.features', 's.features')}, center_id) = 1),
m AS (SELECT cluster_id, i, avg(x) AS x FROM
      (SELECT cluster_id, unnest(features) AS x, generate_subscripts(features, 1) AS i FROM a)
      GROUP BY cluster_id, i),
c AS (SELECT cluster_id, list(x ORDER BY i) AS center FROM m GROUP BY cluster_id),
n AS (SELECT cluster_id, count(*) AS size FROM a GROUP BY cluster_id)
SELECT s.center_id AS cluster_id, coalesce(n.size, 0) AS size, coalesce(c.center, s.features) AS center,
       sqrt({_sq('coalesce(c.center, s.features)', 's.features')}) AS moved
FROM seed_centers s LEFT JOIN c ON c.cluster_id = s.center_id LEFT JOIN n ON n.cluster_id = s.center_id"""

SEED_DISTANCES_SQL = _VALID + f"""
SELECT point_id, center_id, {_sq('v.features', 's.features')} AS sq_euclidean,
       sqrt({_sq('v.features', 's.features')}) AS euclidean,
       list_reduce(list_transform(range(1, {POINT_DIM + 1}), lambda i: abs(v.features[i] - s.features[i])),
                   lambda x, y: x + y) AS manhattan,
       CASE WHEN sqrt({_dot('v.features', 'v.features')}) = 0 OR sqrt({_dot('s.features', 's.features')}) = 0
            THEN NULL ELSE 1 - {_dot('v.features', 's.features')}
                 / (sqrt({_dot('v.features', 'v.features')}) * sqrt({_dot('s.features', 's.features')})) END
         AS cosine
FROM v, seed_centers s"""

STANDARDIZED_SQL = _VALID + """,
e AS (SELECT point_id, unnest(features) AS x, generate_subscripts(features, 1) AS i FROM v),
st AS (SELECT i, avg(x) AS m, stddev_pop(x) AS s FROM e GROUP BY i)
SELECT point_id, list(CASE WHEN s = 0 THEN 0.0 ELSE (x - m) / s END ORDER BY i) AS scaled
FROM e JOIN st USING (i) GROUP BY point_id"""

SHARED_VECTORS_SQL = _VALID + """,
k AS (SELECT point_id, list_transform(features, lambda x: x + 0.0) AS f FROM v)
SELECT point_id, min(point_id) OVER (PARTITION BY f) AS canonical_id FROM k
QUALIFY count(*) OVER (PARTITION BY f) >= 2"""

QUARANTINE_REASONS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (point_id) * FROM points),
r AS (SELECT CASE
    WHEN features IS NULL THEN 'null vector'
    WHEN len(features) <> {POINT_DIM} THEN 'expected {POINT_DIM} elements, got ' || len(features)
    WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null element'
    WHEN list_bool_or(list_transform(features, lambda x: isnan(x))) THEN 'NaN element'
    WHEN list_bool_or(list_transform(features, lambda x: isinf(x))) THEN 'infinite element'
  END AS reason FROM p)
SELECT reason, count(*) AS points FROM r WHERE reason IS NOT NULL GROUP BY reason"""
