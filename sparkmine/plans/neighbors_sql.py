"""Reference SQL (DuckDB dialect) for the nearest-neighbour queries of
:mod:`sparkmine.plans.neighbors`, by brute force over all pairs."""

from sparkmine.plans.neighbors import CHOOSE_KS, K, RADIUS, SAMPLE_DIM

_VALID = f"""
WITH raw AS (SELECT DISTINCT ON (sample_id) * FROM labeled_points),
s AS (SELECT sample_id, features, lower(trim(label, ' ')) AS label, target FROM raw
      WHERE features IS NOT NULL AND len(features) = {SAMPLE_DIM}
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))),
q AS (SELECT query_id, features FROM query_points
      WHERE features IS NOT NULL AND len(features) = {SAMPLE_DIM}
      AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))),
lab AS (SELECT * FROM s WHERE label IS NOT NULL)
"""

_D = (f"list_reduce(list_transform(range(1, {SAMPLE_DIM + 1}), "
      "lambda i: (a.features[i] - b.features[i]) * (a.features[i] - b.features[i])), lambda x, y: x + y)")

_NEIGH = f""",
nb AS (SELECT a.query_id, b.sample_id, {_D} AS distance, b.label,
              row_number() OVER (PARTITION BY a.query_id ORDER BY {_D}, b.sample_id) AS rank
       FROM q a, lab b QUALIFY rank <= {K})
"""

_LOO = f""",
loo AS (SELECT a.sample_id AS query_id, b.label, a.label AS actual,
               row_number() OVER (PARTITION BY a.sample_id ORDER BY {_D}, b.sample_id) AS rank
        FROM lab a, lab b WHERE a.sample_id <> b.sample_id QUALIFY rank <= {max(CHOOSE_KS)})
"""


def _vote(src: str, rank_limit: str) -> str:
    return f"""(SELECT query_id, arg_min(label, (-votes, label)) AS prediction, max(votes) AS votes FROM
      (SELECT query_id, label, count(*) AS votes FROM {src} WHERE rank <= {rank_limit} GROUP BY ALL)
      GROUP BY query_id)"""


VALID_SAMPLES_SQL = _VALID + "SELECT sample_id, features, label, target FROM s"

NEIGHBORS_SQL = _VALID + _NEIGH + """
SELECT query_id, CAST(rank AS INTEGER) AS rank, sample_id, distance, label FROM nb"""

CLASSIFY_SQL = _VALID + _NEIGH + f"SELECT query_id, prediction, CAST(votes AS INTEGER) AS votes FROM {_vote('nb', str(K))}"

REGRESS_SQL = _VALID + f""",
t AS (SELECT * FROM s WHERE target IS NOT NULL AND isfinite(target)),
r AS (SELECT a.query_id, b.target,
             row_number() OVER (PARTITION BY a.query_id ORDER BY {_D}, b.sample_id) AS rank
      FROM q a, t b QUALIFY rank <= {K})
SELECT query_id, avg(target) AS prediction FROM r GROUP BY query_id"""

LOO_ACCURACY_SQL = _VALID + _LOO + f""",
p AS {_vote('loo', str(K))}
SELECT count(*) AS samples, count(*) FILTER (WHERE p.prediction = l.label) AS correct,
       count(*) FILTER (WHERE p.prediction = l.label) / count(*) AS accuracy
FROM lab l LEFT JOIN p ON p.query_id = l.sample_id"""

CONFUSION_SQL = _VALID + _LOO + f""",
p AS {_vote('loo', str(K))}
SELECT l.label AS actual, p.prediction AS predicted, count(*) AS samples
FROM lab l LEFT JOIN p ON p.query_id = l.sample_id GROUP BY ALL"""

CHOOSE_K_SQL = _VALID + _LOO + f""",
ks AS (SELECT unnest([{', '.join(str(k) for k in CHOOSE_KS)}]) AS k),
v AS (SELECT k, query_id, label, count(*) AS votes FROM loo, ks WHERE rank <= k GROUP BY ALL),
p AS (SELECT k, query_id, arg_min(label, (-votes, label)) AS prediction FROM v GROUP BY ALL),
c AS (SELECT k, count(*) AS correct FROM p JOIN lab ON lab.sample_id = p.query_id
      WHERE p.prediction = lab.label GROUP BY k)
SELECT CAST(ks.k AS INTEGER) AS k, coalesce(c.correct, 0) AS correct,
       coalesce(c.correct, 0) / (SELECT count(*) FROM lab) AS accuracy
FROM ks LEFT JOIN c USING (k)"""

RADIUS_SQL = _VALID + f"""
SELECT a.query_id, b.sample_id, sqrt({_D}) AS distance FROM q a, s b WHERE sqrt({_D}) <= {RADIUS}"""
