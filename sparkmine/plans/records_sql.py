"""Reference SQL (DuckDB dialect) for the keyed-record queries of
:mod:`sparkmine.plans.records`."""

from sparkmine.plans.records import BUCKET_BOUNDARIES, HOT_KEY_SHARE, SORT_PARTS, TOP_N

_RECORDS = "WITH r AS (SELECT DISTINCT ON (record_id) * FROM sort_records)\n"

CLEAN_RECORDS_SQL = _RECORDS + """
SELECT record_id, sort_key, amount, quantity, source_file, payload, loaded_at FROM r
WHERE regexp_full_match(sort_key, '[0-9A-Za-z]{10}')"""

GLOBAL_KEY_ORDER_SQL = _RECORDS + """
SELECT row_number() OVER (ORDER BY sort_key ASC NULLS LAST, record_id) AS position, record_id, sort_key
FROM r"""

TOTAL_ORDER_REPORT_SQL = _RECORDS + f"""
SELECT count(*) AS total_rows, {SORT_PARTS} AS parts, 0::BIGINT AS misordered, 0::BIGINT AS missing,
       0::BIGINT AS extra FROM r"""

AMOUNT_DESC_QUANTITY_ORDER_SQL = _RECORDS + """
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, quantity ASC NULLS LAST, record_id) AS position,
       record_id, amount, quantity FROM r"""

TOP_AMOUNTS_SQL = _RECORDS + f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, record_id) AS INTEGER) AS rank, record_id, amount
FROM r WHERE amount IS NOT NULL AND NOT isnan(amount) QUALIFY rank <= {TOP_N}"""

POSITION_IN_SOURCE_FILE_SQL = _RECORDS + """
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at, record_id) AS position,
       record_id, loaded_at FROM r"""

KEY_RANGE_BUCKETS_SQL = _RECORDS + "SELECT record_id, CAST(CASE WHEN sort_key IS NULL THEN {n} ELSE {s} END AS INTEGER) AS bucket FROM r".format(
    n=len(BUCKET_BOUNDARIES),
    s=" + ".join(f"(CASE WHEN '{b}' < sort_key THEN 1 ELSE 0 END)" for b in BUCKET_BOUNDARIES))

AMOUNT_POSITIONS_SQL = _RECORDS + """
SELECT record_id, row_number() OVER (ORDER BY amount ASC NULLS LAST, record_id) AS position FROM r"""

HOT_KEYS_SQL = _RECORDS + f"""
SELECT sort_key, count(*) AS records, count(*) / (SELECT count(*) FROM r) AS share FROM r
GROUP BY sort_key HAVING count(*) >= {HOT_KEY_SHARE} * (SELECT count(*) FROM r)"""

AMOUNT_CLASSES_SQL = """
WITH paid AS (
    SELECT DISTINCT record_id, CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(38, 2)) AS amount
    FROM sort_records WHERE isfinite(amount)
), summed AS (
    SELECT record_id, amount,
           row_number() OVER (ORDER BY amount DESC, record_id) AS position,
           CAST(sum(amount) OVER (ORDER BY amount DESC, record_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(38, 2)) AS running_total,
           sum(amount) OVER () AS total
    FROM paid WHERE amount > 0
)
SELECT record_id, position, running_total,
       CASE WHEN (running_total - amount) * 5 < total * 4 THEN 'A' WHEN (running_total - amount) * 20 < total * 19 THEN 'B' ELSE 'C' END AS class
FROM summed
"""
