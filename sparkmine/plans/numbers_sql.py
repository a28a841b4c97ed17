"""Reference SQL (DuckDB dialect) for the number-file queries of
:mod:`sparkmine.plans.numbers`."""

from sparkmine.plans.numbers import PERCENTILES

_VALID = r"""
WITH t AS (SELECT file_name, line_no, trim(raw, ' ' || chr(9) || chr(13)) AS s FROM number_lines),
v AS (SELECT file_name, line_no, TRY_CAST(s AS BIGINT) AS value FROM t
      WHERE regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL)
"""

PARSED_NUMBERS_SQL = _VALID + "SELECT file_name, line_no, value FROM v"

DENSE_RANKED_VALUES_SQL = _VALID + """
SELECT dense_rank() OVER (ORDER BY value) AS rank, value, count(*) AS occurrences FROM v GROUP BY value"""

EXACT_PERCENTILES_SQL = _VALID + """,
s AS (SELECT value, row_number() OVER (ORDER BY value) AS r FROM v),
p AS (SELECT unnest([{ps}]) AS p)
SELECT p.p::DOUBLE AS p, s.value FROM p JOIN s
  ON s.r = greatest(1, ceil(p.p::DECIMAL(10,4) * (SELECT count(*) FROM v)))""".format(
    ps=", ".join(f"'{p}'" for p in PERCENTILES))

VALUE_RANKS_SQL = _VALID + "SELECT row_number() OVER (ORDER BY value) AS rank, value FROM v"

VALUE_RANKS_PER_FILE_SQL = _VALID + """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY value) AS rank, value FROM v"""
