"""Reference SQL (DuckDB dialect) for the corpus queries.

Each constant states, over views named after the input tables, what the query of
the same name in :mod:`sparkmine.plans.text` returns. The test suite runs both and
compares the results.
"""

from sparkmine.plans.text import BOOLEAN_ALL_OF, BOOLEAN_NONE_OF, LOOKUP_TERMS, PHRASE, SEARCH_QUERY

# One row per distinct line, its tokens, and one row per token with its position.
_PREFIX = r"""
WITH lines AS (
  SELECT file_name, byte_offset, max(line) AS line, max(written_at) AS written_at
  FROM corpus_lines GROUP BY file_name, byte_offset),
toks AS (
  SELECT file_name, byte_offset, written_at,
         regexp_extract_all(lower(line), '[\p{L}\p{M}\p{N}]+', 0) AS t FROM lines),
tokens AS (
  SELECT file_name, byte_offset, written_at,
         CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS term FROM toks),
tf AS (SELECT term, file_name, count(*) AS tf FROM tokens GROUP BY term, file_name)
"""


def _terms(words) -> str:
    return ", ".join("'" + w.lower().replace("'", "''") + "'" for w in words)


TOKENIZE_CORPUS_SQL = _PREFIX + "SELECT file_name, byte_offset, pos, term FROM tokens"

TERM_FREQUENCY_PER_FILE_SQL = _PREFIX + "SELECT term, file_name, tf FROM tf"

WORD_COUNT_SQL = _PREFIX + "SELECT term, count(*) AS count FROM tokens GROUP BY term"

INVERTED_INDEX_SQL = _PREFIX + """
SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS total_tf,
       list({'file_name': file_name, 'tf': tf} ORDER BY file_name) AS postings
FROM tf GROUP BY term"""

KEYWORD_DEDUP_CORPUS_SQL = _PREFIX + "SELECT DISTINCT term FROM tokens"

DISTINCT_TRIMMED_LINES_SQL = _PREFIX + r"""
SELECT trim(line, ' ' || chr(9) || chr(13)) AS line, count(*) AS occurrences
FROM lines WHERE line IS NOT NULL AND trim(line, ' ' || chr(9) || chr(13)) <> ''
GROUP BY 1"""

CLEAN_CORPUS_LINES_SQL = """
SELECT file_name, byte_offset, max(line) AS line, max(written_at) AS written_at,
       min(ingested_at) AS first_ingested_at, count(*) AS copies
FROM corpus_lines WHERE line IS NOT NULL GROUP BY file_name, byte_offset"""

SORTED_INDEX_POSITIONS_SQL = _PREFIX + """
SELECT row_number() OVER (ORDER BY term) AS position, term, count(*) AS doc_freq,
       sum(tf)::BIGINT AS total_tf
FROM tf GROUP BY term"""

POSITIONAL_INDEX_SQL = _PREFIX + """,
starts AS (
  SELECT file_name, byte_offset,
         coalesce(sum(len(t)) OVER (PARTITION BY file_name ORDER BY byte_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM toks WHERE len(t) > 0)
SELECT term, k.file_name, list((s + pos)::BIGINT ORDER BY s + pos) AS positions
FROM tokens k JOIN starts USING (file_name, byte_offset) GROUP BY term, k.file_name"""

KEYWORDS_PER_LINE_SQL = _PREFIX + """
SELECT file_name, byte_offset,
       list_filter(coalesce(t, []), lambda x, i: list_position(coalesce(t, []), x) = i) AS terms
FROM toks"""

KEYWORDS_PER_FILE_SQL = _PREFIX + """,
firsts AS (SELECT file_name, term, min((byte_offset, pos)) AS f FROM tokens GROUP BY ALL),
per_file AS (SELECT file_name, list(term ORDER BY f) AS terms FROM firsts GROUP BY file_name)
SELECT f.file_name, coalesce(p.terms, []) AS terms
FROM (SELECT DISTINCT file_name FROM corpus_lines) f LEFT JOIN per_file p USING (file_name)"""

FILES_BY_KEYWORD_SET_SQL = _PREFIX + """,
sets AS (SELECT file_name, list_sort(list(DISTINCT term)) AS s FROM tokens GROUP BY file_name)
SELECT min(file_name) AS file_name FROM sets GROUP BY s
UNION ALL
SELECT DISTINCT file_name FROM corpus_lines WHERE file_name NOT IN (SELECT file_name FROM sets)"""

STOPWORD_FILTERED_INDEX_SQL = _PREFIX + """
SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS total_tf,
       list({'file_name': file_name, 'tf': tf} ORDER BY file_name) AS postings
FROM tf WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY term"""

TF_IDF_SQL = _PREFIX + """,
n AS (SELECT count(DISTINCT file_name) AS n FROM corpus_lines)
SELECT term, file_name, tf, ln(n / df) AS idf, tf * ln(n / df) AS tf_idf
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM tf), n"""

RANKED_SEARCH_SQL = f"""
WITH w AS ({TF_IDF_SQL}),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('{SEARCH_QUERY}'), '[\\p{{L}}\\p{{M}}\\p{{N}}]+', 0)) AS term),
s AS (SELECT file_name, sum(tf_idf) AS score FROM w JOIN q USING (term) GROUP BY file_name HAVING sum(tf_idf) > 0)
SELECT CAST(row_number() OVER (ORDER BY score DESC, file_name) AS INTEGER) AS rank, file_name, score
FROM s QUALIFY rank <= 10"""

SIMILAR_FILES_SQL = f"""
WITH w AS ({TF_IDF_SQL}),
u AS (SELECT term, file_name, tf_idf / sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY file_name)) AS u FROM w WHERE tf_idf > 0),
s AS (SELECT a.file_name, b.file_name AS similar_file, round(sum(a.u * b.u), 9) AS similarity
      FROM u a JOIN u b ON a.term = b.term AND a.file_name <> b.file_name GROUP BY ALL)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY similarity DESC, similar_file) AS INTEGER) AS rank,
       similar_file, similarity
FROM s WHERE similarity > 0 QUALIFY rank <= 5"""

LINE_POSITIONS_SQL = _PREFIX + """
SELECT file_name,
       CAST(coalesce(sum(strlen(coalesce(line, '')) + 1) OVER (PARTITION BY file_name ORDER BY byte_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset, coalesce(line, '') AS line
FROM lines"""

TOP_TERMS_PER_FILE_SQL = _PREFIX + """
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY tf DESC, term) AS INTEGER) AS rank,
       term, tf
FROM tf QUALIFY rank <= 10"""

DOC_FREQ_DISTRIBUTION_SQL = _PREFIX + """
SELECT doc_freq, count(*) AS terms FROM (SELECT term, count(*) AS doc_freq FROM tf GROUP BY term)
GROUP BY doc_freq"""

BOOLEAN_SEARCH_SQL = _PREFIX + f"""
SELECT file_name, sum(tf) FILTER (WHERE term IN ({_terms(BOOLEAN_ALL_OF)}))::BIGINT AS hits
FROM tf WHERE term IN ({_terms(BOOLEAN_ALL_OF + BOOLEAN_NONE_OF)})
GROUP BY file_name
HAVING count(DISTINCT term) FILTER (WHERE term IN ({_terms(BOOLEAN_ALL_OF)})) = {len(set(BOOLEAN_ALL_OF))}
   AND count(*) FILTER (WHERE term IN ({_terms(BOOLEAN_NONE_OF) or "NULL"})) = 0"""

PHRASE_MATCHES_SQL = _PREFIX + f""",
p AS (SELECT regexp_extract_all(lower('{PHRASE}'), '[\\p{{L}}\\p{{M}}\\p{{N}}]+', 0) AS w)
SELECT file_name, byte_offset, CAST(i AS INTEGER) AS pos
FROM toks, p, range(0, greatest(len(t) - len(w) + 1, 0)) r(i)
WHERE len(w) >= 1 AND t[i + 1:i + len(w)] = w"""

HAN_CHARACTER_INDEX_SQL = _PREFIX + r""",
h AS (SELECT term, file_name, count(*) AS tf FROM
      (SELECT file_name, unnest(regexp_extract_all(line, '\p{Han}', 0)) AS term FROM lines)
      GROUP BY ALL)
SELECT term, file_name, tf, count(*) OVER (PARTITION BY term) AS doc_freq FROM h"""

KEYWORD_FIRST_OCCURRENCE_SQL = _PREFIX + """
SELECT term, f.w AS first_written_at, f.f AS file_name, f.b AS byte_offset
FROM (SELECT term, min({'w': written_at, 'f': file_name, 'b': byte_offset}) AS f FROM tokens GROUP BY term)"""

DUPLICATE_FILES_SQL = _PREFIX + """,
content AS (SELECT file_name, list(line ORDER BY byte_offset) AS c FROM lines GROUP BY file_name),
g AS (SELECT c, min(file_name) AS canonical, count(*) AS n FROM content GROUP BY c)
SELECT file_name, canonical FROM content JOIN g ON content.c IS NOT DISTINCT FROM g.c WHERE n >= 2"""

FILE_STATS_SQL = _PREFIX + r"""
SELECT l.file_name, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line IS NOT NULL AND trim(line, ' ' || chr(9) || chr(13)) = '') AS blank_lines,
       sum(coalesce(strlen(line) + 1, 1))::BIGINT AS bytes,
       sum(coalesce(len(regexp_extract_all(lower(line), '[\p{L}\p{M}\p{N}]+', 0)), 0))::BIGINT AS tokens,
       coalesce(any_value(d.distinct_terms), 0) AS distinct_terms,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM lines l LEFT JOIN (SELECT file_name, count(DISTINCT term) AS distinct_terms FROM tokens GROUP BY ALL) d
  USING (file_name)
GROUP BY l.file_name"""

LATE_LINES_SQL = """
WITH a AS (SELECT file_name, byte_offset, max(written_at) AS w, min(ingested_at) AS f, count(*) AS c
           FROM corpus_lines GROUP BY ALL)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(f) - epoch_us(w) > 86400000000) AS late_lines,
       count(*) FILTER (WHERE c >= 2) AS redelivered_lines,
       max(floor((epoch_us(f) - epoch_us(w)) / 1000000))::BIGINT AS max_delay_seconds
FROM a GROUP BY file_name"""

ASSEMBLED_FILES_SQL = _PREFIX + """
SELECT file_name, count(*) AS lines, string_agg(coalesce(line, ''), chr(10) ORDER BY byte_offset) AS content
FROM lines GROUP BY file_name"""

TERM_LOOKUP_SQL = INVERTED_INDEX_SQL.replace(
    "FROM tf GROUP BY term", f"FROM tf WHERE term IN ({_terms(LOOKUP_TERMS)}) GROUP BY term")
