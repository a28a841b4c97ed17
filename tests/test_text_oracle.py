"""Corpus queries against their reference SQL, on a regular and an irregular corpus."""

import pytest

from sparkmine.plans import text as q
from sparkmine.plans import text_sql as sql
from tests.oracle import assert_same

CASES = [
    (q.tokenize_corpus, sql.TOKENIZE_CORPUS_SQL),
    (q.term_frequency_per_file, sql.TERM_FREQUENCY_PER_FILE_SQL),
    (q.word_count, sql.WORD_COUNT_SQL),
    (q.inverted_index_build, sql.INVERTED_INDEX_SQL),
    (q.keyword_dedup_corpus, sql.KEYWORD_DEDUP_CORPUS_SQL),
    (q.dedup_data_lines, sql.DISTINCT_TRIMMED_LINES_SQL),
    (q.corpus_lines_ingest, sql.CLEAN_CORPUS_LINES_SQL),
    (q.sorted_index_export, sql.SORTED_INDEX_POSITIONS_SQL),
    (q.positional_index, sql.POSITIONAL_INDEX_SQL),
    (q.keyword_dedup_per_line, sql.KEYWORDS_PER_LINE_SQL),
    (q.keyword_dedup_per_file, sql.KEYWORDS_PER_FILE_SQL),
    (q.dedup_files_by_keyword_set, sql.FILES_BY_KEYWORD_SET_SQL),
    (q.stopword_filtered_index, sql.STOPWORD_FILTERED_INDEX_SQL),
    (q.tf_idf_per_file, sql.TF_IDF_SQL),
    (q.ranked_search_tfidf, sql.RANKED_SEARCH_SQL),
    (q.top_terms_per_file, sql.TOP_TERMS_PER_FILE_SQL),
    (q.term_doc_freq_distribution, sql.DOC_FREQ_DISTRIBUTION_SQL),
    (q.boolean_index_search, sql.BOOLEAN_SEARCH_SQL),
    (q.phrase_search, sql.PHRASE_MATCHES_SQL),
    (q.han_character_index, sql.HAN_CHARACTER_INDEX_SQL),
    (q.keyword_first_occurrence, sql.KEYWORD_FIRST_OCCURRENCE_SQL),
    (q.duplicate_files_exact, sql.DUPLICATE_FILES_SQL),
    (q.corpus_file_stats, sql.FILE_STATS_SQL),
    (q.late_lines_report, sql.LATE_LINES_SQL),
    (q.assemble_files_from_lines, sql.ASSEMBLED_FILES_SQL),
    (q.index_term_lookup, sql.TERM_LOOKUP_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, reference)
