"""Plan shape: total orders never collapse into one partition, neighbour search
keeps a partial top-k before its shuffle, and no query runs a Python UDF."""

from sparkmine.operators import ordering as od
from sparkmine.plans import  text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_text_queries(spark, sf001):
    for q in (text.word_count, text.tf_idf_per_file, text.positional_index, text.keyword_dedup_per_file):
        p = plan_of(q(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_term_lookup_filter_reaches_the_scan(spark, sf001, tmp_path):
    from sparkmine.session import table_path
    path = text.export_sorted_index(spark, table_path(sf001, "corpus_lines"), str(tmp_path / "idx"))
    p = plan_of(text.lookup_terms(spark, path, ["saeth", "tumka"]))
    assert "PushedFilters" in p and "In(term" in p


def test_term_lookup_sorts_more_ranges_than_it_writes_parts(spark, sf001, monkeypatch):
    ranges, sort = [], od.global_sort
    monkeypatch.setattr(od, "global_sort", lambda df, keys, n: ranges.append(n) or sort(df, keys, n))
    monkeypatch.setattr(od, "_parts", lambda df, n: n or 30)
    got = text.index_term_lookup(spark, sf001, ["saeth", "tumka"]).collect()
    assert ranges == [32] and {r.term: r.doc_freq for r in got} == {
        r.term: r.doc_freq for r in text.inverted_index_build(spark, sf001).where("term in ('saeth', 'tumka')").collect()}


def test_common_terms_and_first_places_need_no_sort(spark, sf001):
    assert "SortAggregate" not in plan_of(text.keyword_dedup_per_file(spark, sf001))
    for query in (text.tf_idf_per_file, text.han_character_index):
        assert "Window" not in plan_of(query(spark, sf001))
