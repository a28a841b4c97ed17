"""Summaries against exact counts."""

import bisect
import collections

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import sketches
from sparkmine.plans import text


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corpus_summaries_are_within_their_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = {r.term: r["count"] for r in text.word_count(spark, data_dir).collect()}
    total = sum(counts.values())
    assert text.approx_distinct_keywords(spark, data_dir).first()[0] == pytest.approx(len(counts), rel=0.02)
    found = {r.term: r.estimate for r in text.approx_heavy_hitter_terms(spark, data_dir).collect()}
    assert {t for t, n in counts.items() if n >= 0.01 * total} <= set(found)
    assert all(counts[t] >= 0.005 * total and counts[t] - 0.001 * total <= n <= counts[t] for t, n in found.items())


def test_boundaries_of_few_rows_and_a_frequent_key(spark):
    df = spark.createDataFrame([(k,) for k in "abbbbbbbbc"], "k string")
    got = collections.Counter(r.k for r in sketches.range_boundaries(df, "k", 10).collect())
    assert got == {"a": 1, "b": 8}
    assert sketches.range_boundaries(df.limit(1), "k", 4).count() == 3
    assert sketches.range_boundaries(df.where(F.lit(False)), "k", 4).count() == 0
    assert sketches.heavy_hitters(df.where(F.lit(False)), "k").count() == 0
