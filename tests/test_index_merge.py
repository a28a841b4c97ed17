"""Adding newly arrived lines to a written index equals a full rebuild, and delivering
the same lines twice, or running a batch again, changes nothing."""

import os
from collections import Counter

import pytest

from sparkmine.operators.index_segments import COUNTS, add_segment, live_segments, read_counts, read_index
from sparkmine.plans import text as q
from sparkmine.plans import text_sql as sql
from tests.oracle import assert_same, rows_of_spark


def test_merge_equals_full_build(spark, sf001):
    assert_same(q.inverted_index_merge_new_lines(spark, sf001), sf001, sql.INVERTED_INDEX_SQL)


def test_merge_is_idempotent(spark, sf001, tmp_path):
    c = q.corpus(spark, sf001)
    early = f"ingested_at < timestamp '{q.MERGE_CUTOFF}'"
    index = str(tmp_path / "index")
    q.index_new_lines(spark, index, c.where(early), 0)
    q.index_new_lines(spark, index, c.where(f"not ({early})"), 1)
    want = rows_of_spark(read_index(spark, index))
    for batch_id in (1, 2):  # the batch runs again, then its lines arrive again
        q.index_new_lines(spark, index, c.where(f"not ({early})"), batch_id)
        assert rows_of_spark(read_index(spark, index)) == want
    assert spark.read.parquet(f"{index}/counts/2-2").count() == 0


def test_line_counts_once_its_text_arrives(spark, tmp_path):
    index = str(tmp_path / "index")
    for batch_id, text in enumerate((None, "red fox", "red fox")):
        q.index_new_lines(spark, index, spark.createDataFrame(
            [("a", 0, text, None)], "file_name string, byte_offset long, line string, written_at timestamp"), batch_id)
    assert sorted(map(tuple, read_counts(spark, index).collect())) == [("fox", "a", 1), ("red", "a", 1)]


def test_segments_merge_and_old_terms_are_not_rewritten(spark, tmp_path):
    index, want = str(tmp_path / "index"), Counter()
    assert read_counts(spark, index).count() == 0
    sizes = []
    for batch_id in range(9):
        rows = [("all", f"f{batch_id % 2}", 1), ("all", f"f{batch_id % 2}", 2), (f"t{batch_id}", "f0", 1)]
        for _ in range(2 if batch_id in (3, 8) else 1):  # two batches run twice, one of them merges
            add_segment(spark.createDataFrame(rows, COUNTS), index, batch_id, merge_at=3)
        for term, file, tf in rows:
            want[term, file] += tf
        assert {(r.term, r.file_name): r.tf for r in read_counts(spark, index).collect()} == want
        sizes.append([(first, last) for first, last, _ in live_segments(spark, index)])
    assert sizes == [[(0, 0)], [(0, 0), (1, 1)], [(0, 2)], [(0, 2), (3, 3)], [(0, 2), (3, 3), (4, 4)], [(0, 2), (3, 5)],
                     [(0, 2), (3, 5), (6, 6)], [(0, 2), (3, 5), (6, 6), (7, 7)], [(0, 8)]]
    assert {r.term for r in spark.read.parquet(os.path.join(index, "counts", "4-4")).collect()} == {"all", "t4"}
    assert read_index(spark, index, ["t4", "none"]).select("term", "doc_freq", "total_tf").collect() == [("t4", 1, 1)]
    with pytest.raises(ValueError, match="merge_at"):
        add_segment(spark.createDataFrame([], COUNTS), index, 9, merge_at=1)
