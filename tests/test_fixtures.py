"""Fixed small cases for text, ordering and file operators, including odd rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import lines as ln
from sparkmine.operators import ordering as od
from sparkmine.operators import text as tx
from sparkmine.operators.vectors import to_vectors, vector_distance
from sparkmine.sources.io import read_table, read_text, write_table

DOCS = [(1, "Spark sorts data. Spark scales"), (2, "data, DATA index"), (3, "index data"),
        (4, ""), (5, None), (6, "Été 2024"), (7, "index data")]


@pytest.fixture(scope="module")
def docs(spark):
    # Each document is one line of its own file, so files are documents.
    rows = [(f"f{i}", 0, t) for i, t in DOCS]
    return spark.createDataFrame(rows, "file_name string, byte_offset long, line string")


def test_keywords_per_line(spark, docs):
    got = {r.file_name: r.terms for r in tx.keyword_dedup_per_line(docs).collect()}
    assert got == {"f1": ["spark", "sorts", "data", "scales"], "f2": ["data", "index"],
                   "f3": ["index", "data"], "f4": [], "f5": [], "f6": ["été", "2024"], "f7": ["index", "data"]}


def test_index_and_positions(spark, docs):
    idx = {r.term: (r.doc_freq, r.total_tf, [(p.file_name, p.tf) for p in r.postings])
           for r in tx.inverted_index(tx.term_frequency(tx.tokenize(docs))).collect()}
    assert idx["data"] == (4, 5, [("f1", 1), ("f2", 2), ("f3", 1), ("f7", 1)])
    assert idx["spark"] == (1, 2, [("f1", 2)])
    assert set(idx) == {"2024", "data", "index", "scales", "sorts", "spark", "été"}
    pos = {(r.term, r.file_name): r.positions for r in tx.positional_index(docs).collect()}
    assert pos[("spark", "f1")] == [0, 3] and pos[("data", "f2")] == [0, 1] and pos[("été", "f6")] == [0]


def test_dedup_lines_and_keyword_sets(spark, docs):
    lines = {r.line: r.occurrences for r in tx.dedup_lines(docs).collect()}
    assert lines == {"Spark sorts data. Spark scales": 1, "data, DATA index": 1, "index data": 2, "Été 2024": 1}
    kept = sorted(r.file_name for r in tx.dedup_by_keyword_set(docs, ln.file_names(docs)).collect())
    assert kept == ["f1", "f2", "f4", "f5", "f6"]


def test_running_offsets_span_chunks(spark):
    # Lines far apart in one file fall into different chunks; offsets must still add up.
    rows = [("a", off, 2) for off in (0, 10, 5_000_000, 9_000_000)] + [("b", 3, 7)]
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, n long")
    got = {(r.file_name, r.byte_offset): r.offset for r in ln.running_offsets(df, "n", chunk_bytes=1 << 20).collect()}
    assert got == {("a", 0): 0, ("a", 10): 2, ("a", 5_000_000): 4, ("a", 9_000_000): 6, ("b", 3): 0}


SORT_ROWS = [(1, "a", 10.0), (2, "b", 2.0), (3, "a", None), (4, "b", 10.0), (5, "a", -1.0),
             (6, "b", float("nan")), (7, "a", 10.0)]


@pytest.fixture(scope="module")
def sortable(spark):
    return spark.createDataFrame(SORT_ROWS, "id long, grp string, value double")


def asc():
    return [F.col("value").asc_nulls_last(), F.col("id").asc()]


def desc():
    return [F.col("value").desc_nulls_last(), F.col("id").asc()]


@pytest.mark.parametrize("keys,expected", [(asc, [5, 2, 1, 4, 7, 6, 3]), (desc, [6, 1, 4, 7, 2, 5, 3])])
@pytest.mark.parametrize("parts", [1, 3, 16])
def test_global_rank_any_partitioning(spark, sortable, keys, expected, parts):
    got = sorted(od.global_rank(sortable, keys(), parts).collect(), key=lambda r: r.position)
    assert [r.id for r in got] == expected and [r.position for r in got] == list(range(1, 8))


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_written_parts_are_in_total_order(spark, sortable, tmp_path, parts):
    path = str(tmp_path / f"p{parts}")
    od.write_sorted(sortable, path, asc(), parts)
    got = od.read_sorted(spark, path).orderBy("position").collect()
    assert [r.id for r in got] == [5, 2, 1, 4, 7, 6, 3]

    def precedes(a, b):
        av, bv = a["value"], b["value"]
        return ((av.isNotNull() & bv.isNull()) | (av < bv) | (av.eqNullSafe(bv) & (a["id"] < b["id"])))
    report = od.misordered_pairs(spark, path, precedes).first()
    assert report.total_rows == 7 and report.misordered == 0


def test_secondary_sort(spark, sortable):
    got = od.rank_within_groups(sortable, ["grp"], asc(), 3).collect()
    order = {g: [r.id for r in sorted((r for r in got if r.grp == g), key=lambda r: r.position)] for g in "ab"}
    assert order == {"a": [5, 1, 7, 3], "b": [2, 4, 6]}


def test_range_buckets_put_null_last(spark, sortable):
    got = {r.id: r.bucket for r in od.range_partition(sortable, "value", [2.0, 10.0]).collect()}
    assert got == {2: 0, 5: 0, 1: 1, 4: 1, 7: 1, 3: 2, 6: 2}


def test_delimited_read_flags_bad_lines(spark, tmp_path):
    p = tmp_path / "pts.csv"
    p.write_text("1,0,0\n2,0,2\n3,x,1\n4,5\n")
    df = read_table(spark, str(p), "csv", schema="id long, x double, y double")
    bad = sorted(r.id for r in df.filter(F.col("_corrupt_record").isNotNull()).collect())
    assert df.count() == 4 and bad == [3, 4]
    vecs = to_vectors(df, ["x", "y"], 2, on_invalid="drop")
    assert sorted(r.id for r in vecs.collect()) == [1, 2]
    with pytest.raises(Exception):
        to_vectors(df, ["x", "y"], 2).collect()


def test_text_read_whole_and_by_line(spark, tmp_path):
    p = tmp_path / "t.txt"
    p.write_text("x y\n\nz\n")
    assert read_text(spark, str(p)).count() == 1
    rows = read_text(spark, str(p), whole_file=False).orderBy("line_no").collect()
    assert [r.text for r in rows] == ["x y", "", "z"]


def test_write_round_trip_with_nested_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "id long, v array<double>")
    out = write_table(df, str(tmp_path / "csv"), "csv")
    back = spark.read.option("header", True).csv(out).first()
    assert back.v == "[1.0,2.0]"
    out = write_table(df, str(tmp_path / "pq"))
    assert spark.read.parquet(out).first().v == [1.0, 2.0]


def test_vector_distances(spark):
    df = spark.createDataFrame([([0.0, 3.0], [4.0, 0.0]), ([0.0, 0.0], [1.0, 1.0])], "a array<double>, b array<double>")
    rows = vector_distance(df, "a", "b", 2).collect()
    assert rows[0].sq_euclidean == 25 and rows[0].euclidean == 5 and rows[0].manhattan == 7
    assert rows[0].cosine == pytest.approx(1.0) and rows[1].cosine is None
    assert math.isclose(rows[1].euclidean, math.sqrt(2))
