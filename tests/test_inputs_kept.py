"""Results follow the given inputs: exact values, other inputs, other time zones."""

import math

from pyspark.sql import functions as F

from sparkmine.operators import text as tx
from sparkmine.operators.vectors import distinct_rows
from sparkmine.plans import clustering


def test_negative_zeros_of_vectors_survive_deduplication(spark):
    vectors = [[-0.0, 1.0], [0.0, 1.0], [0.0, -0.0], None, [None, -0.0], [float("nan"), 0.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)] * 3, "id long, features array<double>")
    got = {r.id: r.features for r in distinct_rows(df).collect()}
    assert distinct_rows(df).count() == 6 and repr([got[i] for i in range(6)]) == repr(vectors)


def test_files_with_equal_keyword_sets(spark):
    rows = [("c", 0, "b a"), ("a", 0, "a"), ("a", 2, "B b"), ("b", 0, "a b c"), ("d", 0, "!"), ("e", 0, None), ("f", 0, "c a b a")]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, line string")
    kept = tx.dedup_by_keyword_set(lines, lines.select("file_name").distinct())
    assert sorted(r.file_name for r in kept.collect()) == ["a", "b", "d", "e"]


def test_a_term_both_wanted_and_excluded_matches_nothing(spark):
    tf = spark.createDataFrame([("f", "a", 1), ("f", "b", 2)], "file_name string, term string, tf long")
    assert tx.boolean_search(tf, ["a"], ["a"]).count() == 0
    assert tx.boolean_search(tf, ["a"], ["c"]).count() == 1
    assert tx.boolean_search(tf, ["a"], []).count() == 1


def test_new_points_in_the_same_folder_start_afresh(spark, tmp_path):
    def write(name, rows):
        spark.createDataFrame([(i, [float(v)] * 8) for i, v in enumerate(rows)], "point_id long, features array<double>") \
            .withColumns({"batch_name": F.lit("b"), "recorded_at": F.lit("2026-01-01").cast("timestamp")}).write.parquet(f"{tmp_path}/{name}")

    write("one", [0, 1, 10, 11])
    write("two", [100, 101, 200, 201])
    spark.createDataFrame([(0, [0.0] * 8), (1, [300.0] * 8)], "center_id int, features array<double>").write.parquet(f"{tmp_path}/seeds")

    def centers(points, **how):
        out = clustering.cluster_points(spark, f"{tmp_path}/{points}", f"{tmp_path}/seeds", f"{tmp_path}/out", **how)
        return out.finished and spark.read.parquet(out.assignments).agg(F.max("distance")).first()[0]

    first = centers("one")
    assert centers("two", stop_after=1) is False
    assert centers("two") < 10 < first  # each pair of points has its own centre only in the second table
    assert centers("one") == first


def test_cutoff_is_in_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert spark.range(1).select(F.lit(clustering.SCORE_CUTOFF).cast("timestamp").cast("long")).first()[0] == 1780272000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
