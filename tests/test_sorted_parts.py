import math
import os

from pyspark.sql import functions as F

from sparkmine.operators import ordering as od
from sparkmine.operators import sorted_parts as sp

NAN = float("nan")


def files(path):
    return {f"{d}/{f}" for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_touched_parts_are_written_and_full_ones_split(spark, tmp_path):
    keys = (sp.SortKey("a", descending=True, nulls_last=False), sp.SortKey("b"), sp.SortKey("id"))
    rows = [(i, [None, NAN, 2.5, 0.0, -0.0, -1.0][i % 6], [None, "x", "y"][i % 3], "whole row") for i in range(120)]
    df = spark.createDataFrame(rows, "id long, a double, b string, other string")
    path = str(tmp_path / "parts")
    sp.write_parts(df.where("id < 100"), path, keys, 5)
    before = files(path)

    def ordered(frame):
        return [r.id for r in frame.orderBy(*[k.order() for k in keys]).collect()]

    few = df.where("id in (101, 107)")
    written = sp.merge_into_parts(few, path, keys, "id", 5)
    assert 1 <= len(written) < 5
    assert {f for f in before if int(f.split("part=")[1].split("/")[0]) not in written} <= files(path)
    now = files(path)
    assert sp.merge_into_parts(few, path, keys, "id", 5) == [] and files(path) == now
    got = sp.read_parts(spark, path).orderBy("position")
    assert [r.id for r in got.collect()] == ordered(df.where("id < 100 or id in (101, 107)"))

    # Made-up rows that all belong into one part.
    flood = spark.range(1000, 1400).select("id", F.lit(9.0).alias("a"), F.lit("z").alias("b"), F.lit("whole row").alias("other"))
    assert sp.merge_into_parts(flood, path, keys, "id", 5) == [1, 2, 3, 4, 5]
    got = sp.read_parts(spark, path)
    assert [r.id for r in got.orderBy("position").collect()] == ordered(df.where("id < 100 or id in (101, 107)").union(flood))
    assert got.where("other != 'whole row'").count() == 0
    assert max(r["count"] for r in got.groupBy("part").count().collect()) <= math.ceil(502 / 5)


def test_large_rows_are_sorted_in_less_than_a_part(spark, tmp_path, monkeypatch):
    sizes, sort = [], od.global_sort

    def watched(*args):
        out = sort(*args)
        sizes.extend(r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect())
        return out

    monkeypatch.setattr(od, "global_sort", watched)
    df = spark.range(3000).select(F.sha1(F.col("id").cast("string")).alias("term"), F.array(F.struct("id", F.lit("x").alias("name")), F.lit(None)).alias("items"))
    path = str(tmp_path / "large")
    od.write_sorted_large_rows(df, path, [F.col("term").asc()], 2)
    assert sum(sizes) == 3000 and max(sizes) < 1000
    got = od.read_sorted(spark, path, "place").orderBy("place").collect()
    assert [(r.term, r["items"]) for r in got] == [(r.term, r["items"]) for r in df.orderBy("term").collect()]
    assert [r.position for r in got] == [r.place for r in got] == list(range(1, 3001))
    assert len(files(path)) == 2
    od.write_sorted_large_rows(df.where("id < 0"), path, [F.col("term").asc()], 2)
    assert spark.read.parquet(path).columns == ["term", "items", "position"] and spark.read.parquet(path).count() == 0
