import hashlib
import os
import re

import pyarrow.parquet as pq

from sparkmine.llm import decontaminate as dc

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LETTERS))


def expected(docs, items):
    """Every window compared with every place of every document."""
    windows = {}
    for item in items:
        w = words(item["text"])
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item["item_id"])
    out = []
    for d in docs:
        w, hit, found = words(d["text"]), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if (ids := windows.get(tuple(w[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found.update(str(x) for x in ids if x is not None)
        out.append((d["doc_id"], len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def test_given_tables(spark, data_root):
    for folder in ("odd", "sf0.01"):
        path = os.path.join(data_root, folder)
        docs, items = (pq.read_table(f"{path}/{t}.parquet").to_pylist() for t in ("documents", "benchmark"))
        assert sorted(map(tuple, dc.benchmark_report(spark, path).collect()), key=repr) == expected(docs, items)


def test_odd_rows_and_several_passes(spark, monkeypatch, tmp_path):
    long = " ".join(f"w{i % 40}" for i in range(25))
    items = [(1, long), (1, long), (2, "Short ITEM"), (3, None), (4, "..."), (None, "no id here"), (12, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10")]
    docs = [(1, None, "x"), (2, "", "x"), (3, "a short-item, and no.id\there", "x"), (4, f"é {long} {long}", "x"), (4, "short", "x"),
            (None, "w3 " * 60_000 + long, "x"), (6, "item short", "x")]
    spark.createDataFrame(docs, "doc_id long, text string, hits string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = expected([{"doc_id": d, "text": t} for d, t, _ in docs], [{"item_id": i, "text": t} for i, t in items])
    for limit in (200_000, 5):
        monkeypatch.setattr(dc, "MAX_WINDOWS", limit)
        assert sorted(map(tuple, dc.benchmark_report(spark, str(tmp_path)).collect()), key=repr) == want
    empty = spark.createDataFrame([], "item_id long, text string")
    found = dc.find_benchmark(spark.createDataFrame(docs, "doc_id long, text string, other string"), empty).collect()
    assert len(found) == len(docs) and not any(r.hits["items"] for r in found)


def test_columns_with_internal_names(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma", "a", "b", "c")], "doc_id long, text string, hits string, hits_0 string, row string")
    items = spark.createDataFrame([("x", "beta gamma")], "item_id string, text string")
    got = dc.find_benchmark(docs, items).first()
    assert (got.hits_0, got["row"], got.hits["items"]) == ("b", "c", ["x"])
    assert dc.find_benchmark(docs.where("false"), items).count() == 0
