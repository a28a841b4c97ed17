import os

import pyarrow.parquet as pq
import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_takes_effect(spark, tmp_path):
    def prose(i, n=40):
        return " ".join(f"w{(i * 7919 + j * j * 31) % 99991}" for j in range(n))

    passage = prose(900, 12)
    texts = {1: prose(1) + "\n" + prose(2), 2: prose(3) + "\n" + prose(2), 3: prose(3), 4: prose(4), 5: "You are an idiot. " + prose(5),  # made-up insult
             6: prose(6) + " " + passage + " " + prose(7), 7: None, 8: "", 9: "a b", 10: "A  B"}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    toxic, lines, copies, leaks = kept
    assert set(toxic) == set(texts) - {5}
    assert set(lines) == set(toxic) - {3} and lines[2] == prose(3)
    assert set(copies) == set(lines) - {8, 10}
    assert set(leaks) == set(copies) - {6}
    assert {r.doc_id for r in pipeline.run(spark, str(tmp_path)).where("lossless").collect()} == set(leaks)


def test_given_table(spark, data_root):
    path = os.path.join(data_root, "odd")
    ids = set(pq.read_table(f"{path}/documents.parquet")["doc_id"].to_pylist())
    rows = pipeline.run(spark, path).collect()
    assert {r.doc_id for r in rows} < ids and len(rows) > len(ids) // 3
    assert all(r.lossless for r in rows)
