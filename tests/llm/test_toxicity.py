import os
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import toxicity as tx


@pytest.mark.parametrize("text,pattern", [  # made-up insults
    ("You are an idiot.", "insult aimed"),
    ("Idiot", "insult"),
    ("You are not an idiot!", "negated insult aimed"),
    ("You do not know what a great big idiot is", "insult aimed"),
    ("He said: fine. She called him an idiot", "reported insult aimed"),
    ("I will hurt you", "threat aimed"),
    ("It can hurt", "threat"),
    ("Not today. Idiot", "insult"),
    ("You said hello", None), ("", None), (None, None), ("12 ... !?", None)])
def test_clause_patterns(text, pattern):
    assert tx.Grammar(frozenset()).patterns(text) == [float(p == pattern) for p in tx.PATTERNS]


def test_meaning_changes_the_score(spark):
    model = tx.ToxicityModel()
    texts = ["You are an idiot", "Idiot", "He wrote that you are an idiot", "You are nice", None, "", "word " * 50_000 + "you idiot"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "i int, text string, score string")
    aimed, plain, reported, clean, null, empty, long = (r.s for r in df.select("i", model.score(F.col("text")).alias("s")).orderBy("i").collect())
    assert aimed > plain > reported > clean == null == empty
    assert long == aimed and aimed > tx.THRESHOLD > reported


def test_learns_unknown_words(spark):
    # Made-up language: toxic documents hold a word that begins with "grublo".
    def text(i, toxic):
        return " ".join(f"w{chr(97 + (i * j) % 26)}{chr(97 + i % 23)}x" for j in range(1, 30)) + (f" grublo{chr(97 + i % 20)}k." if toxic else "")

    rows = [(i, text(i, i % 5 == 0), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, "x", True), (900, None, True)], "doc_id long, text string, y boolean")
    labels = docs.select("doc_id", F.col("y").cast("int").alias("toxic")).where("doc_id < 300 or doc_id is null").union(spark.createDataFrame([(5, None)], "doc_id long, toxic int"))
    model = tx.fit_toxicity(docs, labels)
    assert any("grublo".startswith(f[:6]) for f in model.learned)
    scores = docs.where("doc_id between 300 and 600").select("y", (model.score(F.col("text")) >= tx.THRESHOLD).alias("p"))
    assert scores.where("y <> p").count() == 0
    assert tx.fit_toxicity(docs, labels.where("false")).learned == frozenset()


def test_every_short_text_counts(spark):
    # Made-up words; each text has fewer than three words and is no copy of another.
    rows = [(("grublok " if i % 4 == 0 else "calm ") + "".join(chr(97 + int(d)) for d in str(i)), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    learned = tx.learn_words(labelled, "text")
    assert learned & set(tx.forms("grublok"))
    assert tx.learn_words(labelled.orderBy(F.desc("text")), "text") == learned


def test_most_specific_forms():
    assert set(tx._most_specific([("grub", 10), ("grublo", 9), ("zorg", 5), ("zor", 5), ("zo", 9)])) == {"grub", "zorg", "zo"}


def test_held_out_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in pq.read_table(f"{path}/labels.parquet").to_pylist()}
    rows = tx.document_toxicity(spark, path).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    found = sum(y and p for y, p in held)
    assert found > 0.8 * sum(y for y, _ in held)
    assert found > 0.9 * sum(p for _, p in held)
