import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sparkmine.llm import copied_passages as cp


def plain(docs, window):
    """Every window of every document looked up among all documents with smaller ids."""
    first, out = {}, []
    for i, text in docs:
        words = (text or "").encode().split()
        for s in range(len(words) - window + 1):
            if i is not None:
                w = tuple(words[s:s + window])
                first[w] = min(i, first.get(w, i))
    for i, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - window + 1):
            if i is not None and first[tuple(words[s:s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return out


def table(spark, tmp_path, docs):
    path = str(tmp_path / "docs")
    spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("version", "at", "kept", "anchor")}).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def agree(found, want):
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("window, words", [(50, 400), (7, 6), (20, 2)])
def test_shared_passages(spark, tmp_path, window, words):
    rnd = random.Random(window)
    some = [f"w{i}" for i in range(words)]
    passages = [rnd.choices(some, k=rnd.choice([window - 1, window, window + 1, 2 * window, 9 * window])) for _ in range(12)]
    docs = []
    for i in range(120):
        text = []
        for _ in range(rnd.randrange(5)):
            text += rnd.choices(some, k=rnd.randrange(window)) + rnd.choice(passages)[rnd.choice([0, 0, 3]):]
        docs.append((rnd.randrange(-5, 10 ** 6), " \n".join(text) if i % 2 else "\t" + " ".join(text)))
    docs += [(docs[0][0], docs[1][1]), docs[2], docs[2], (10 ** 7, docs[2][1]), (None, docs[3][1]), (3, None), (4, ""), (5, "   "), (6, "é" * 9)]
    want = plain(docs, window)
    assert sum(removed > 0 for _, _, removed, _ in want) > 30
    agree(cp.remove_copied_passages(table(spark, tmp_path, docs), window), want)


def test_one_passage_in_all_documents_and_a_long_text(spark, tmp_path):
    rnd = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    docs = [(i, " ".join([*rnd.choices(passage, k=20), *passage, *rnd.choices(passage, k=20)])) for i in range(300)]
    docs.append((1000, " ".join([*("x" for _ in range(200_000)), *passage])))
    docs.append((1001, " ".join("x" for _ in range(70))))
    agree(cp.remove_copied_passages(table(spark, tmp_path, docs)), plain(docs, 50))


def test_empty_table(spark, tmp_path):
    assert cp.remove_copied_passages(table(spark, tmp_path, [(1, "a")]).where("false")).count() == 0


def test_given_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain(docs, 50)]
    agree(cp.documents_without_copied_passages(spark, sf001), want)
