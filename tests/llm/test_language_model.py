import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import language_model as lm

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LETTERS)), None]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = pq.read_table(f"{path}/documents.parquet").to_pylist()
    held = [zlib.crc32(str(d["doc_id"]).encode()) % 7 == 2 for d in docs]
    counts = Counter(t for d, h in zip(docs, held, strict=True) if not h for t in tokens(d["text"]))
    n, v = sum(counts.values()), len(counts)
    want = sorted((d["doc_id"], h, len(t := tokens(d["text"])), sum(x in counts for x in t), n,
                   sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in t)) for d, h in zip(docs, held, strict=True))
    got = sorted(map(tuple, lm.document_likelihoods(spark, path).collect()))
    assert [g[:5] for g in got] == [w[:5] for w in want]
    np.testing.assert_allclose([g[5] for g in got], [w[5] for w in want])
    unseen = [g for g in got if g[1]]
    assert sum(g[6] for g in unseen) > 0.9 * sum(g[5] for g in unseen)  # both are negative


def test_probabilities_add_up_to_one(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.3, 60) % 500) for _ in range(80)]
    known = sorted({w for t in texts for w in t.split()})
    often, rare, new = "w1 w2", " ".join(texts[5].split()[20:22]), "w1 never"
    # Every known word, an unseen one and the end after each context, in rows that are not trained on.
    tests = [f"{c} {w}" for c in (often, rare, new) for w in [*known, "unseen", ""]]
    docs = spark.createDataFrame([(i, t, i < 80) for i, t in enumerate(texts + tests)], "doc_id long, text string, t boolean")
    rows, total, distinct = lm.triple_likelihoods(docs, F.col("t"))
    assert (total, distinct) == (80 * 61, len(known) + 1)
    p = {bytes(r.gram): r.p for r in rows.collect()}
    for context in (often, rare, new):
        # "never" and "unseen" are both the unseen word; only one of them follows a context.
        grams = {lm.triples_of(f"{context} {w}")[2] for w in [*known, "unseen", ""]}
        assert len(grams) == len(known) + 2
        assert sum(p[g] for g in grams) == pytest.approx(1, rel=1e-9)


def test_pairs_of_rare_words_count(spark):
    texts = [f"left{i} right{i}" for i in range(300) for _ in range(2)]
    tests = ["left7 right7", "left7 right8"]
    docs = spark.createDataFrame([(i, t, i < 600) for i, t in enumerate(texts + tests)], "doc_id long, text string, t boolean")
    seen, mixed = sorted(lm.score_documents(docs, F.col("t")).where("doc_id >= 600").collect())
    assert seen.base_score == pytest.approx(mixed.base_score)
    assert seen.score > mixed.score + 1


def test_saved_counts_take_less_room_than_the_texts(spark):
    rng = np.random.default_rng(11)
    texts = [" ".join(f"w{int(i)}" for i in rng.integers(0, 5000, 400)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def size():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = size()
    assert lm.score_documents(docs, F.lit(True)).count() == 500
    assert size() - before < sum(map(len, texts))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "a  A\tb", 1), (3, "x" * 100_000, 1), (4, "a b " * 30_000, 1)],
                                 "doc_id long, text string, score int")
    for training in (F.lit(True), F.lit(False)):
        got = lm.score_documents(docs, training).collect()
        assert sorted(r.n_tokens for r in got) == [1, 1, 2, 4, 60_001]
        assert all(math.isfinite(r.score) and r.score <= 0 for r in got)
    assert lm.score_documents(docs.where("false"), F.lit(True)).count() == 0


def test_scores_match_a_plain_model(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(i)}" for i in np.minimum(rng.zipf(1.4, 80), 60)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, i % 4 > 0) for i, t in enumerate(texts)], "doc_id long, text string, t boolean")
    tuning = {r.doc_id for r in docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(lm.TUNING_PARTS)) == 0).collect()}
    words = [[None, None, *tokens(t)] for t in texts]
    main, tune, every = Counter(), Counter(), Counter()  # sequences of one to three words by their last word
    for i, w in enumerate(words):
        if i % 4:
            for n in (1, 2, 3):
                grams = [tuple(w[j - n + 1:j + 1]) for j in range(2, len(w))]
                every.update(grams)
                (tune if i in tuning else main).update(grams)

    def contexts(counts):
        out = Counter()
        for gram, c in counts.items():
            out[gram[:-1], len(gram)] += c
        return out

    def probability(counts, weights):
        total = contexts(counts)
        singles = [c for g, c in counts.items() if len(g) == 1]
        unseen = min(max(singles.count(1), 1) / sum(singles), 0.5)

        def p(gram):
            uses = counts[gram]
            if len(gram) == 1:
                return uses * (1 - unseen) / sum(singles) if uses else unseen
            seen = total[gram[:-1], len(gram)]
            weight = weights[len(gram)][int(math.log2(seen))] if seen else 0
            return weight * uses / max(seen, 1) + (1 - weight) * p(gram[1:])
        return p

    weights, seen = {}, contexts(main)
    for n in (2, 3):  # expectation-maximisation over single counts, without rounded ratios
        shorter = probability(main, weights)
        weights[n] = [0.5] * 64
        cases = [(int(math.log2(total)), main[g] / total, shorter(g[1:]), c) for g, c in tune.items() if len(g) == n and (total := seen[g[:-1], n])]
        for _ in range(50):
            gained, tried = [1.0] * 64, [2.0] * 64
            for bucket, longer, short, c in cases:
                w = weights[n][bucket]
                gained[bucket] += c * w * longer / (w * longer + (1 - w) * short)
                tried[bucket] += c
            weights[n] = [g / t for g, t in zip(gained, tried, strict=True)]
    p = probability(every, weights)
    want = [sum(math.log10(p(tuple(w[j - 2:j + 1]))) for j in range(2, len(w))) for w in words]
    got = [r.score for r in lm.score_documents(docs, F.col("t")).orderBy("doc_id").collect()]
    np.testing.assert_allclose(got, want, rtol=2e-3)
