import gc
import os
import sys
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from sparkmine.llm import pieces
from sparkmine.llm.common import tokenizer_file

TEXTS = [None, "", " ", "  two  spaces and a tab\there ", "plain words, plain words", "line\n\n\nbreaks \r\n end",
         "<s> </s> <0x0A> ▁ ▁▁x \x00 ​ é é ｆｕｌｌ 漢字かな交じり 🙂", "x" * 3000, "a b" * 20_000, "'s 12.5% (x)=>{y}\\n"]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def encoded(spark, model, **how):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "no id"), (3, "same id")], "doc_id long, text string")
    rows = pieces.decode(pieces.encode(docs, model, **how), model).collect()
    assert all((r.text or "") == r.decoded for r in rows)
    return {(r.doc_id, r.text): r.ids for r in rows}


def test_without_dropout_ids_are_the_librarys(spark, model):
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    got = encoded(spark, model, dropout=0.0)
    for (_, text), ids in got.items():
        if "▁" not in (text or ""):  # the library reads this mark as a space
            assert ids == sp.encode(text or "")


def test_dropout_varies_with_the_seed_only(spark, model):
    one, again, other = (encoded(spark, model, dropout=0.3, seed=s) for s in (1, 1, 2))
    assert one == again
    assert one != other
    assert sum(map(len, one.values())) > sum(map(len, encoded(spark, model, dropout=0.0).values()))


def test_merging_side_by_side_gives_the_same_pieces(model):
    vocabulary = pieces.Vocabulary(pieces.read_bytes(model))
    rng = np.random.default_rng(5)
    units = {"".join(rng.choice(list(" etaoinshrdlé漢🙂▁"), rng.integers(1, 70), p=[0.1, *[0.07] * 11, 0.1, 0.01, 0.01, 0.01])) for _ in range(600)}
    for dropout in (0.0, 0.25):
        keys = [(u, *np.flatnonzero(rng.random(3 * len(u)) < dropout).tolist()) for u in units]
        assert dict(vocabulary.segment_all(keys)) == {key: vocabulary.segment(key[0], key[1:]) for key in keys}


def test_every_occurrence_draws_its_own_skips(spark, model):
    vocabulary = pieces.Vocabulary(pieces.read_bytes(model))
    unit, n = " information", 20_000
    plain, _ = vocabulary.segment(unit)
    docs = spark.createDataFrame([(i, unit[1:] + unit * (n // 4 - 1)) for i in range(4)], "doc_id long, text string")
    forms = []
    for row in pieces.encode(docs, model).collect():
        forms.append([])
        part, left = [], 0
        for i in row.ids:
            part.append(i)
            left += len(vocabulary.bytes_of[i])
            if left == len(unit):
                forms[-1].append(np.array(part, np.int32).tobytes())
                part, left = [], 0
    assert all(a != b for a, b in zip(forms, forms[1:]))
    every = [f for doc in forms for f in doc]
    assert len(every) == n and len(set(every)) > 20
    # The plain form is as frequent as with candidates skipped independently of each other.
    rng = np.random.default_rng(6)
    drawn = [vocabulary.segment(unit, np.flatnonzero(rng.random(100) < 0.1).tolist())[0] for _ in range(n)]
    assert every.count(plain) / n == pytest.approx(drawn.count(plain) / n, abs=0.02)


def test_whole_documents(spark, data_root, model):
    got = pieces.encoded_documents(spark, os.path.join(data_root, "odd")).toPandas()
    assert got.lossless.all()
    assert (got.n_tokens == got.ids.map(len)).all()


def test_checked_encoding_is_the_same_and_keeps_odd_rows(spark, model):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "no id"), (3, "same id")], "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("clash") for c in ("ids", "start", "checked", "lossless")})
    got = pieces.encode_checked(docs, model).collect()
    assert all(r.lossless for r in got)
    assert sorted(map(repr, ((r.doc_id, r.ids) for r in got))) == sorted(map(repr, ((r.doc_id, r.ids) for r in pieces.encode(docs, model).collect())))
    assert pieces.encode_checked(docs.where("false"), model).count() == 0


def different_words(rng, n):
    return " ".join("".join(word) for word in rng.choice(list("etaoinshrdlu"), (n, 9)))


def test_encoder_keeps_nothing_of_the_texts(model):
    encoder, rng = pieces._Encoder(pieces.read_bytes(model), 0.1), np.random.default_rng(7)
    tracemalloc.start()
    try:
        encoder.encode([different_words(rng, 100)], np.zeros(1, np.int64))
        gc.collect()
        before = tracemalloc.get_traced_memory()[0]
        for _ in range(3):
            encoder.encode([different_words(rng, 5000)], np.zeros(1, np.int64))
        gc.collect()
        assert tracemalloc.get_traced_memory()[0] - before < 500_000
    finally:
        tracemalloc.stop()


def test_words_are_encoded_together(model):
    encoder, text = pieces._Encoder(pieces.read_bytes(model), 0.1), different_words(np.random.default_rng(8), 10_000)
    calls = 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event == "call"

    sys.setprofile(count)
    try:
        encoder.encode([text], np.zeros(1, np.int64))
    finally:
        sys.setprofile(None)
    assert calls < 10_000  # fewer Python calls than words
