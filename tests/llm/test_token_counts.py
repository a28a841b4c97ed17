import os

import pyarrow.parquet as pq
import sentencepiece

from sparkmine.llm import token_counts, word_sums
from sparkmine.llm.common import tokenizer_file
from tests.llm.test_pieces import TEXTS


def library(text):
    sp = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    return [len(ids) for ids in sp.encode([t or "" for t in text])]


def test_given_tables(spark, data_root):
    for folder in ("odd", "sf0.01"):
        path = os.path.join(data_root, folder)
        docs = pq.read_table(f"{path}/documents.parquet").to_pylist()
        want = sorted((d["doc_id"], len((d["text"] or "").encode()), n, n > 4096)
                      for d, n in zip(docs, library([d["text"] for d in docs]), strict=True))
        assert sorted(map(tuple, token_counts.document_token_counts(spark, path).collect())) == want


def test_odd_texts_in_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(word_sums, "BLOCK_DOCS", 3)
    monkeypatch.setattr(word_sums, "OPEN_BLOCKS", 2)
    rows = [(i % 7 or None, t, "clash") for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    want = [(i, len((t or "").encode()), n) for (i, t, _), n in zip(rows, library([t for _, t, _ in rows]), strict=True)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert token_counts.count_tokens(docs.where("false"), tokenizer_file("piece_bpe_32k.model")).count() == 0
