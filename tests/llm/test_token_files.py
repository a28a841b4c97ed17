import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm import token_files as tf
from sparkmine.llm.common import tokenizer_file

TEXTS = [None, "", "  ", "a", " \n \nb", "it's  10  o'clock \n", "x<|endoftext|>y", "\0 null \0", "é漢字 ½ \x85\x1c  z",
         "a   b", "word " * 30_000, "q" * 2000, "same", "tabs\t\tand \t spaces   "]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_round_trip(spark, tmp_path, library):
    docs = spark.createDataFrame([(50 - i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    tf.write_token_ids(docs, tokenizer_file("byte_bpe_50k.json"), f"{tmp_path}/ids", num_partitions=3)
    got = sorted(tf.read_token_ids(spark, f"{tmp_path}/ids").collect())
    start = 0
    for row, text in zip(got, reversed(TEXTS), strict=True):
        assert row.ids == library(text) + [0]
        assert row.start == start
        start += len(row.ids)


def test_empty_and_repeated_ids(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    tf.write_token_ids(none, tokenizer_file("byte_bpe_50k.json"), f"{tmp_path}/none")
    assert tf.read_token_ids(spark, f"{tmp_path}/none").count() == 0
    twice = spark.createDataFrame([(1, "b"), (1, "b"), (None, "a")], "doc_id long, text string")
    tf.write_token_ids(twice, tokenizer_file("byte_bpe_50k.json"), f"{tmp_path}/twice")
    assert [(r.doc_id, r.start) for r in sorted(tf.read_token_ids(spark, f"{tmp_path}/twice").collect(), key=lambda r: r.start)] \
        == [(None, 0), (1, 2), (1, 4)]


def test_lookup_reaches_the_orc_reader(spark, tmp_path):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    tf.write_token_ids(docs, tokenizer_file("byte_bpe_50k.json"), f"{tmp_path}/ids")
    found = tf.read_token_ids(spark, f"{tmp_path}/ids").where("doc_id = 40")
    assert found.count() == 1
    assert "EqualTo(doc_id,40)" in found._jdf.queryExecution().toString()


def test_whole_documents(spark, data_root, library):
    folder = os.path.join(data_root, "odd")
    rows = sorted(pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist(), key=lambda r: r["doc_id"])
    got = {r.start: r for r in tf.token_id_files(spark, folder).collect()}
    assert len(got) == len(rows)
    total = 0
    for r in rows:
        ids = library(r["text"]) + [0]
        assert got[total].n_tokens == len(ids)
        if [x["doc_id"] for x in rows].count(r["doc_id"]) == 1:
            assert got[total].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        total += len(ids)
