"""Token ids of documents in ORC files, for training jobs to read.

One row per document, in ascending id order over all files. ORC stores the ids as
run-length encoded integers in stripes that readers can take in parallel. Row indexes
and Bloom filters on the document id let a reader that wants a few documents skip the
stripes and row groups that cannot hold them.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import batch_udf, id_lists, list_slices, read_bytes, read_table, tokenizer_file
from sparkmine.session import new_run_dir

# The split pattern of byte-level BPE vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A run of white space where cutting the text before each space would change its tokens.
SPACE_RUN = re.compile(r"\s \s|\s $|^ \s")
MARKS = frozenset(".,;:!?")
MAX_REMEMBERED = 500_000


def byte_level_encoding(tokenizer_json: bytes):
    """The vocabulary of a byte-level BPE ``tokenizer.json`` as a tiktoken encoding, which
    gives the same ids several times faster. The file writes each byte as a printable
    character: printable Latin-1 bytes as themselves, the others from U+0100 on."""
    import tiktoken

    spec = json.loads(tokenizer_json)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class _WordIds(dict):
    """Ids of a word with the space before it, remembered up to a fixed number of words."""

    def __init__(self, encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in MARKS and word[-2:-1].isalpha():  # a word and the mark after it are never one token
            found = self[word[:-1]] + self[word[-1]]
        else:
            found = array("i", self.encoding.encode_ordinary(word)).tobytes()
        if len(word) <= 64:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return array("i", self.encoding.encode(text, allowed_special="all")).tobytes()

    def text_ids(self, text: str) -> bytes:
        if SPACE_RUN.search(text) or any(s in text for s in self.encoding.special_tokens_set):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]))


def write_token_ids(docs: DataFrame, tokenizer_json: str, path: str, key: str = "doc_id", text: str = "text",
                    end_id: int = 0, num_partitions: int | None = None, stripe_bytes: int = 64 << 20) -> None:
    """Write ``key, first, ids`` as ORC files under ``path``, in ascending ``key`` order.

    ``ids`` are the tokens of the whole text and then ``end_id``; a null or empty text
    gives ``end_id`` alone. ``first`` is the number of ids before the row in its file.
    Null keys come first; rows that repeat a key are kept, in an order that depends on
    their texts only.
    """
    spec = read_bytes(tokenizer_json)
    end = np.array([end_id], np.int32).tobytes()
    parts = num_partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def make():
        words, written = _WordIds(byte_level_encoding(spec)), 0

        def apply(batch: pa.Array) -> pa.Array:
            nonlocal written
            rows = [(words.text_ids(t) if t else b"") + end for t in batch.to_pylist()]
            first = written + np.cumsum([0, *(len(r) // 4 for r in rows)])
            written = int(first[-1])
            return pa.StructArray.from_arrays([pa.array(first[:-1], pa.int64()), id_lists(rows)], ["first", "ids"])

        return apply

    order = [F.col("key"), F.xxhash64("text")]
    (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
     .repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .withColumn("encoded", batch_udf(make, "struct<first: bigint, ids: array<int>>")("text"))
     .select(F.col("key").alias(key), "encoded.first", "encoded.ids")
     .write.option("orc.create.index", "true").option("orc.bloom.filter.columns", key)
     .option("orc.stripe.size", stripe_bytes).option("orc.compress", "zstd").orc(path))


def read_token_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read the files back as ``key, start, ids``; ``start`` counts the ids of all
    documents before the row. Filters on ``key`` reach the ORC indexes."""
    rows = spark.read.orc(path).withColumn("file", F.col("_metadata.file_name"))
    totals = rows.groupBy("file").agg(F.max(F.col("first") + F.size("ids")).alias("n")).orderBy("file").collect()
    before = np.cumsum([0, *(r["n"] for r in totals)]).tolist()  # one number per file
    starts = spark.createDataFrame([(r["file"], n) for r, n in zip(totals, before)], "file string, before long")
    return rows.join(F.broadcast(starts), "file").select(key, (F.col("before") + F.col("first")).alias("start"), "ids")


def ids_checksum(ids: str):
    """Unsigned crc32 of a list of ids as little-endian unsigned 32-bit integers."""

    def make():
        return lambda batch: pa.array([None if r is None else zlib.crc32(r.astype("<u4").tobytes())
                                       for r in list_slices(batch)], pa.int64())

    return batch_udf(make, "bigint")(ids)


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids and read the files back, as a check of the whole
    path: ``doc_id, start, n_tokens, ids_crc32``."""
    path = new_run_dir(spark, "token-ids")
    write_token_ids(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path)
    return read_token_ids(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), ids_checksum("ids").alias("ids_crc32"))
